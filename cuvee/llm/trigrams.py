"""Boolean trigram queries: what a text must contain for a regular expression to match it."""

from __future__ import annotations

from re import _constants as op
from re import _parser

#: Character classes of at most so many members are tried letter by letter.
SMALL_CLASS = 6
_BREAK = "\0"  # stands where anything may lie between two literal parts


def _literals(parsed) -> list[str]:
    """Every way the mandatory literal text of a parsed pattern can read, with breaks between the parts."""
    ways = [""]
    for kind, value in parsed:
        if kind is op.LITERAL:
            more = [chr(value)]
        elif kind is op.IN and len(value) <= SMALL_CLASS and all(k is op.LITERAL for k, _ in value):
            more = [chr(c) for _, c in value]
        elif kind is op.SUBPATTERN:
            more = _literals(value[3])
        elif kind is op.BRANCH:
            more = [way for branch in value[1] for way in _literals(branch)]
        elif kind in (op.MAX_REPEAT, op.POSSESSIVE_REPEAT) and value[0] > 0:
            more = [f"{way}{_BREAK}" for way in _literals(value[2])]
        elif kind in (op.MAX_REPEAT, op.POSSESSIVE_REPEAT) and value[1] == 1 and value[2][0][0] is op.LITERAL:
            more = ["", *_literals(value[2])]
        elif kind in (op.ASSERT, op.ASSERT_NOT, op.AT):
            more = [""]
        else:
            more = [_BREAK]
        ways = [a + b for a in ways for b in more]
    return ways


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives, each a list of lower-case trigrams that are all in any text the pattern matches.

    An empty result means that some match needs no trigram, so every text has to be scanned.
    """
    found = set()
    for way in _literals(_parser.parse(pattern)):
        parts = way.lower().split(_BREAK)
        found.add(frozenset(part[i:i + 3] for part in parts for i in range(len(part) - 2)))
    if frozenset() in found:
        return []
    return sorted(sorted(a) for a in found if not any(b < a for b in found))
