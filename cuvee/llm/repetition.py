"""Repetition rules: how much of a text lies inside repeated word n-grams and lines.

Words are numbered exactly and n-gram windows are compared by 64-bit rolling hashes of those numbers,
so one numpy pass per length covers the whole text. The thresholds are those published for the
MassiveText corpus (Rae et al., 2021).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from cuvee.llm.texts import measure_texts
from cuvee.sources.tables import read_table

#: Largest share of word characters that the most frequent n-gram may hold, by n.
TOP_NGRAM_SHARE = {2: 0.20, 3: 0.18, 4: 0.16}
#: Largest share of word characters inside n-grams that repeat an earlier one, by n.
REPEATED_NGRAM_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of lines, and of their characters, that repeat an earlier line.
REPEATED_LINES_SHARE, REPEATED_LINE_CHARS_SHARE = 0.30, 0.20
MIN_WORDS = 50

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACES = " \t\n\r\x0b\f"
_SYMBOLS = b"#*$%&|<>"

FIELDS = StructType([
    *(StructField(n, LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
    StructField("base_failed", BooleanType()), StructField("kept", BooleanType()),
    *(StructField(n, DoubleType()) for n in ("top_ngram_share", "repeated_ngram_share", "repeated_line_share")),
])


def _scatter(ids: np.ndarray) -> np.ndarray:
    """Spread small word numbers over 64 bits."""
    x = (ids.astype(np.uint64) + np.uint64(1)) * _BASE
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _covered(starts: np.ndarray, n: int, n_words: int) -> np.ndarray:
    """Which words lie inside the n-word windows that begin at ``starts``."""
    edges = np.zeros(n_words + 1, np.int64)
    edges[starts] += 1
    edges[starts + n] -= 1
    return np.cumsum(edges[:-1]) > 0


def _repeated(windows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Starts of windows that occur more than once, those after their first, the top one's start and count."""
    order = np.argsort(windows, kind="stable")
    ranked = windows[order]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    counts = np.diff(np.r_[first, len(ranked)])
    top = int(np.argmax(counts))
    again = np.repeat(counts > 1, counts)
    later = again.copy()
    later[first] = False
    return np.sort(starts[order[again]]), starts[order[later]], int(starts[order[first[top]]]), int(counts[top])


def measure_repetition(raw: bytes) -> tuple:
    """All repetition figures of one text; the order is that of ``FIELDS``."""
    text = raw.decode("utf-8", "replace")
    words = raw.split()
    n_words = len(words)
    seen, n_lines, dup_lines, line_chars, dup_chars = set(), 0, 0, 0, 0
    for line in text.split("\n"):
        if line.strip(_SPACES):
            n_lines += 1
            line_chars += len(line)
            if line in seen:
                dup_lines += 1
                dup_chars += len(line)
            seen.add(line)
    word_chars = len(text) - sum(map(text.count, _SPACES))
    symbols = sum(map(raw.count, (_SYMBOLS[i:i + 1] for i in range(len(_SYMBOLS)))))
    line_share = max(dup_lines / n_lines, dup_chars / line_chars) if n_lines else 0.0
    too_many_lines = n_lines and (dup_lines > REPEATED_LINES_SHARE * n_lines
                                  or dup_chars > REPEATED_LINE_CHARS_SHARE * line_chars)
    repeat_words, top_share, ngram_share, failed = 0, 0.0, 0.0, bool(too_many_lines)
    if n_words > 1:
        numbers: dict[bytes, int] = {}
        keys = _scatter(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n_words))
        sizes = np.fromiter(map(len, words) if len(raw) == len(text) else
                            (len(w.decode("utf-8", "replace")) for w in words), np.int64, n_words)
        rolling, starts = keys, np.arange(n_words)
        for n in range(2, max(REPEATED_NGRAM_SHARE) + 1):
            if n > n_words:
                break
            rolling = rolling[:-1] * _BASE + keys[n - 1:]
            # a window can only repeat where both shorter windows inside it do
            inside = np.zeros(n_words + 1, bool)
            inside[starts] = True
            starts = np.flatnonzero(inside[:n_words - n + 1] & inside[1:n_words - n + 2])
            if not len(starts):
                break
            starts, later, top, count = _repeated(rolling[starts], starts)
            if not len(starts):
                break
            if n in TOP_NGRAM_SHARE:
                share = count * int(sizes[top:top + n].sum()) / word_chars
                top_share = max(top_share, share)
                failed |= share > TOP_NGRAM_SHARE[n]
            if n == 3 or n in REPEATED_NGRAM_SHARE:
                if n == 3:
                    repeat_words = int(_covered(starts, n, n_words).sum())
                else:
                    share = int(sizes[_covered(later, n, n_words)].sum()) / word_chars
                    ngram_share = max(ngram_share, share)
                    failed |= share > REPEATED_NGRAM_SHARE[n]
    base_failed = n_words < MIN_WORDS or 100 * repeat_words > 50 * n_words
    return (n_words, word_chars, symbols, dup_lines, repeat_words, base_failed,
            not base_failed and not failed, top_share, ngram_share, line_share)


def repetition_rules(docs: DataFrame) -> DataFrame:
    """One row per document: counts, shares inside repeated n-grams and lines, and the verdict ``kept``.

    Needs ``doc_id`` and ``text``; other columns are ignored. A null or empty text has no words and
    fails; repeated rows are judged each on their own; an empty table gives an empty result.
    """
    return measure_texts(docs, measure_repetition, FIELDS)


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition figures and verdict of every document."""
    return repetition_rules(read_table(spark, tables_dir, "documents"))
