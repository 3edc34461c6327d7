"""Finding pattern matches and their places in texts with column expressions only."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,end:int,kind:string>"
SPANS = f"array<{SPAN}>"
#: Pieces of a text whose finds are gathered together.
BLOCK = 512


@dataclass(frozen=True)
class SpanRule:
    """A kind of span: a Java pattern, a character or word every match holds, and a test of the match."""

    kind: str
    pattern: str
    needs: str = ""
    valid: Callable[[Column], Column] | None = None

    def matches(self, hit: Column) -> Column:
        return hit.isNotNull() & self.valid(hit) if self.valid else hit.isNotNull()


def pieces(text: Column, pattern: str) -> Column:
    """A text as (gap, hit) pairs in order: what lies before each match, and the match; the last has no hit."""
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out a single time, however often it is used."""
    return F.transform(F.array(value), use)[0]


def scan(pieces: Column, carried: Column, found_type: str,
         step: Callable[[Column, Column], tuple[Column, Column, Column]]) -> Column:
    """What ``step`` finds as it goes over the pieces in order.

    ``step(carried, piece)`` returns what to carry on, a find, and whether it counts. Adding to an array copies it, so finds
    are gathered by blocks: a text with very many of them takes little more time for each.
    """
    def add(state: Column, piece: Column) -> Column:
        after, found, counts = step(state["carried"], piece)
        return F.struct(after.alias("carried"), F.when(counts, F.concat(state["found"], F.array(found)))
                        .otherwise(state["found"]).alias("found"))

    def add_block(state: Column, block: Column) -> Column:
        begin = F.struct(state["carried"].alias("carried"), F.array().cast(f"array<{found_type}>").alias("found"))
        return once(F.aggregate(block, begin, add), lambda own: F.struct(
            own["carried"].alias("carried"), F.concat(state["found"], F.array(own["found"])).alias("found")))

    blocks = once(pieces, lambda p: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(p) - 1) / BLOCK).cast("int")), lambda i: F.slice(p, i * BLOCK + 1, F.lit(BLOCK))))
    begin = F.struct(carried.alias("carried"), F.array().cast(f"array<array<{found_type}>>").alias("found"))
    return F.flatten(F.aggregate(blocks, begin, add_block, lambda state: state["found"]))


def find_spans(text: Column, rule: SpanRule, rank: int) -> Column:
    """Places of the leftmost non-overlapping matches that pass the rule's test, in code points, end exclusive.

    Places add up from the lengths of gaps and matches, so the text is only split once.
    """
    def step(at: Column, piece: Column) -> tuple[Column, Column, Column]:
        start = at + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return end, span, rule.matches(piece["hit"])

    found = scan(pieces(text, rule.pattern), F.lit(0), SPAN, step)
    return F.when(F.contains(text, F.lit(rule.needs)), found).otherwise(F.array().cast(SPANS)) if rule.needs else found


def mask_spans(text: Column, rule: SpanRule) -> Column:
    """The text with every valid match replaced by its kind in angle brackets."""
    masked = F.array_join(F.transform(pieces(text, rule.pattern), lambda p: F.concat(
        p["gap"], F.when(rule.matches(p["hit"]), f"<{rule.kind.upper()}>").otherwise(F.coalesce(p["hit"], F.lit(""))))), "")
    return F.when(F.contains(text, F.lit(rule.needs)), masked).otherwise(text) if rule.needs else masked


def describe_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start, then in the order of their kinds, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def all_spans(columns: Sequence[str]) -> Column:
    return F.concat(*(F.col(c) for c in columns))
