"""Interleaving document sources in the shares of their target weights.

Each source's documents form blocks. Block k of a source with weight w may start at time k/w and is due by
(k+1)/w; taking, at every time, the started block that is due first keeps each source within one block of
its share at all times (proportionate fairness; Baruah et al., 1996). With weights in whole parts of a
period the order repeats, so it is worked out for one period and looked up for all blocks.

Many sources are dealt into groups of similar weight. Each group is scheduled in a row of its own, and the groups then
take turns as sources do, in groups again if there are many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuvee.session import checkpoint_root
from cuvee.sources.tables import read_table

#: A source's weight grows with this power of its size: below 1, small sources get more than their share.
SIZE_POWER = 0.7
#: Documents in a block.
BLOCK_DOCS = 16
#: Blocks in a period: the resolution of the weights. At most half as many sources are scheduled together.
PERIOD = 2000
#: Groups take sources whose weights differ by less than a factor of two; those below the largest weight by more than so
#: many doublings are not told apart.
DOUBLINGS = 40
#: Documents numbered together; a source of any size is split into parts of about this many.
PART_DOCS = 20_000


def weights_by_size(sizes: DataFrame, power: float = SIZE_POWER) -> DataFrame:
    """``source`` and ``weight`` from the sources' numbers of documents, ``n``."""
    return sizes.select("source", F.pow("n", F.lit(power)).alias("weight"))


def period_schedule(members: DataFrame, period: int = PERIOD) -> DataFrame:
    """One period of every ``group``: a row per ``member`` with its blocks per period, ``share``, and their ``slots``.

    Shares follow the members' ``weight`` and are rounded so that they add up to the period; each member has one block at
    least. The period is longer, and returned too, for a group that has more than half as many members.
    """
    listed = members.groupBy("group").agg(
        F.array_sort(F.collect_list(F.struct("member", F.col("weight").cast("double").alias("weight")))).alias("all"))
    listed = listed.withColumn("period", F.greatest(F.lit(period), 2 * F.size("all")).cast("long"))
    total = F.aggregate("all", F.lit(0.0), lambda sum_, w: sum_ + w["weight"])
    exact = F.transform("all", lambda w: F.struct(
        w["member"].alias("member"), (w["weight"] / F.col("total") * (F.col("period") - F.size("all"))).alias("share")))
    # whole parts first, then one more for the largest remainders
    whole = F.array_sort(F.transform("exact", lambda e: F.struct(
        (F.floor(e["share"]) - e["share"]).alias("rest"), e["member"].alias("member"), (F.floor(e["share"]) + 1).alias("share"))))
    missing = F.col("period") - F.aggregate("whole", F.lit(0).cast("long"), lambda sum_, w: sum_ + w["share"])
    shares = (listed.withColumn("total", total).withColumn("exact", exact)
              .withColumn("whole", whole).withColumn("missing", missing)
              .select("group", "period", F.transform("whole", lambda w, i: F.struct(
                  w["member"].alias("member"), (w["share"] + (i < F.col("missing")).cast("long")).alias("share"))).alias("shares")))

    def due(turn, share):
        return F.ceil((turn + 1) * F.col("period") / share)

    def choose(state, slot):
        started = F.transform("shares", lambda s, i: F.struct(
            F.when((state["turns"][i] < s["share"]) & (F.floor(state["turns"][i] * F.col("period") / s["share"]) <= slot),
                   due(state["turns"][i], s["share"])).otherwise(2 * F.col("period")).alias("due"), i.alias("at")))
        at = F.array_min(started)["at"]
        return F.struct(F.transform(state["turns"], lambda turn, i: turn + (i == at).cast("long")).alias("turns"),
                        F.concat(state["order"], F.array(at)).alias("order"))

    start = F.struct(F.transform("shares", lambda _: F.lit(0).cast("long")).alias("turns"),
                     F.array().cast("array<int>").alias("order"))
    order = F.aggregate(F.sequence(F.lit(0).cast("long"), F.col("period") - 1), start, choose, lambda state: state["order"])
    taken = shares.select("group", "period", "shares", F.posexplode(order).alias("slot", "at")).select(
        "group", "period", F.col("shares")[F.col("at")].alias("of"), "slot")
    return (taken.groupBy("group", "period", "of").agg(F.array_sort(F.collect_list("slot")).alias("slots"))
            .select("group", "of.member", "of.share", "period", "slots"))


def grouped_by_weight(members: DataFrame, size: int) -> DataFrame:
    """Deals members into groups of about ``size`` with similar weights; adds their ``group``."""
    largest = members.agg(F.max("weight")).first()[0]
    doublings = F.least(F.floor(F.log2(F.lit(largest) / F.col("weight"))), F.lit(DOUBLINGS)).cast("int")
    members = members.withColumn("doublings", doublings)
    # at most DOUBLINGS + 1 rows
    parts = F.broadcast(members.groupBy("doublings").agg(F.ceil(F.count("*") / size).alias("parts")))
    group = F.concat_ws(":", "doublings", F.pmod(F.xxhash64("member"), F.col("parts")))
    return members.join(parts, "doublings").select("member", "weight", group.alias("group"))


def source_schedule(weights: DataFrame, period: int = PERIOD) -> DataFrame:
    """For each ``source``, the ``levels`` of its schedule: its turns in its group, the group's turns in the next, and so on.

    Up to half a period of sources have one level. A group's size doesn't grow with the number of sources.
    """
    members = weights.select(F.col("source").alias("member"), F.col("weight").cast("double").alias("weight")).checkpoint()
    none = F.array().cast("array<struct<share:bigint,period:bigint,slots:array<int>>>")
    paths = members.select(F.col("member").alias("source"), "member", none.alias("levels"))
    while True:
        last = members.count() <= period // 2
        grouped = members.withColumn("group", F.lit("")) if last else grouped_by_weight(members, max(1, period // 8))
        grouped = grouped.checkpoint()
        levels = F.concat("levels", F.array(F.struct("share", "period", "slots")))
        paths = paths.join(period_schedule(grouped, period), "member").select(
            "source", F.col("group").alias("member"), levels.alias("levels")).checkpoint()
        if last:
            return paths.select("source", "levels")
        members = grouped.groupBy("group").agg(F.sum("weight").alias("weight")).select(F.col("group").alias("member"), "weight")
        members = members.checkpoint()


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, block_docs: int = BLOCK_DOCS,
                period: int = PERIOD) -> DataFrame:
    """All rows and columns of ``docs``, in mixed order, with their place in it: ``mix_position``.

    ``weights`` has a ``source`` and a positive ``weight``; by default weights follow the sources' sizes.
    Every document appears once. While all sources last, each one's part of any beginning of the order is within
    a block of its weight, or within a block per level where there are so many sources that they are scheduled in groups
    (see ``source_schedule``); when one runs out, the others go on in the same proportions. Positions are
    unique and increase, with gaps where a source has run out. Inside a source the order is random but
    fixed. Null sources form one source; a column named ``mix_position`` is replaced. A source missing from
    ``weights`` raises an error rather than lose its documents.

    No source is numbered in one piece: its rows are dealt into parts, which are numbered side by side and
    moved up by the sizes of the parts before them.
    """
    checkpoint_root(docs.sparkSession)
    columns = [c for c in docs.columns if c.lower() != "mix_position"]
    draw = F.xxhash64("doc_id", "text")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"),
                       F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), draw.alias("draw"))
    rows = rows.withColumn("part", F.pmod("draw", F.lit(max(1, docs.count() // PART_DOCS))))
    counts = rows.groupBy("source", "part").agg(F.count("*").alias("n")).checkpoint()
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    moved = counts.select("source", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    sizes = counts.groupBy("source").agg(F.sum("n").alias("n"))
    if weights is None:
        weights = weights_by_size(sizes)
    else:
        weights = weights.select(F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), "weight")
    unknown = F.raise_error(F.concat(F.lit("no weight for source "), F.col("source")))
    levels = source_schedule(weights, period)
    starts = moved.join(levels, "source", "left").select(
        "source", "part", "before", F.coalesce("levels", unknown.cast(levels.schema["levels"].dataType)).alias("levels"))

    numbered = rows.withColumn("place", F.row_number().over(Window.partitionBy("source", "part").orderBy("draw")) - 1)
    placed = (numbered.join(starts, ["source", "part"]).withColumn("place", F.col("before") + F.col("place"))
              .withColumn("block", F.expr(f"place div {block_docs}")))
    # a source's blocks get their places in its group, these theirs in the next group, and so on
    slot = F.aggregate("levels", F.col("block"), lambda block, level: (
        F.call_function("div", block, level["share"]) * level["period"] + F.get(level["slots"], (block % level["share"]).cast("int"))))
    position = slot * block_docs + F.col("place") % block_docs
    return (placed.select("row", position.alias("mix_position")).orderBy("mix_position")
            .select(*(F.col(f"row.`{c}`").alias(c) for c in columns), "mix_position"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, sources interleaved by weights that follow their sizes."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
