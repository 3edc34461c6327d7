"""Classifier quality metrics computed as distributed aggregations.

The exact ROC AUC counts, for every positive, the negatives with a lower score (ties count half).
Rows are first reduced to one row per distinct score with map-side partial aggregation, so a hot
score costs nothing extra. The running count of negatives below each score is then built without a
global window: distinct scores are range-partitioned, the partitions' totals (a table of at most groups x
partitions rows) give each one's offset, and a window inside each partition finishes the count. The
parallelism is that of the session's shuffles, and the per-score table is checkpointed so the input is
scanned a single time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuvee.session import checkpoint_root

GRID_BUCKETS = 64


def score_counts(df: DataFrame, score: str, label: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per group and distinct score: ``pos`` and ``neg`` row counts (nulls left out)."""
    g = list(group_cols)
    labelled = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    return labelled.groupBy(*g, score).agg(
        F.count_if(F.col(label)).alias("pos"),
        F.count_if(~F.col(label)).alias("neg"),
    )


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Equi-join on ``cols`` where null matches null (group values may be null)."""
    renamed = right.withColumnsRenamed({c: f"_right_{c}" for c in cols})
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_right_{c}")) for c in cols])
    return left.join(renamed, cond).drop(*[f"_right_{c}" for c in cols])


def in_score_ranges(counts: DataFrame, score: str, buckets: int | None = None) -> DataFrame:
    """The rows with ``_bucket``, the number of their range of scores; saved, so that numbers stay as they are.

    There are as many ranges as the session's shuffles have partitions, unless ``buckets`` is given.
    """
    ranged = counts.repartitionByRange(*([buckets] if buckets else []), score)
    return checkpointed(ranged.withColumn("_bucket", F.spark_partition_id()))


def with_counts_below(counts: DataFrame, score: str, group_cols: Sequence[str] = (),
                      bucket: Column | None = None, buckets: int | None = None) -> DataFrame:
    """Adds ``pos_below`` / ``neg_below``: rows of the same group with a strictly lower score.

    ``pos_all`` / ``neg_all`` are the group's totals. ``counts`` has one row per group and distinct score
    (see ``score_counts``). ``bucket`` must be non-decreasing in the score; by default it is the range of
    scores that a row falls into.
    """
    g = list(group_cols)
    cb = in_score_ranges(counts, score, buckets) if bucket is None else counts.withColumn("_bucket", bucket)
    totals = cb.groupBy(*g, "_bucket").agg(F.sum("pos").alias("_bpos"), F.sum("neg").alias("_bneg"))
    whole = Window.partitionBy(*g)
    before = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *g, "_bucket",
        F.coalesce(F.sum("_bpos").over(before), F.lit(0)).alias("_pos_off"),
        F.coalesce(F.sum("_bneg").over(before), F.lit(0)).alias("_neg_off"),
        F.sum("_bpos").over(whole).alias("pos_all"), F.sum("_bneg").over(whole).alias("neg_all"),
    )
    joined = _null_safe_join(cb, offsets, g + ["_bucket"])
    within = Window.partitionBy(*g, "_bucket").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    return (joined
            .withColumn("pos_below", F.col("_pos_off") + F.coalesce(F.sum("pos").over(within), F.lit(0)))
            .withColumn("neg_below", F.col("_neg_off") + F.coalesce(F.sum("neg").over(within), F.lit(0)))
            .drop("_bucket", "_pos_off", "_neg_off"))


def checkpointed(counts: DataFrame) -> DataFrame:
    """Write the per-score table once to the shared checkpoint folder.

    Splitting the scores into ranges and the final plan both read it; without this the input would be
    scanned and scored several times, and a lost executor would replay the whole scan.
    """
    checkpoint_root(counts.sparkSession)
    return counts.checkpoint(eager=True)


def _auc_from_below(below: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    g = list(group_cols)
    agg = below.groupBy(*g).agg(
        F.coalesce(F.sum(F.col("pos") + F.col("neg")), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("_negatives"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_below").cast("double") + F.lit(0.5) * F.col("neg"))).alias("_u"),
    )
    pairs = F.col("positives").cast("double") * F.col("_negatives").cast("double")
    return (agg.withColumn("auc", F.when((F.col("positives") > 0) & (F.col("_negatives") > 0), F.col("_u") / pairs))
               .drop("_negatives", "_u"))


def exact_auc(df: DataFrame, score: str, label: str, group_cols: Sequence[str] = (),
              buckets: int | None = None) -> DataFrame:
    """Exact ROC AUC (ties half) per group: ``rows``, ``positives``, ``auc`` (null for one class)."""
    counts = checkpointed(score_counts(df, score, label, group_cols))
    return _auc_from_below(with_counts_below(counts, score, group_cols, buckets=buckets), group_cols)


def approx_auc(df: DataFrame, score: str, label: str, group_cols: Sequence[str] = (),
               resolution: int = 1_000_000, buckets: int = GRID_BUCKETS) -> DataFrame:
    """ROC AUC of a score in [0, 1] read on a grid of ``1/resolution``.

    Only positive-negative pairs whose scores fall in the same grid cell are miscounted (as ties),
    so the error is at most half the share of such pairs. There are at most ``resolution + 1``
    distinct cells whatever the input size, and no quantile pass: buckets are fixed ranges.
    """
    cell = F.round(F.col(score) * F.lit(resolution)).cast("bigint")
    gridded = df.withColumn("_cell", cell)
    counts = score_counts(gridded, "_cell", label, group_cols)
    bucket = F.least(F.floor(F.col("_cell") * F.lit(buckets) / F.lit(resolution)), F.lit(buckets - 1)).cast("int")
    return _auc_from_below(with_counts_below(counts, "_cell", group_cols, bucket=bucket), group_cols)


def roc_points(df: DataFrame, score: str, label: str, group_cols: Sequence[str] = (),
               buckets: int | None = None) -> DataFrame:
    """One row per distinct score ``threshold``: ``tpr`` and ``fpr`` among rows scoring >= it."""
    g = list(group_cols)
    below = with_counts_below(checkpointed(score_counts(df, score, label, g)), score, g, buckets=buckets)
    return below.select(
        *g, F.col(score).alias("threshold"),
        F.try_divide((F.col("pos_all") - F.col("pos_below")).cast("double"), F.col("pos_all").cast("double")).alias("tpr"),
        F.try_divide((F.col("neg_all") - F.col("neg_below")).cast("double"), F.col("neg_all").cast("double")).alias("fpr"),
    )


def calibration_bins(df: DataFrame, probability: str, label: str) -> DataFrame:
    """Observed positive rate per distinct probability."""
    counts = score_counts(df, probability, label)
    return counts.select(
        F.col(probability).alias("probability"),
        (F.col("pos") + F.col("neg")).cast("bigint").alias("rows"),
        F.col("pos").cast("bigint").alias("positives"),
        (F.col("pos") / (F.col("pos") + F.col("neg"))).alias("observed_rate"),
    )


def confusion_counts(df: DataFrame, prediction: str, label: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """tp, fp, tn, fn per group over rows with both prediction and label."""
    p, y = F.col(prediction), F.col(label)
    both = df.where(p.isNotNull() & y.isNotNull())
    return both.groupBy(*group_cols).agg(
        F.count_if(p & y).alias("tp"), F.count_if(p & ~y).alias("fp"),
        F.count_if(~p & ~y).alias("tn"), F.count_if(~p & y).alias("fn"),
    )
