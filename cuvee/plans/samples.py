"""Jobs over the labelled white and red sample tables.

Every job reads ``white_wine`` and ``red_wine`` from ``tables_dir``, stacks them with ``is_red`` and
reads the lab text with the same rules: trimmed decimal text or null, trimmed integer grade, label
``grade >= 7`` and the seeded md5 hold-out split. Scores come from the frozen three-tree wine
model, compiled into the plan as ``CASE`` expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.functions.numbers import measurement_number, unreadable_text
from cuvee.models.frozen import FROZEN_WINE_MODEL
from cuvee.operators import metrics
from cuvee.operators.samples import complete_rows, labelled_samples, raw_samples, with_numbers, with_part
from cuvee.plans.sample_sql import (NUMBERS, RAW_SAMPLES, SAMPLES_CTE, exact_auc_sql, grade_sql, holdout_sql,
                                    number_sql)
from cuvee.schema import FEATURES, MEASUREMENTS
from cuvee.sources.tables import read_table

QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def scored_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled samples with the frozen model's margin, probability and prediction."""
    return FROZEN_WINE_MODEL.transform(labelled_samples(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
def sample_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stack white and red samples with a source flag and the boolean good-quality label."""
    df = labelled_samples(spark, tables_dir)
    return df.select("sample_id", "is_red", "quality_value", "label")


SAMPLE_LABELS_SQL = f"""
SELECT sample_id, is_red, {grade_sql()} AS quality_value, {grade_sql()} >= 7 AS label FROM {RAW_SAMPLES}
"""


def cast_sample_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements as numbers, with ``complete`` true when all eleven could be read."""
    df = with_numbers(raw_samples(spark, tables_dir))
    complete = F.lit(True)
    for m in MEASUREMENTS:
        complete = complete & F.col(m).isNotNull()
    return df.select("sample_id", "is_red", *MEASUREMENTS, complete.alias("complete"))


CAST_SAMPLE_FEATURES_SQL = f"""
SELECT sample_id, is_red, {", ".join(MEASUREMENTS)},
       {" AND ".join(f"{m} IS NOT NULL" for m in MEASUREMENTS)} AS complete
FROM (SELECT sample_id, is_red, {NUMBERS} FROM {RAW_SAMPLES})
"""


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct sample in the 80% training part or the 20% hold-out part."""
    df = with_part(raw_samples(spark, tables_dir).select("sample_id", "is_red"))
    return df.select("sample_id", "is_red", "part").distinct()


HOLDOUT_SPLIT_SQL = f"""
SELECT DISTINCT sample_id, is_red,
       CASE WHEN {holdout_sql("CAST(sample_id AS VARCHAR)")} THEN 'test' ELSE 'train' END AS part
FROM {RAW_SAMPLES}
"""


def frozen_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frozen-model margin, probability and prediction for each distinct sample."""
    cols = ["alcohol", "volatile_acidity", "sulphates"]
    df = raw_samples(spark, tables_dir).select("sample_id", "is_red", *cols)
    df = FROZEN_WINE_MODEL.transform(with_numbers(df, cols))
    return df.select("sample_id", "is_red", "margin", "probability", "prediction").distinct()


FROZEN_MODEL_SCORES_SQL = f"""
WITH {SAMPLES_CTE.strip()}
SELECT DISTINCT sample_id, is_red, margin, probability, prediction FROM scored
"""


def holdout_auc_frozen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of the frozen model on the hold-out samples (ties count half)."""
    df = scored_samples(spark, tables_dir).where(F.col("holdout"))
    return metrics.exact_auc(df, "probability", "label")


HOLDOUT_AUC_FROZEN_SQL = f"""
WITH {SAMPLES_CTE.strip()},
holdout AS (SELECT * FROM scored WHERE holdout),
{exact_auc_sql("holdout").strip()}
"""


def auc_by_colour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of the frozen model on all labelled samples, per colour."""
    return metrics.exact_auc(scored_samples(spark, tables_dir), "probability", "label", ["is_red"])


AUC_BY_COLOUR_SQL = f"""
WITH {SAMPLES_CTE.strip()},
{exact_auc_sql("scored", "is_red").strip()}
"""


def roc_auc_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC of the frozen model over all labelled samples on a fine probability grid."""
    return metrics.approx_auc(scored_samples(spark, tables_dir), "probability", "label")


ROC_AUC_APPROX_SQL = f"""
WITH {SAMPLES_CTE.strip()},
{exact_auc_sql("scored").strip()}
"""


def roc_points_frozen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The frozen model's ROC curve: tpr and fpr at each distinct probability threshold."""
    return metrics.roc_points(scored_samples(spark, tables_dir), "probability", "label")


ROC_POINTS_FROZEN_SQL = f"""
WITH {SAMPLES_CTE.strip()},
l AS (SELECT probability, label FROM scored WHERE label IS NOT NULL AND probability IS NOT NULL),
t AS (SELECT DISTINCT probability AS threshold FROM l)
SELECT threshold,
       (SELECT count_if(label AND probability >= threshold) FROM l) / nullif((SELECT count_if(label) FROM l), 0) AS tpr,
       (SELECT count_if(NOT label AND probability >= threshold) FROM l) / nullif((SELECT count_if(NOT label) FROM l), 0) AS fpr
FROM t
"""


def calibration_bins_frozen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed good-quality rate for each probability the frozen model gives."""
    return metrics.calibration_bins(scored_samples(spark, tables_dir), "probability", "label")


CALIBRATION_BINS_FROZEN_SQL = f"""
WITH {SAMPLES_CTE.strip()}
SELECT probability, count(*) AS rows, count_if(label) AS positives, count_if(label) / count(*) AS observed_rate
FROM scored WHERE label IS NOT NULL AND probability IS NOT NULL GROUP BY probability
"""


def confusion_counts_frozen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frozen-model confusion counts per colour and split part."""
    return metrics.confusion_counts(scored_samples(spark, tables_dir), "prediction", "label", ["is_red", "part"])


CONFUSION_COUNTS_FROZEN_SQL = f"""
WITH {SAMPLES_CTE.strip()}
SELECT is_red, CASE WHEN holdout THEN 'test' ELSE 'train' END AS part,
       count_if(prediction AND label) AS tp, count_if(prediction AND NOT label) AS fp,
       count_if(NOT prediction AND NOT label) AS tn, count_if(NOT prediction AND label) AS fn
FROM scored WHERE label IS NOT NULL AND prediction IS NOT NULL GROUP BY ALL
"""


def label_balance_by_colour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of good labels per colour and split part."""
    df = labelled_samples(spark, tables_dir)
    out = df.groupBy("is_red", "part").agg(
        F.count("label").alias("labelled"),
        F.count_if(F.col("label")).alias("positives"),
    )
    return out.withColumn("share", F.try_divide(F.col("positives").cast("double"), F.col("labelled").cast("double")))


LABEL_BALANCE_BY_COLOUR_SQL = f"""
WITH {SAMPLES_CTE.strip()}
SELECT is_red, CASE WHEN holdout THEN 'test' ELSE 'train' END AS part,
       count(label) AS labelled, count_if(label) AS positives,
       count_if(label) / nullif(count(label), 0) AS share
FROM s GROUP BY ALL
"""


def quality_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per taster grade and colour; a null grade is its own group."""
    df = labelled_samples(spark, tables_dir)
    return df.groupBy("is_red", F.col("quality_value").alias("grade")).agg(F.count(F.lit(1)).alias("rows"))


QUALITY_DISTRIBUTION_SQL = f"""
SELECT is_red, {grade_sql()} AS grade, count(*) AS rows FROM {RAW_SAMPLES} GROUP BY ALL
"""


def _long_by_measurement(wide: DataFrame, keys: list[str], stats: list[str]) -> DataFrame:
    """Turn ``<measurement>__<stat>`` columns into one row per measurement."""
    rows = F.array(*[
        F.struct(F.lit(m).alias("measurement"), *[F.col(f"{m}__{s}").alias(s) for s in stats])
        for m in MEASUREMENTS
    ])
    return wide.select(*keys, F.inline(rows))


def measurement_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, unreadable text, range, mean and sample standard deviation of every measurement.

    All statistics come from one aggregation per colour (partial aggregation on every executor);
    only the two result rows are turned into one row per measurement.
    """
    df = raw_samples(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for m in MEASUREMENTS:
        x = measurement_number(m)
        aggs += [
            F.count_if(F.col(m).isNull()).alias(f"{m}__nulls"),
            F.count_if(unreadable_text(m)).alias(f"{m}__unreadable"),
            F.min(x).alias(f"{m}__min_value"),
            F.max(x).alias(f"{m}__max_value"),
            F.avg(x).alias(f"{m}__mean_value"),
            F.stddev_samp(x).alias(f"{m}__stddev_value"),
        ]
    wide = df.groupBy("is_red").agg(*aggs)
    for m in MEASUREMENTS:
        wide = wide.withColumn(f"{m}__rows", F.col("_rows"))
    stats = ["rows", "nulls", "unreadable", "min_value", "max_value", "mean_value", "stddev_value"]
    return _long_by_measurement(wide, ["is_red"], stats)


MEASUREMENT_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT is_red, '{m}' AS measurement, count(*) AS rows, count_if({m} IS NULL) AS nulls,
       count_if({m} IS NOT NULL AND ({{n}}) IS NULL) AS unreadable,
       min({{n}}) AS min_value, max({{n}}) AS max_value, avg({{n}}) AS mean_value, stddev_samp({{n}}) AS stddev_value
FROM {RAW_SAMPLES} GROUP BY is_red""".replace("{n}", number_sql(m))
    for m in MEASUREMENTS
)


def measurement_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of every measurement per colour.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches map-side, so the rank
    error is at most ``n / accuracy`` however large the input.
    """
    df = with_numbers(raw_samples(spark, tables_dir))
    aggs = []
    for m in MEASUREMENTS:
        aggs += [F.count(m).alias(f"{m}__n"),
                 F.percentile_approx(m, QUANTILES, accuracy).alias(f"{m}__q")]
    wide = df.groupBy("is_red").agg(*aggs)
    names = ["p01", "p25", "p50", "p75", "p99"]
    for m in MEASUREMENTS:
        wide = wide.withColumns({f"{m}__{n}": F.col(f"{m}__q")[i] for i, n in enumerate(names)})
    return _long_by_measurement(wide, ["is_red"], ["n"] + names)


MEASUREMENT_QUANTILES_APPROX_SQL = "\nUNION ALL\n".join(
    f"""SELECT is_red, '{m}' AS measurement, count({m}) AS n,
       quantile_disc({m}, 0.01) AS p01, quantile_disc({m}, 0.25) AS p25, quantile_disc({m}, 0.5) AS p50,
       quantile_disc({m}, 0.75) AS p75, quantile_disc({m}, 0.99) AS p99
FROM (SELECT is_red, {NUMBERS} FROM {RAW_SAMPLES}) GROUP BY is_red"""
    for m in MEASUREMENTS
)


def duplicate_sample_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of distinct samples with identical measurement and grade text, within one colour.

    Such groups leak between training and hold-out when their ids fall on both sides. Grouping is an
    aggregation, so one huge group of identical rows is reduced map-side like any other.
    """
    text = MEASUREMENTS + ["quality"]
    df = raw_samples(spark, tables_dir).select("is_red", "sample_id", *text).distinct()
    df = with_part(df)
    groups = df.groupBy("is_red", *text).agg(
        F.min("sample_id").alias("first_sample_id"),
        F.count(F.lit(1)).alias("samples"),
        (F.max(F.col("holdout").cast("int")) > F.min(F.col("holdout").cast("int"))).alias("split_across"),
    )
    return groups.where(F.col("samples") >= 2).select("is_red", "first_sample_id", "samples", "split_across")


DUPLICATE_SAMPLE_GROUPS_SQL = f"""
WITH d AS (SELECT DISTINCT is_red, sample_id, {", ".join(MEASUREMENTS)}, quality FROM {RAW_SAMPLES}),
h AS (SELECT *, {holdout_sql("CAST(sample_id AS VARCHAR)")} AS holdout FROM d)
SELECT is_red, min(sample_id) AS first_sample_id, count(*) AS samples, bool_or(holdout) AND bool_or(NOT holdout) AS split_across
FROM h GROUP BY is_red, {", ".join(MEASUREMENTS)}, quality HAVING count(*) >= 2
"""


def exact_repeat_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows and ids seen on more than one row, for each sample table.

    Two aggregations and no join: distinct rows first, then per id, then one total per table.
    """
    out = None
    for name in ("white_wine", "red_wine"):
        t = read_table(spark, tables_dir, name)
        per_row = t.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_id = per_row.groupBy("sample_id").agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
        one = per_id.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
            F.count_if(F.col("_rows") > 1).alias("repeated_ids"),
        ).select(F.lit(name).alias("table_name"), "*")
        out = one if out is None else out.unionByName(one)
    return out


EXACT_REPEAT_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM (SELECT sample_id FROM {t} GROUP BY sample_id HAVING count(*) > 1)) AS repeated_ids"""
    for t in ("white_wine", "red_wine")
)


def complete_labelled_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples a model can learn from: all twelve features and the label present."""
    return complete_rows(labelled_samples(spark, tables_dir), FEATURES, "label")

