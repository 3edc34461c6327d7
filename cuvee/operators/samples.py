"""The labelled sample frame that training, scoring and profiling jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.functions.keys import sample_holdout, split_part
from cuvee.functions.numbers import good_label, measurement_number, quality_value
from cuvee.operators.columns import tag_source, union_sources
from cuvee.schema import FEATURES, MEASUREMENTS
from cuvee.sources.tables import read_table

SOURCES = (("white_wine", 0.0), ("red_wine", 1.0))


def raw_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """White and red sample rows stacked with ``is_red`` (0.0 white, 1.0 red); repeats kept."""
    frames = [tag_source(read_table(spark, tables_dir, name), "is_red", flag) for name, flag in SOURCES]
    return union_sources(*frames)


def with_numbers(df: DataFrame, measurements: list[str] | None = None) -> DataFrame:
    """Text measurements replaced by numbers; unreadable text becomes null."""
    return df.withColumns({m: measurement_number(m) for m in (measurements or MEASUREMENTS)})


def with_label(df: DataFrame, quality: str = "quality") -> DataFrame:
    """Adds ``quality_value`` (trimmed integer grade) and the boolean ``label`` (grade >= 7)."""
    return (df.withColumn("quality_value", quality_value(quality))
              .withColumn("label", good_label("quality_value")))


def with_part(df: DataFrame, key: str = "sample_id", seed: int = 1, percent: int = 20) -> DataFrame:
    """Adds ``holdout`` and ``part`` ('test' / 'train') from the seeded hash split of ``key``."""
    return (df.withColumn("holdout", sample_holdout(key, seed, percent))
              .withColumn("part", split_part(F.col("holdout"))))


def labelled_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples with numbers, label and split part; nothing is dropped."""
    return with_part(with_label(with_numbers(raw_samples(spark, tables_dir))))


def complete_rows(df: DataFrame, features: list[str] | None = None, label: str | None = "label") -> DataFrame:
    """Rows whose every feature (and the label, if given) is non-null: what a model can learn from."""
    cond = F.lit(True)
    for c in (features or FEATURES):
        cond = cond & F.col(c).isNotNull()
    if label:
        cond = cond & F.col(label).isNotNull()
    return df.where(cond)
