"""Delimited files with a header, read by Spark's CSV source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cuvee.operators.columns import normalize_names


def csv_scan(spark: SparkSession, path: str, sep: str = ";", header: bool = True,
             schema: T.StructType | None = None, normalize: bool = True) -> DataFrame:
    """Read delimited text; without a schema every column is a string, as the lab files are typed.

    With ``normalize`` the header names have each space replaced by ``_`` (case kept) in one
    projection, and two names that collide are an error.
    """
    reader = spark.read.option("sep", sep).option("header", str(header).lower()).option("enforceSchema", "false")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return normalize_names(df) if normalize else df
