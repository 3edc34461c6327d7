"""Reading and writing tables.

Input tables are Parquet files named ``<name>.parquet`` in one folder. Output tables live in the
session catalog, each namespace placed under a folder the caller chooses, so that every write goes to
storage the whole cluster shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table by name; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if missing, placing its tables under ``location``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}{where}")


def table_replace(df: DataFrame, name: str, path: str | None = None, fmt: str = "parquet") -> None:
    """Drop the table if present, then create it from ``df``, at ``path`` if one is given.

    The files of a table with a path outlive it, so readers of the old table are not disturbed.
    """
    df.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")
    writer = df.write.format(fmt)
    (writer.option("path", path) if path else writer).saveAsTable(name)


def table_overwrite(df: DataFrame, name: str, path: str | None = None, fmt: str = "parquet") -> None:
    """Replace a table's rows, at ``path`` if one is given; the table is created on first use."""
    writer = df.write.format(fmt).mode("overwrite")
    (writer.option("path", path) if path else writer).saveAsTable(name)
