"""Landing CSV files stored one physical line per row.

Each ``file_name`` is one ``;``-separated file and ``line_no`` orders its lines. Line 1 is the header.
A line's trailing ``\\r`` is dropped before anything else. Every line is joined to its own file's header
(one row per file, so the header side is small and broadcast at run time by AQE), which lets the
parse map each field to a name by position without a per-file window over the whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOM = "\ufeff"
SEPARATOR = ";"


def _strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, "\r$", "")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Adds ``text`` (line without its trailing CR) and ``field_count``."""
    return (lines.withColumn("text", _strip_cr(F.col("line")))
                 .withColumn("field_count", F.size(F.split(F.col("text"), SEPARATOR, -1))))


def header_fields(text: Column) -> Column:
    """Header names: leading BOM dropped, split on ``;``, surrounding double quotes removed."""
    body = F.regexp_replace(text, f"^{BOM}", "")
    return F.transform(F.split(body, SEPARATOR, -1), lambda f: F.regexp_replace(f, r'^"(.*)"$', "$1"))


def normalized_fields(names: Column) -> Column:
    return F.transform(names, lambda n: F.replace(n, F.lit(" "), F.lit("_")))


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header text, raw and normalized names, colour and header style."""
    first = clean_lines(lines).where(F.col("line_no") == 1)
    return first.select(
        "file_name",
        F.col("text").alias("header_text"),
        header_fields(F.col("text")).alias("raw_names"),
        normalized_fields(header_fields(F.col("text"))).alias("column_names"),
        F.element_at(F.split("file_name", "/"), 2).alias("colour"),
        F.col("text").startswith(BOM).alias("has_bom"),
        F.regexp_replace(F.col("text"), f"^{BOM}", "").startswith('"').alias("quoted_header"),
        F.col("line").endswith("\r").alias("crlf"),
    )


def header_columns(lines: DataFrame) -> DataFrame:
    """One row per header field: ``file_name``, ``position`` (from 1), ``raw_name``, ``column_name``."""
    h = file_headers(lines)
    return h.select("file_name", F.posexplode(F.arrays_zip(F.col("raw_names").alias("raw_name"),
                                                           F.col("column_names").alias("column_name"))))\
        .select("file_name", (F.col("pos") + 1).cast("int").alias("position"),
                F.col("col.raw_name").alias("raw_name"), F.col("col.column_name").alias("column_name"))


def check_header_names(columns: DataFrame) -> None:
    """Fail when two fields of one file normalize to the same column name."""
    dup = (columns.groupBy("file_name", "column_name").count().where(F.col("count") > 1)
           .select("file_name", "column_name").limit(1).collect())
    if dup:
        raise ValueError(f"{dup[0]['file_name']}: two header fields normalize to {dup[0]['column_name']!r}")


def classified_lines(lines: DataFrame, expected_fields: int = 12) -> DataFrame:
    """Every line after the header with its ``kind``: blank, header_repeat, row or reject (wrong number of fields)."""
    body = clean_lines(lines).where(F.col("line_no") != 1)
    h = file_headers(lines).select("file_name", "header_text", "column_names", "colour")
    joined = body.join(h, "file_name", "left")
    kind = (F.when(F.col("text") == "", F.lit("blank"))
             .when(F.col("text") == F.col("header_text"), F.lit("header_repeat"))
             .when(F.col("field_count") == expected_fields, F.lit("row"))
             .otherwise(F.lit("reject")))
    return joined.withColumn("kind", kind)


def colour_flag(colour: Column) -> Column:
    return F.when(colour == "red", F.lit(1.0)).when(colour == "white", F.lit(0.0))


def named_fields(columns: list[str]) -> list[Column]:
    """A classified line's fields under its header's names, as text exactly as written.

    An empty field is null, and so is a column that the header lacks.
    """
    fields = F.transform(F.split(F.col("text"), SEPARATOR, -1), lambda f: F.when(f != "", f))
    return [F.get(fields, F.array_position(F.col("column_names"), n).cast("int") - 1).alias(n) for n in columns]


def parsed_rows(lines: DataFrame, columns: list[str], expected_fields: int = 12) -> DataFrame:
    """Sample rows: lines of white and red files with ``expected_fields`` fields, each under its header's name."""
    is_red = colour_flag(F.col("colour"))
    rows = classified_lines(lines, expected_fields).where((F.col("kind") == "row") & is_red.isNotNull())
    return rows.select("file_name", "line_no", is_red.alias("is_red"), *named_fields(columns))


def _set_aside(classified: DataFrame) -> DataFrame:
    return classified.select("file_name", "line_no", F.col("field_count").cast("int").alias("field_count"),
                             F.col("text").alias("line"))


def rejected_lines(lines: DataFrame, expected_fields: int = 12) -> DataFrame:
    """Lines that are neither blank, header nor a row of ``expected_fields`` fields."""
    return _set_aside(classified_lines(lines, expected_fields).where(F.col("kind") == "reject"))


def quarantined_lines(lines: DataFrame, expected_fields: int = 12) -> DataFrame:
    """Lines that no sample table takes: rejected ones, and rows of files that are neither white nor red."""
    no_table = (F.col("kind") == "row") & colour_flag(F.col("colour")).isNull()
    return _set_aside(classified_lines(lines, expected_fields).where((F.col("kind") == "reject") | no_table))
