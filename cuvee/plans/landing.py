"""Jobs that read landing CSV files: header report, quarantine, per-file summary and table loading."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.schema import MEASUREMENTS
from cuvee.session import new_workspace
from cuvee.sources import landing
from cuvee.sources.tables import ensure_namespace, read_table, table_overwrite, table_replace

LANDING_TABLE = "landing_csv_lines"
SAMPLE_COLUMNS = MEASUREMENTS + ["quality"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDING_TABLE)


def landing_header_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing file's header fields with their normalized column names."""
    cols = landing.header_columns(_lines(spark, tables_dir))
    landing.check_header_names(cols)
    return cols


def landing_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that cannot be read as a sample row (wrong number of fields)."""
    return landing.rejected_lines(_lines(spark, tables_dir))


def landing_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: colour, header style, readable rows and rejected, blank and repeated-header lines."""
    lines = _lines(spark, tables_dir)
    counts = landing.classified_lines(lines).groupBy("file_name").agg(
        F.count_if(F.col("kind") == "row").alias("rows"),
        F.count_if(F.col("kind") == "reject").alias("rejects"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"),
        F.count_if(F.col("kind") == "header_repeat").alias("header_repeats"),
    )
    heads = landing.file_headers(lines).select("file_name", "colour", "has_bom", "quoted_header", "crlf")
    out = heads.join(counts, "file_name", "left")
    return out.select("file_name", "colour", "has_bom", "quoted_header", "crlf",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("rows", "rejects", "blank_lines", "header_repeats")])


def parse_landing_rows(lines: DataFrame) -> DataFrame:
    """Sample rows of landing files, after checking that header names do not collide."""
    landing.check_header_names(landing.header_columns(lines))
    return landing.parsed_rows(lines, SAMPLE_COLUMNS)


def load_sample_tables(rows: DataFrame, rejects: DataFrame, namespace: str, location: str) -> dict[str, str]:
    """Create the namespace and replace the white, red, inference test and quarantine tables.

    Each call writes to folders of its own under ``location``, so tables that an earlier call returned
    stay readable.

    The inference test table is the white rows without ``quality`` and with ``is_red`` 0.0; lines that
    no table takes go to a quarantine table with their file and line number.
    """
    spark = rows.sparkSession
    ensure_namespace(spark, namespace, location)
    names = {k: f"{namespace}.{k}" for k in ("white_wine", "red_wine", "model_inference_test", "landing_rejects")}
    folder = f"{location.rstrip('/')}/load-{uuid.uuid4().hex[:12]}"
    table_replace(rows.where(F.col("is_red") == 0.0), names["white_wine"], f"{folder}/white_wine")
    table_replace(rows.where(F.col("is_red") == 1.0), names["red_wine"], f"{folder}/red_wine")
    white = spark.read.table(names["white_wine"])
    table_overwrite(white.drop("quality").withColumn("is_red", F.lit(0.0)), names["model_inference_test"],
                    f"{folder}/model_inference_test")
    table_replace(rejects, names["landing_rejects"], f"{folder}/landing_rejects")
    return names


def prepare_sample_tables(spark: SparkSession, tables_dir: str, namespace: str = "wine_lab",
                          location: str | None = None) -> DataFrame:
    """Load landing files into white and red sample tables and derive the inference test table."""
    lines = _lines(spark, tables_dir)
    rows = parse_landing_rows(lines)
    location = location or new_workspace(spark, "tables")
    names = load_sample_tables(rows, landing.quarantined_lines(lines), namespace, location)
    return spark.read.table(names["white_wine"]).unionByName(spark.read.table(names["red_wine"]))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).
_CLEAN = """
c AS (SELECT *, regexp_replace(line, '\\r$', '') AS text FROM landing_csv_lines),
h AS (SELECT file_name, text AS header_text, string_split(regexp_replace(text, '^' || chr(65279), ''), ';') AS raw0,
             line LIKE '%' || chr(13) AS crlf, starts_with(text, chr(65279)) AS has_bom,
             starts_with(regexp_replace(text, '^' || chr(65279), ''), '"') AS quoted_header,
             string_split(file_name, '/')[2] AS colour
      FROM c WHERE line_no = 1),
k AS (SELECT c.file_name, c.line_no, c.text, len(string_split(c.text, ';')) AS field_count, h.header_text,
             CASE WHEN c.text = '' THEN 'blank' WHEN c.text = h.header_text THEN 'header_repeat'
                  WHEN len(string_split(c.text, ';')) = 12 THEN 'row' ELSE 'reject' END AS kind
      FROM c LEFT JOIN h USING (file_name) WHERE c.line_no <> 1)"""

LANDING_HEADER_COLUMNS_SQL = f"""
WITH {_CLEAN.strip()},
e AS (SELECT file_name, unnest(raw0) AS f, generate_subscripts(raw0, 1) AS position FROM h)
SELECT file_name, CAST(position AS INTEGER) AS position, regexp_replace(f, '^"(.*)"$', '\\1') AS raw_name,
       replace(regexp_replace(f, '^"(.*)"$', '\\1'), ' ', '_') AS column_name
FROM e
"""

LANDING_LINE_REJECTS_SQL = f"""
WITH {_CLEAN.strip()}
SELECT file_name, line_no, CAST(field_count AS INTEGER) AS field_count, text AS line FROM k WHERE kind = 'reject'
"""

LANDING_FILE_SUMMARY_SQL = f"""
WITH {_CLEAN.strip()},
g AS (SELECT file_name, count_if(kind = 'row') AS rows, count_if(kind = 'reject') AS rejects,
             count_if(kind = 'blank') AS blank_lines, count_if(kind = 'header_repeat') AS header_repeats
      FROM k GROUP BY file_name)
SELECT h.file_name, colour, has_bom, quoted_header, crlf, coalesce(rows, 0) AS rows, coalesce(rejects, 0) AS rejects,
       coalesce(blank_lines, 0) AS blank_lines, coalesce(header_repeats, 0) AS header_repeats
FROM h LEFT JOIN g USING (file_name)
"""

_FIELD = ("list_transform(string_split(k.text, ';'), lambda f: CASE WHEN f = '' THEN NULL ELSE f END)"
          "[list_position(list_transform(h.raw0, lambda f: replace(regexp_replace(f, '^\"(.*)\"$', '\\1'), ' ', '_')), '{n}')]")

PREPARE_SAMPLE_TABLES_SQL = f"""
WITH {_CLEAN.strip()}
SELECT k.file_name, k.line_no, CASE h.colour WHEN 'red' THEN 1.0 WHEN 'white' THEN 0.0 END::DOUBLE AS is_red,
       {", ".join(_FIELD.format(n=n) + " AS " + n for n in SAMPLE_COLUMNS)}
FROM k JOIN h USING (file_name) WHERE kind = 'row'
"""
