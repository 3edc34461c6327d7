"""Picking up delimited sample files as they land: every file brings its own header and is taken once."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.schema import MEASUREMENTS
from cuvee.sources.landing import BOM, classified_lines, colour_flag, named_fields
from cuvee.streaming.commit import SplitBatchCommitter, read_committed

SAMPLE_COLUMNS = [*MEASUREMENTS, "quality"]
SAMPLES_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("is_red", T.DoubleType()),
                               *(T.StructField(c, T.StringType()) for c in SAMPLE_COLUMNS),
                               T.StructField("batch_id", T.LongType())])
QUARANTINE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("field_count", T.IntegerType()),
                                  T.StructField("line", T.StringType()), T.StructField("batch_id", T.LongType())])


def file_name_below(folder: str) -> Column:
    """A file's path below the landing folder, with escaped characters as they are."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.split_part(path, F.lit(urlparse(folder).path.rstrip("/") + "/"), F.lit(-1))


def landed_rows(lines: DataFrame) -> DataFrame:
    """Sample rows and quarantined lines of whole files, told apart by ``outcome``; blank lines and headers are left out.

    ``lines`` has ``file_name``, ``line``, and ``block``, where the piece of the file that it was read with starts. A file's
    first line is the first one read of its first piece. Files of other colours, and those whose header names a column
    twice, are quarantined line by line, so that they do not hold up the others.
    """
    # Spark drops a byte-order mark at the start of a file, so a header repeated with its mark has to lose it too.
    lines = lines.withColumns({"line": F.regexp_replace("line", f"^{BOM}", ""), "read": F.monotonically_increasing_id()})
    headers = lines.where("block = 0").groupBy("file_name").agg(F.min_by("line", "read").alias("line"))
    # The header is classified as a repeat of itself, and so left out like later repeats.
    body = lines.select("file_name", "line", F.lit(2).alias("line_no"))
    found = classified_lines(headers.withColumn("line_no", F.lit(1)).unionByName(body)).where("kind in ('row', 'reject')")
    is_red = colour_flag(F.col("colour"))
    usable = (F.col("kind") == "row") & is_red.isNotNull() & (F.size(F.array_distinct("column_names")) == F.size("column_names"))
    return found.select(
        F.when(F.coalesce(usable, F.lit(False)), "sample").otherwise("quarantined").alias("outcome"), "file_name",
        is_red.alias("is_red"), *named_fields(SAMPLE_COLUMNS), F.col("field_count").cast("int").alias("field_count"),
        F.when(~usable, F.col("text")).alias("line"))


def ingest_landing_files(spark: SparkSession, folder: str, workspace: str,
                         max_files_per_trigger: int | None = 1000) -> tuple[DataFrame, DataFrame]:
    """Append the rows of files that are new in ``folder`` to the sample table; returns it and the quarantine table.

    Files are found at any depth, and the second segment of their path below the folder is their colour. They must land
    whole, as by a rename. Both tables are committed once per micro-batch, so neither a crash nor another run repeats a row.
    """
    checkpoint = f"{workspace}/checkpoints/landing"
    commit = SplitBatchCommitter("outcome", {"sample": f"{workspace}/samples", "quarantined": f"{workspace}/quarantine"}, checkpoint)
    reader = spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.text(folder).select(file_name_below(folder).alias("file_name"), F.col("value").alias("line"),
                                       F.col("_metadata.file_block_start").alias("block"))
    (lines.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
     .foreachBatch(lambda batch, batch_id: commit(landed_rows(batch), batch_id)).start().awaitTermination())
    samples = read_committed(spark, f"{workspace}/samples", SAMPLES_SCHEMA)
    return samples.select(*SAMPLES_SCHEMA.names[:-1]), read_committed(
        spark, f"{workspace}/quarantine", QUARANTINE_SCHEMA).select("file_name", "field_count", "line")
