"""Streaming results of the reading topic: current readings, redelivery filtering and hourly scoring counts.

Each micro-batch is reduced to partial results that can be merged in any order: into the parts of a stored table they
belong to, or when they are read. The streams keep no state of their own, so no message can come too late to count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.functions.messages import bytes_to_text, decode_readings
from cuvee.models.frozen import FROZEN_WINE_MODEL, TreeEnsemble
from cuvee.plans.messages import DECODED_CTE
from cuvee.schema import FEATURES
from cuvee.session import new_workspace, prepare_for_decoding
from cuvee.sources.topics import DEFAULT_FILES_PER_TRIGGER, FileTopic, table_topic
from cuvee.streaming.commit import BatchCommitter, query_id_of, read_committed
from cuvee.streaming.parts import PartTable, keep_updated
from cuvee.streaming.pipeline import score_readings


def _micros(window: dt.timedelta) -> int:
    return window // dt.timedelta(microseconds=1)


COPY_WINDOWS_SCHEMA = T.StructType([
    T.StructField("window", T.LongType()), T.StructField("copy", T.BinaryType()),
    T.StructField("first", T.StructType([
        T.StructField("timestamp", T.TimestampType()), T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()), T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())])),
    T.StructField("last", T.TimestampType()), T.StructField("kept", T.BooleanType())])

#: Windows that are stored together.
PART_WINDOWS = 24


def copy_windows(records: DataFrame, window: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Per group of copies and tumbling window of width ``window``: the first copy and the last copy's time.

    Copies have byte-equal key and value and share a 128-bit hash, ``copy``. A message with a null value is a group of
    its own. A group redelivered without end costs one row per window.
    """
    def mark(text: str) -> Column:
        return F.lit(text).cast("binary")

    size = F.octet_length("key").cast("string").cast("binary")
    content = F.concat(F.coalesce(F.concat(size, mark(":"), F.col("key")), mark("none:")), F.col("value"))
    place = F.concat_ws("/", F.lit("empty"), "partition", "offset").cast("binary")
    number = F.expr(f"unix_micros(timestamp) div {_micros(window)}")
    return (records.groupBy(number.alias("window"), F.unhex(F.md5(F.coalesce(content, place))).alias("copy"))
            .agg(F.min(F.struct("timestamp", "partition", "offset", "key", "value")).alias("first"),
                 F.max("timestamp").alias("last"))
            .withColumns({"kept": F.lit(None).cast("boolean"), "part": F.expr(f"window div {PART_WINDOWS}")}))


def mark_kept(windows: DataFrame, window: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Windows merged, with the first copies ``kept`` that no earlier copy precedes by at most ``window``.

    Inside one window every later copy is less than ``window`` after the first, so only the first can
    be kept; it is kept when the previous window's last copy is more than ``window`` older. Windows
    further back are always too old. A copy once dropped stays so, whatever comes late, so its key and value are let go.
    """
    merged = windows.groupBy("part", "window", "copy").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    before = merged.select((F.col("window") + 1).alias("window"), "copy", F.col("last").alias("before"))
    gap = F.unix_micros("first.timestamp") - F.unix_micros("before")
    kept = F.coalesce(gap > _micros(window), F.lit(True))
    first = F.struct("first.timestamp", "first.partition", "first.offset",
                     *(F.when(kept, F.col(f"first.{c}")).alias(c) for c in ("key", "value")))
    return merged.join(before, ["window", "copy"], "left").select(
        "window", "copy", first.alias("first"), "last", kept.alias("kept"), "part")


def run_partial_aggregation(spark: SparkSession, source: FileTopic, folder: str, name: str,
                            aggregate: Callable[[DataFrame], DataFrame], max_files_per_trigger: int | None) -> DataFrame:
    """Commit ``aggregate`` of every new micro-batch once; returns what this stream has committed so far.

    Only batches of the checkpoint's own query are read, so a log that an earlier checkpoint wrote to does
    not count twice.
    """
    checkpoint = f"{folder}/checkpoints/{name}"
    committer = BatchCommitter({f"{folder}/{name}": aggregate}, checkpoint)
    stream = source.read_stream(spark, max_files_per_trigger=max_files_per_trigger)
    (stream.writeStream.queryName(name).option("checkpointLocation", checkpoint)
     .foreachBatch(committer).trigger(availableNow=True).start().awaitTermination())
    return read_committed(spark, f"{folder}/{name}").where(F.col("query_id") == query_id_of(spark, checkpoint))


def stream_dedupe_redeliveries(spark: SparkSession, tables_dir: str, window: dt.timedelta = dt.timedelta(hours=1),
                               workspace: str | None = None, source: FileTopic | None = None,
                               max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Stream the reading topic and keep each message unless a copy came at most ``window`` before it.

    A micro-batch reads and rewrites only what is stored of the times around its own messages. Messages may arrive in any
    order: a late one can take the place of a kept one.
    """
    folder = workspace or new_workspace(spark, "stream")
    table = PartTable(spark, f"{folder}/copy_windows", COPY_WINDOWS_SCHEMA)
    keep_updated(table, source or table_topic(tables_dir, "source_messages"), f"{folder}/checkpoints/copy_windows",
                 lambda batch: copy_windows(batch, window), lambda rows: mark_kept(rows, window), reach=1,
                 max_files_per_trigger=max_files_per_trigger)
    return table.read().where("kept").select(
        "first.partition", "first.offset", bytes_to_text("first.key").alias("key"),
        bytes_to_text("first.value").alias("value"), "first.timestamp")


LATEST_SCHEMA = T.StructType(
    [T.StructField("key", T.BinaryType()), T.StructField("processingTime", T.TimestampType()),
     T.StructField("timestamp", T.TimestampType()), T.StructField("partition", T.IntegerType()),
     T.StructField("offset", T.LongType()), *(T.StructField(f, T.DoubleType()) for f in FEATURES)])


def newest_readings(readings: DataFrame) -> DataFrame:
    """Each key's reading that was measured last; of those measured at once, the one that came last."""
    rest = [f.name for f in LATEST_SCHEMA if f.name != "key"]
    return readings.groupBy("part", "key").agg(F.max(F.struct(*rest)).alias("newest")).select("key", "newest.*", "part")


def latest_reading_per_sample(spark: SparkSession, tables_dir: str, n_parts: int = 64, workspace: str | None = None,
                              source: FileTopic | None = None,
                              max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Every sample's current measurements, updated in place as readings arrive; late ones never replace newer ones.

    Samples are dealt to ``n_parts`` parts by key, and a micro-batch rewrites only those it has readings for. Choose so many
    that a part fits a few files; the number is fixed once the table exists.
    """
    prepare_for_decoding(spark)
    folder = workspace or new_workspace(spark, "stream")

    def reduce(batch: DataFrame) -> DataFrame:
        read = decode_readings(batch, "value").where("accepted and key is not null and processingTime is not null")
        return newest_readings(read.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(n_parts))))

    table = PartTable(spark, f"{folder}/latest", LATEST_SCHEMA)
    keep_updated(table, source or table_topic(tables_dir, "source_messages"), f"{folder}/checkpoints/latest",
                 reduce, newest_readings, max_files_per_trigger=max_files_per_trigger)
    return table.read().drop("timestamp", "part")


def hourly_yes_counts(records: DataFrame, model: TreeEnsemble = FROZEN_WINE_MODEL) -> DataFrame:
    """Per hour of measurement: readings scored and readings called good."""
    scored = score_readings(records, model).where(F.col("accepted") & F.col("processingTime").isNotNull())
    return scored.groupBy(F.date_trunc("hour", "processingTime").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("prediction")).alias("yes"))


def stream_hourly_yes_rate(spark: SparkSession, tables_dir: str, workspace: str | None = None,
                           source: FileTopic | None = None,
                           max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Streaming hourly scoring counts; late readings update their hour however late they are."""
    prepare_for_decoding(spark)
    parts = run_partial_aggregation(
        spark, source or table_topic(tables_dir, "source_messages"), workspace or new_workspace(spark, "stream"),
        "hourly_counts", hourly_yes_counts, max_files_per_trigger)
    return parts.groupBy("hour").agg(F.sum("readings").alias("readings"), F.sum("yes").alias("yes"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).
STREAM_DEDUPE_REDELIVERIES_SQL = """
WITH o AS (SELECT *, lag(timestamp) OVER (PARTITION BY key, value ORDER BY timestamp, partition, "offset") AS prev
           FROM source_messages)
SELECT partition, "offset", CASE WHEN key IS NOT NULL THEN decode(key) END AS key,
       CASE WHEN value IS NOT NULL THEN decode(value) END AS value, timestamp
FROM o WHERE value IS NULL OR prev IS NULL OR timestamp - prev > INTERVAL 1 HOUR
"""

LATEST_READING_PER_SAMPLE_SQL = f"""
WITH {DECODED_CTE.strip()}
SELECT key, processingTime, partition, "offset", {", ".join(FEATURES)}
FROM d WHERE accepted AND key IS NOT NULL AND processingTime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key ORDER BY processingTime DESC, timestamp DESC, partition DESC, "offset" DESC) = 1
"""

STREAM_HOURLY_YES_RATE_SQL = f"""
WITH {DECODED_CTE.strip()},
f AS (SELECT *, CASE WHEN alcohol IS NULL OR volatile_acidity IS NULL OR sulphates IS NULL THEN NULL ELSE
        (CASE WHEN alcohol <= 10.25 THEN -0.75 WHEN alcohol <= 11.75 THEN -0.25 ELSE 0.5 END)
        + 0.5 * (CASE WHEN volatile_acidity <= 0.3125 THEN 0.25 ELSE -0.5 END)
        + 0.5 * (CASE WHEN sulphates <= 0.5 THEN -0.25 ELSE 0.25 END) END AS margin
      FROM d WHERE accepted AND processingTime IS NOT NULL)
SELECT date_trunc('hour', timezone('UTC', processingTime)) AS hour, count(*) AS readings, count_if(margin > 0) AS yes
FROM f GROUP BY ALL
"""
