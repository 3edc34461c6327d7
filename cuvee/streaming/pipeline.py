"""The scoring pipeline: table to topic, topic to scored table, scored table to topic.

Two streaming queries with separate checkpoints, the second reading the first's table, so each
reading is scored once however many sinks follow. Decoding and scoring are one narrow plan on the
executors (JSON parse, ``CASE`` trees, no Python, no shuffle); the driver only commits batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cuvee.functions.keys import key_bytes, random_event_key, stable_event_key
from cuvee.functions.messages import bytes_to_text, decode_readings, encode_record, format_instant
from cuvee.models.frozen import FROZEN_WINE_MODEL, TreeEnsemble
from cuvee.models.serving import ServedModel, ServingAlias
from cuvee.operators.columns import prediction_label
from cuvee.plans.messages import DECODED_CTE
from cuvee.schema import MEASUREMENTS, SCORED_SCHEMA
from cuvee.session import new_workspace, prepare_for_decoding, use_utc
from cuvee.sources.tables import read_table
from cuvee.sources.topics import RECORD_SCHEMA, FileTopic, KafkaTopic, table_path_pattern, table_topic
from cuvee.streaming.commit import PinnedVersions, SplitBatchCommitter, read_committed

Topic = FileTopic | KafkaTopic

SCORED_COLUMNS = ["partition", "offset", "key", *MEASUREMENTS, "is_red", "good_quality_prediction"]

SCORED_TABLE_SCHEMA = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
     T.StructField("key", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASUREMENTS]
    + [T.StructField("is_red", T.DoubleType()), T.StructField("good_quality_prediction", T.StringType()),
       T.StructField("query_id", T.StringType()), T.StructField("batch_id", T.LongType())]
)

TARGET_VALUE_SCHEMA = T.StructType(
    [T.StructField(m, T.DoubleType()) for m in MEASUREMENTS]
    + [T.StructField("is_red", T.DoubleType()), T.StructField("good_quality_prediction", T.StringType()),
       T.StructField("processingTime", T.StringType())]
)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def score_readings(records: DataFrame, model: TreeEnsemble = FROZEN_WINE_MODEL) -> DataFrame:
    """Decode topic records and score the accepted ones; batch or streaming, one row out per row in."""
    decoded = decode_readings(records, "value")
    scored = model.transform(decoded)
    return scored.withColumn("good_quality_prediction",
                             F.when(F.col("accepted"), prediction_label(F.col("prediction"))))


# ---------------------------------------------------------------------------------------------
# Publishing a table to a topic (batch).
def test_table(white: DataFrame) -> DataFrame:
    """The unlabelled inference test table: white samples without ``quality`` and with ``is_red`` 0.0."""
    return white.drop("quality").withColumn("is_red", F.lit(0.0).cast("double"))


def table_records(table: DataFrame, at: dt.datetime, key) -> DataFrame:
    """Keyed, time-stamped JSON records of a table's measurements and colour."""
    fields = [F.col(m) for m in MEASUREMENTS] + [F.col("is_red"), F.lit(format_instant(at)).alias("processingTime")]
    return table.select(*encode_record(key_bytes(key), fields))


def publish_table(table: DataFrame, topic: Topic, at: dt.datetime | None = None, stable_keys: bool = False) -> None:
    """Replay ``table`` into ``topic``; keys are new random hex, or md5 of ``sample_id`` when stable."""
    key = stable_event_key("sample_id") if stable_keys else random_event_key()
    topic.publish(table_records(table, at or _now(), key))


def publish_table_to_topic(spark: SparkSession, tables_dir: str, at: dt.datetime | None = None,
                           topic_path: str | None = None) -> DataFrame:
    """Replay the unlabelled test table into the source topic as keyed, time-stamped JSON records."""
    topic = FileTopic(topic_path or f"{new_workspace(spark, 'topic')}/source", RECORD_SCHEMA)
    publish_table(test_table(read_table(spark, tables_dir, "white_wine")), topic, at)
    return topic.read(spark)


def publish_stable_keys(spark: SparkSession, tables_dir: str, at: dt.datetime | None = None,
                        topic_path: str | None = None) -> DataFrame:
    """As ``publish_table_to_topic`` with keys derived from the sample, so redeliveries can be dropped."""
    topic = FileTopic(topic_path or f"{new_workspace(spark, 'topic')}/source", RECORD_SCHEMA)
    publish_table(test_table(read_table(spark, tables_dir, "white_wine")), topic, at, stable_keys=True)
    return topic.read(spark)


# ---------------------------------------------------------------------------------------------
# Query 1: topic -> scored table (+ rejects).
def outcome_rows(scored: DataFrame, *more: str) -> DataFrame:
    """Scored and rejected records in one frame, told apart by ``outcome`` ('scored' / 'rejected').

    Rejected rows carry their value text and reason; scored rows carry numbers and the prediction. Columns named in
    ``more`` are kept too.
    """
    rejected = ~F.col("accepted")
    return scored.select(
        F.when(F.col("accepted"), F.lit("scored")).otherwise(F.lit("rejected")).alias("outcome"),
        "partition", "offset", bytes_to_text("key").alias("key"), *MEASUREMENTS, "is_red", "good_quality_prediction",
        F.when(rejected, bytes_to_text("value")).alias("value"), "reason", *more)


def score_batches(serving: ServingAlias, commit: Callable[[DataFrame, int], None],
                  checkpoint: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` target that scores topic records with the version the alias points to when a batch begins.

    A new release takes over at the next micro-batch without a restart. Every row names its version; readings that lack
    a number are not called good.
    """
    versions, load = PinnedVersions(checkpoint, serving.version), cache(serving.load)

    def score(batch: DataFrame, batch_id: int) -> None:
        model: ServedModel = load(versions.of(batch.sparkSession, batch_id))
        scored = model.score(decode_readings(batch, "value")).withColumns({
            "good_quality_prediction": F.when(F.col("accepted"), prediction_label(F.coalesce("prediction", F.lit(False)))),
            "version": F.lit(model.version).cast("int")})
        commit(outcome_rows(scored, "version"), batch_id)

    return score


def start_topic_to_table(spark: SparkSession, source: Topic, scored_path: str, rejects_path: str,
                         checkpoint: str, model: TreeEnsemble | ServingAlias = FROZEN_WINE_MODEL,
                         max_per_trigger: int | None = None, fail_after_batch: int | None = None,
                         query_name: str = "score_topic_to_table") -> StreamingQuery:
    """Start the first query: decode and score every record, commit each micro-batch once.

    Each batch is written a single time and split into the scored table and ``rejects_path`` (records
    that failed to decode, with their reason). The query processes what is available and stops; rerun
    it with the same checkpoint to pick up only new input. With a serving alias as ``model``, each batch is
    scored by the registered version it points to, and scored rows have a ``version``.
    """
    prepare_for_decoding(spark)
    if isinstance(source, KafkaTopic):
        stream = source.read_stream(spark, max_offsets_per_trigger=max_per_trigger)
    else:
        stream = source.read_stream(spark, max_files_per_trigger=max_per_trigger)
    committer = SplitBatchCommitter("outcome", {"scored": scored_path, "rejected": rejects_path}, checkpoint,
                                    fail_after_batch)
    if isinstance(model, ServingAlias):
        rows, write = stream, score_batches(model, committer, checkpoint)
    else:
        rows, write = outcome_rows(score_readings(stream, model)), committer
    return (rows.writeStream.queryName(query_name).option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(availableNow=True).start())


def read_scored(spark: SparkSession, scored_path: str) -> DataFrame:
    return read_committed(spark, scored_path, SCORED_TABLE_SCHEMA).drop("query_id")


def score_topic_by_alias(spark: SparkSession, source: Topic, serving: ServingAlias, workspace: str,
                         max_per_trigger: int | None = None) -> DataFrame:
    """Stream a topic into a scored table with the registered model that an alias names; all rows scored so far."""
    start_topic_to_table(spark, source, f"{workspace}/scored", f"{workspace}/rejects",
                         f"{workspace}/checkpoints/topic_to_table", serving, max_per_trigger).awaitTermination()
    scored = T.StructType([*SCORED_TABLE_SCHEMA.fields, T.StructField("version", T.IntegerType())])
    return read_committed(spark, f"{workspace}/scored", scored).select(*SCORED_COLUMNS, "batch_id", "version")


def score_topic_to_table(spark: SparkSession, tables_dir: str, workspace: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the reading topic from its earliest record into the scored table, batch by batch."""
    ws = workspace or new_workspace(spark, "stream")
    source = table_topic(tables_dir, "source_messages")
    q = start_topic_to_table(spark, source, f"{ws}/scored", f"{ws}/rejects", f"{ws}/checkpoints/topic_to_table",
                             max_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return read_scored(spark, f"{ws}/scored").select(*SCORED_COLUMNS, "batch_id")


# ---------------------------------------------------------------------------------------------
# Query 2: scored table -> topic.
def scored_table_stream(spark: SparkSession, scored_path: str, schema: T.StructType = SCORED_TABLE_SCHEMA,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(scored_path)


def scored_records(scored: DataFrame, at: dt.datetime, key_col: str | None = "key") -> DataFrame:
    """Target-topic records: measurements, colour, prediction and the stamp; ``batch_id`` is not sent.

    The key is the source record's key when ``key_col`` is given, else a new random one.
    """
    use_utc(scored.sparkSession)
    key = F.col(key_col) if key_col else random_event_key()
    fields = [F.col(m) for m in MEASUREMENTS] + [F.col("is_red"), F.col("good_quality_prediction"),
                                                  F.lit(format_instant(at)).alias("processingTime")]
    return scored.select(*encode_record(key_bytes(key), fields))


def start_table_to_topic(stream: DataFrame, target: Topic, checkpoint: str, at: dt.datetime | None,
                         key_col: str | None = "key", query_name: str = "republish_scored_table") -> StreamingQuery:
    """Start the second query: publish each scored row to the target topic.

    All rows carry one instant, ``at`` or the time of this call, however many micro-batches they take.
    """
    writer = target.sink(scored_records(stream, at or _now(), key_col))
    return (writer.queryName(query_name).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def republish_scored_table(spark: SparkSession, tables_dir: str, at: dt.datetime | None = None,
                           workspace: str | None = None) -> DataFrame:
    """Read the scored table as a stream and publish every row to the target topic as keyed JSON."""
    ws = workspace or new_workspace(spark, "stream")
    stream = scored_table_stream(spark, table_path_pattern(tables_dir, "scored_readings"), SCORED_SCHEMA)
    target = FileTopic(f"{ws}/target", RECORD_SCHEMA)
    start_table_to_topic(stream, target, f"{ws}/checkpoints/table_to_topic", at, key_col=None) \
        .awaitTermination()
    return target.read(spark)


def decode_target(records: DataFrame) -> DataFrame:
    """Target-topic records back as columns (key as text)."""
    v = F.from_json(bytes_to_text("value"), TARGET_VALUE_SCHEMA)
    return records.select(bytes_to_text("key").alias("key"), v.alias("_v")).select(
        "key", *[F.col(f"_v.{m}").alias(m) for m in MEASUREMENTS], F.col("_v.is_red").alias("is_red"),
        F.col("_v.good_quality_prediction").alias("good_quality_prediction"),
        F.col("_v.processingTime").try_cast("timestamp").alias("processingTime"))


def run_scoring_pipeline(spark: SparkSession, source: Topic, workspace: str, at: dt.datetime | None = None,
                         model: TreeEnsemble | ServingAlias = FROZEN_WINE_MODEL, max_per_trigger: int | None = None,
                         fail_after_batch: int | None = None) -> dict[str, str]:
    """Run both queries over what is available: topic to scored table, then scored table to topic."""
    paths = {"scored": f"{workspace}/scored", "rejects": f"{workspace}/rejects", "target": f"{workspace}/target",
             "checkpoint_1": f"{workspace}/checkpoints/topic_to_table",
             "checkpoint_2": f"{workspace}/checkpoints/table_to_topic"}
    start_topic_to_table(spark, source, paths["scored"], paths["rejects"], paths["checkpoint_1"], model,
                         max_per_trigger, fail_after_batch).awaitTermination()
    stream = scored_table_stream(spark, paths["scored"], max_files_per_trigger=max_per_trigger)
    start_table_to_topic(stream, FileTopic(paths["target"], RECORD_SCHEMA), paths["checkpoint_2"], at) \
        .awaitTermination()
    return paths


def score_stream_to_topic(spark: SparkSession, tables_dir: str, at: dt.datetime | None = None,
                          workspace: str | None = None, max_per_trigger: int | None = None) -> DataFrame:
    """The flagship: score the reading topic, commit scored batches, republish them to the target topic.

    Returns the target topic decoded: one row per accepted reading, redeliveries kept.
    ``max_per_trigger`` bounds each micro-batch (files here, offsets on Kafka).
    """
    ws = workspace or new_workspace(spark, "stream")
    paths = run_scoring_pipeline(spark, table_topic(tables_dir, "source_messages"), ws, at,
                                 max_per_trigger=max_per_trigger)
    return decode_target(FileTopic(paths["target"], RECORD_SCHEMA).read(spark))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).
SCORE_TOPIC_TO_TABLE_SQL = f"""
WITH {DECODED_CTE.strip()},
f AS (SELECT *, CASE WHEN alcohol IS NULL OR volatile_acidity IS NULL OR sulphates IS NULL THEN NULL ELSE
        (CASE WHEN alcohol <= 10.25 THEN -0.75 WHEN alcohol <= 11.75 THEN -0.25 ELSE 0.5 END)
        + 0.5 * (CASE WHEN volatile_acidity <= 0.3125 THEN 0.25 ELSE -0.5 END)
        + 0.5 * (CASE WHEN sulphates <= 0.5 THEN -0.25 ELSE 0.25 END) END AS margin
      FROM d WHERE accepted)
SELECT partition, "offset", key_text AS key, {", ".join(MEASUREMENTS)}, is_red,
       CASE WHEN margin > 0 THEN 'yes' ELSE 'no' END AS good_quality_prediction, CAST(0 AS BIGINT) AS batch_id
FROM f
"""


def score_stream_to_topic_sql(at: dt.datetime) -> str:
    """Reference SQL for the flagship at a given stamp."""
    body = SCORE_TOPIC_TO_TABLE_SQL.replace(", CAST(0 AS BIGINT) AS batch_id", "")
    stamp = format_instant(at)
    return (f"SELECT key, {', '.join(MEASUREMENTS)}, is_red, good_quality_prediction, "
            f"CAST('{stamp}' AS TIMESTAMPTZ) AS processingTime FROM ({body})")

