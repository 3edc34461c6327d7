"""Names and schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven lab measurements of a wine sample, in the order they are sent and scored.
MEASUREMENTS = [
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
    "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "pH", "sulphates", "alcohol",
]

# Model input: the measurements as numbers plus the colour flag.
FEATURES = MEASUREMENTS + ["is_red"]

# Grades at or above this value are good wine.
GOOD_GRADE = 7

SIGNATURE = T.StructType([T.StructField(name, T.DoubleType(), True) for name in FEATURES])

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

SAMPLE_TABLE_SCHEMA = T.StructType(
    [T.StructField("sample_id", T.LongType(), True)]
    + [T.StructField(name, T.StringType(), True) for name in MEASUREMENTS]
    + [T.StructField("quality", T.StringType(), True)]
)

SCORED_SCHEMA = T.StructType(
    [T.StructField("event_key", T.StringType(), True)]
    + [T.StructField(name, T.StringType(), True) for name in MEASUREMENTS]
    + [T.StructField("is_red", T.DoubleType(), True),
       T.StructField("good_quality_prediction", T.StringType(), True),
       T.StructField("batch_id", T.LongType(), True)]
)

PARAM_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
]))

METRIC_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.DoubleType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("step", T.LongType(), True),
]))

RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), True),
    T.StructField("experiment_id", T.LongType(), True),
    T.StructField("run_name", T.StringType(), True),
    T.StructField("parent_run_id", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("start_time", T.TimestampType(), True),
    T.StructField("end_time", T.TimestampType(), True),
    T.StructField("params", PARAM_SCHEMA, True),
    T.StructField("metrics", METRIC_SCHEMA, True),
    T.StructField("artifact_uri", T.StringType(), True),
])

MODEL_VERSIONS_SCHEMA = T.StructType([
    T.StructField("name", T.StringType(), True),
    T.StructField("version", T.StringType(), True),
    T.StructField("run_id", T.StringType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("creation_time", T.TimestampType(), True),
])

MODEL_ALIASES_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("alias", T.StringType(), True),
    T.StructField("version", T.StringType(), True),
    T.StructField("set_at", T.TimestampType(), True),
    T.StructField("action", T.StringType(), True),
])
