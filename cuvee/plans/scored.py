"""Jobs over the scored table that the scoring stream appends to, one micro-batch at a time."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.functions.messages import decode_readings
from cuvee.models.frozen import FROZEN_WINE_MODEL, TreeEnsemble
from cuvee.models.signature import enforce_signature
from cuvee.operators.columns import stored_prediction
from cuvee.operators.samples import with_numbers
from cuvee.plans.messages import DECODED_CTE
from cuvee.plans.sample_sql import margin_sql, number_sql
from cuvee.schema import MEASUREMENTS
from cuvee.session import new_workspace, use_utc
from cuvee.sources.tables import ensure_namespace, read_table, table_replace

SCORED_TABLE = "scored_readings"


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SCORED_TABLE)


def _prediction_counts(p):
    return [F.count(F.lit(1)).alias("rows"), F.count_if(p == "yes").alias("yes"), F.count_if(p == "no").alias("no"),
            F.count_if(p.isNull() | ~p.isin("yes", "no")).alias("null_predictions")]


def scored_yes_rate_by_colour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of readings called good, per colour."""
    out = _scored(spark, tables_dir).groupBy("is_red").agg(*_prediction_counts(F.col("good_quality_prediction")))
    return out.withColumn("yes_share", F.try_divide(F.col("yes").cast("double"), (F.col("yes") + F.col("no")).cast("double")))


def scored_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch: rows, predictions by value and rows written twice.

    Distinct rows come from one aggregation over all columns, counted again per batch: no join.
    """
    df = _scored(spark, tables_dir)
    p = F.col("good_quality_prediction")
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy("batch_id").agg(
        F.sum("_copies").alias("rows"),
        F.sum(F.when(p == "yes", F.col("_copies")).otherwise(0)).alias("yes"),
        F.sum(F.when(p == "no", F.col("_copies")).otherwise(0)).alias("no"),
        F.sum(F.when(p.isNull(), F.col("_copies")).otherwise(0)).alias("null_predictions"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"),
    ).select("batch_id", *[F.col(c).cast("bigint").alias(c) for c in
                           ("rows", "yes", "no", "null_predictions", "repeated_rows")])


def scored_vs_frozen_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored predictions against the frozen model's on the same readings, per colour."""
    cols = ["alcohol", "volatile_acidity", "sulphates"]
    df = _scored(spark, tables_dir).select("is_red", "good_quality_prediction", *cols)
    df = FROZEN_WINE_MODEL.transform(with_numbers(df, cols)).withColumn("_stored", stored_prediction())
    both = F.col("_stored").isNotNull() & F.col("prediction").isNotNull()
    return df.groupBy("is_red").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(both).alias("compared"),
        F.count_if(both & (F.col("_stored") == F.col("prediction"))).alias("agree"),
        F.count_if(both & (F.col("_stored") != F.col("prediction"))).alias("disagree"),
    )


def enforce_scoring_signature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scored table fitted to the scoring model's input signature by column name."""
    return enforce_signature(_scored(spark, tables_dir))


def replace_rows(spark: SparkSession, table: str, rows: DataFrame, location_root: str) -> DataFrame:
    """Replace a table's contents by ``rows`` in one catalog step.

    The rows are written to a fresh folder first; the table is then pointed at that folder,
    so a reader sees either the old rows or the new ones, never a half-written table.
    """
    target = f"{location_root.rstrip('/')}/{table.replace('.', '_')}_{uuid.uuid4().hex[:12]}"
    rows.write.parquet(target)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{target}'")
    spark.catalog.refreshTable(table)
    return spark.read.table(table)


def dedupe_table(spark: SparkSession, table: str, location_root: str) -> DataFrame:
    """Replace a table's contents by its distinct rows in one catalog step."""
    return replace_rows(spark, table, spark.read.table(table).distinct(), location_root)


def dedupe_scored_table(spark: SparkSession, tables_dir: str, namespace: str = "wine_lab",
                        location: str | None = None) -> DataFrame:
    """Remove rows that a failed commit wrote twice from (a catalog copy of) the scored table."""
    location = location or new_workspace(spark, "tables")
    ensure_namespace(spark, namespace, location)
    table = f"{namespace}.scored_readings"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    seed = f"{location.rstrip('/')}/scored_readings_{uuid.uuid4().hex[:12]}"
    _scored(spark, tables_dir).write.format("parquet").option("path", seed).saveAsTable(table)
    return dedupe_table(spark, table, location)


def scored_latency_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch of the scoring stream: how long after measurement its rows were committed.

    Rows written twice count once. Batches without a commit, and rows without a time, have no latency.
    """
    use_utc(spark)
    rows = read_table(spark, tables_dir, "scored_offsets").distinct()
    commits = read_table(spark, tables_dir, "batch_commits").select("batch_id", "committed_at")
    latency = (F.unix_micros("committed_at") - F.unix_micros("measured_at")) / 1e6
    return (rows.join(commits, "batch_id", "left").withColumn("latency", latency)
            .groupBy("batch_id").agg(
                F.max("committed_at").alias("committed_at"), F.count("*").alias("rows"),
                F.count_if(F.col("measured_at").isNull()).alias("untimed_rows"), F.min("latency").alias("min_seconds"),
                F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY latency)").alias("p50_seconds"),
                F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY latency)").alias("p95_seconds"),
                F.max("latency").alias("max_seconds")))


def audit_scored_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic positions that the scoring stream lost, scored more than once, or should not have scored."""
    position = ["topic", "partition", "offset"]
    messages = decode_readings(read_table(spark, tables_dir, "source_messages")).select(
        "topic", F.col("partition").cast("bigint").alias("partition"), "offset", "accepted")
    scored = read_table(spark, tables_dir, "scored_offsets").groupBy(*position).agg(F.count("*").alias("scored_rows"))
    both = messages.join(scored, position, "full").select(
        *position, F.coalesce("accepted", F.lit(False)).alias("accepted"), F.coalesce("scored_rows", F.lit(0)).alias("scored_rows"))
    problem = (F.when(F.col("accepted") & (F.col("scored_rows") == 0), "lost")
               .when(F.col("accepted") & (F.col("scored_rows") > 1), "repeated")
               .when(~F.col("accepted") & (F.col("scored_rows") > 0), "unexpected"))
    return both.withColumn("problem", problem).where("problem is not null").drop("accepted")


def repaired_rows(messages: DataFrame, stored: DataFrame, model: TreeEnsemble = FROZEN_WINE_MODEL) -> DataFrame:
    """One row per accepted message's position: the earliest row stored for it, or the message scored now.

    ``stored`` has the columns of the result. Stored rows and messages meet in one aggregation by position, which reduces
    repeats before they are shuffled. Messages scored now form the batch after the last.
    """
    position = [F.col("topic"), F.col("partition").cast("bigint").alias("partition"), "offset"]
    answer = F.when(F.coalesce("prediction", F.lit(False)), "yes").otherwise("no")
    read = model.transform(decode_readings(messages)).where("accepted").select(
        *position, F.struct(F.col("processingTime").alias("measured_at"), answer.alias("answer")).alias("message"))
    held = stored.select(*position, F.struct(
        "batch_id", F.col("measured_at").isNull().alias("untimed"), "measured_at",
        F.col("good_quality_prediction").alias("answer")).alias("held"))
    both = (read.unionByName(held, allowMissingColumns=True).groupBy("topic", "partition", "offset")
            .agg(F.min("held").alias("held"), F.min("message").alias("message")).where("message is not null"))
    following = stored.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0))).first()[0]
    lost = F.col("held").isNull()

    def kept_or_new(name: str) -> Column:
        return F.when(lost, F.col(f"message.{name}")).otherwise(F.col(f"held.{name}"))

    return both.select("topic", "partition", "offset", F.coalesce("held.batch_id", F.lit(following).cast("bigint")).alias("batch_id"),
                       kept_or_new("measured_at").alias("measured_at"), lost.alias("added"),
                       kept_or_new("answer").alias("good_quality_prediction"))


def repair_scored_offsets(spark: SparkSession, tables_dir: str, namespace: str = "wine_lab",
                          location: str | None = None) -> DataFrame:
    """Repair (a catalog copy of) the scoring stream's table after failed commits.

    Lost messages are scored; repeated rows, and rows of messages that should have been rejected, are dropped.
    """
    use_utc(spark)
    location = location or new_workspace(spark, "tables")
    ensure_namespace(spark, namespace, location)
    table = f"{namespace}.scored_offsets"
    stored = read_table(spark, tables_dir, "scored_offsets").select(
        "topic", "partition", "offset", "batch_id", "measured_at", F.lit(False).alias("added"),
        F.lit(None).cast("string").alias("good_quality_prediction"))
    table_replace(stored, table, f"{location.rstrip('/')}/scored_offsets_{uuid.uuid4().hex[:12]}")
    messages = read_table(spark, tables_dir, "source_messages")
    return replace_rows(spark, table, repaired_rows(messages, spark.read.table(table)), location)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).
SCORED_YES_RATE_BY_COLOUR_SQL = """
SELECT is_red, count(*) AS rows, count_if(good_quality_prediction = 'yes') AS yes,
       count_if(good_quality_prediction = 'no') AS no,
       count_if(good_quality_prediction IS NULL OR good_quality_prediction NOT IN ('yes', 'no')) AS null_predictions,
       count_if(good_quality_prediction = 'yes') / nullif(count_if(good_quality_prediction IN ('yes', 'no')), 0) AS yes_share
FROM scored_readings GROUP BY is_red
"""

SCORED_BATCH_SUMMARY_SQL = """
WITH d AS (SELECT batch_id, count(*) AS n FROM (SELECT DISTINCT * FROM scored_readings) GROUP BY batch_id)
SELECT s.batch_id, count(*) AS rows, count_if(good_quality_prediction = 'yes') AS yes,
       count_if(good_quality_prediction = 'no') AS no, count_if(good_quality_prediction IS NULL) AS null_predictions,
       count(*) - any_value(d.n) AS repeated_rows
FROM scored_readings s JOIN d USING (batch_id) GROUP BY s.batch_id
"""

SCORED_VS_FROZEN_AGREEMENT_SQL = f"""
WITH n AS (SELECT is_red, good_quality_prediction AS g, {number_sql('alcohol')} AS alcohol,
                  {number_sql('volatile_acidity')} AS volatile_acidity, {number_sql('sulphates')} AS sulphates
           FROM scored_readings),
p AS (SELECT is_red, CASE g WHEN 'yes' THEN true WHEN 'no' THEN false END AS stored, ({margin_sql()}) > 0 AS frozen FROM n)
SELECT is_red, count(*) AS rows, count_if(stored IS NOT NULL AND frozen IS NOT NULL) AS compared,
       count_if(stored = frozen) AS agree, count_if(stored <> frozen) AS disagree
FROM p GROUP BY is_red
"""

ENFORCE_SCORING_SIGNATURE_SQL = f"""
SELECT {", ".join(number_sql(m) + " AS " + m for m in MEASUREMENTS)}, CAST(is_red AS DOUBLE) AS is_red FROM scored_readings
"""

DEDUPE_SCORED_TABLE_SQL = "SELECT DISTINCT * FROM scored_readings"

SCORED_LATENCY_BY_BATCH_SQL = """
WITH l AS (SELECT batch_id, committed_at, measured_at, (epoch_us(committed_at) - epoch_us(measured_at)) / 1e6 AS latency
           FROM (SELECT DISTINCT * FROM scored_offsets) LEFT JOIN batch_commits USING (batch_id))
SELECT batch_id, max(committed_at) AS committed_at, count(*) AS rows, count_if(measured_at IS NULL) AS untimed_rows,
       min(latency) AS min_seconds, quantile_disc(latency, 0.5) AS p50_seconds,
       quantile_disc(latency, 0.95) AS p95_seconds, max(latency) AS max_seconds
FROM l GROUP BY batch_id
"""

AUDIT_SCORED_OFFSETS_SQL = f"""
WITH {DECODED_CTE.strip()},
m AS (SELECT topic, partition, "offset", accepted FROM source_messages JOIN d USING (partition, "offset")),
s AS (SELECT topic, partition, "offset", count(*) AS n FROM scored_offsets GROUP BY ALL),
b AS (SELECT topic, partition, "offset", coalesce(accepted, false) AS accepted, coalesce(n, 0) AS scored_rows
      FROM m FULL JOIN s USING (topic, partition, "offset"))
SELECT topic, CAST(partition AS BIGINT) AS partition, "offset", scored_rows,
       CASE WHEN NOT accepted THEN 'unexpected' WHEN scored_rows = 0 THEN 'lost' ELSE 'repeated' END AS problem
FROM b WHERE scored_rows <> CAST(accepted AS INTEGER)
"""

REPAIR_SCORED_OFFSETS_SQL = f"""
WITH {DECODED_CTE.strip()},
m AS (SELECT s.topic, CAST(partition AS BIGINT) AS partition, "offset", d.processingTime, coalesce(({margin_sql()}) > 0, false) AS good
      FROM source_messages s JOIN d USING (partition, "offset") WHERE d.accepted),
h AS (SELECT * FROM scored_offsets QUALIFY row_number() OVER (
      PARTITION BY topic, partition, "offset" ORDER BY batch_id, measured_at NULLS LAST) = 1)
SELECT m.topic, m.partition, m."offset",
       coalesce(batch_id, (SELECT coalesce(max(batch_id) + 1, 0) FROM scored_offsets)) AS batch_id,
       CASE WHEN batch_id IS NULL THEN timezone('UTC', processingTime) ELSE measured_at END AS measured_at,
       batch_id IS NULL AS added, CASE WHEN batch_id IS NULL THEN CASE WHEN good THEN 'yes' ELSE 'no' END END AS good_quality_prediction
FROM m LEFT JOIN h USING (topic, partition, "offset")
"""
