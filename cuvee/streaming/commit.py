"""Exactly-once micro-batch commits into a Parquet table.

A plain append in ``foreachBatch`` writes a batch twice when the job dies after the write but before
the checkpoint records the batch. Here each batch is written once: into a staging folder, then renamed
to ``query_id=<id>/batch_id=<n>`` under the table. A retried batch finds that folder and skips the
write. The folder is scoped by the streaming query's id (kept in its checkpoint), because batch ids
start again at 0 under a new checkpoint and must then be written, not skipped.

Renamed files keep their final names, so a file stream reading the table downstream sees each batch
exactly once. The rename must be atomic, as on HDFS or a local disk; object stores need a table format
with idempotent writes instead.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.sources.files import Files


def query_id_of(spark: SparkSession, checkpoint: str) -> str:
    """The persistent id of the streaming query that owns ``checkpoint``."""
    return json.loads(Files(spark).read_text(f"{checkpoint.rstrip('/')}/metadata"))["id"]


class BatchCommitter:
    """``foreachBatch`` target that appends each micro-batch to one or more tables exactly once.

    ``outputs`` maps a table path to a function choosing that table's rows from the batch; every
    table gets the same write-once treatment. A batch feeding several tables is cached once.
    """

    def __init__(self, outputs: dict[str, Callable[[DataFrame], DataFrame]], checkpoint: str,
                 fail_after_batch: int | None = None):
        self.outputs = outputs
        self.checkpoint = checkpoint
        self.fail_after_batch = fail_after_batch
        self._query_id: str | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = Files(spark)
        if self._query_id is None:
            self._query_id = query_id_of(spark, self.checkpoint)
        shared = len(self.outputs) > 1
        if shared:
            batch = batch.persist()
        try:
            for table_path, select in self.outputs.items():
                final = f"{table_path.rstrip('/')}/query_id={self._query_id}/batch_id={batch_id}"
                if files.exists(final):
                    continue
                staging = f"{table_path.rstrip('/')}/_staging/{self._query_id}-{batch_id}-{uuid.uuid4().hex}"
                select(batch).write.parquet(staging)
                if not files.rename(staging, final) and not files.exists(final):
                    raise RuntimeError(f"could not commit batch {batch_id} to {final}")
        finally:
            if shared:
                batch.unpersist()
        if self.fail_after_batch is not None and batch_id == self.fail_after_batch:
            raise RuntimeError(f"injected failure after committing batch {batch_id}")


class SplitBatchCommitter:
    """``foreachBatch`` target that writes each micro-batch once and splits it between tables.

    The batch is written a single time into staging, partitioned by ``column``; each value's folder is
    then renamed into its table as ``query_id=<id>/batch_id=<n>``. A table whose folder already exists
    is skipped, so a retried batch only completes what is missing. A value with no rows gets an empty
    folder, which marks that table's share of the batch as committed.
    """

    def __init__(self, column: str, tables: dict[str, str], checkpoint: str, fail_after_batch: int | None = None):
        self.column = column
        self.tables = tables
        self.checkpoint = checkpoint
        self.fail_after_batch = fail_after_batch
        self._query_id: str | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = Files(spark)
        if self._query_id is None:
            self._query_id = query_id_of(spark, self.checkpoint)
        finals = {v: f"{p.rstrip('/')}/query_id={self._query_id}/batch_id={batch_id}" for v, p in self.tables.items()}
        missing = {v: f for v, f in finals.items() if not files.exists(f)}
        if missing:
            any_table = next(iter(self.tables.values())).rstrip("/")
            staging = f"{any_table}/_staging/{self._query_id}-{batch_id}-{uuid.uuid4().hex}"
            batch.where(F.col(self.column).isin(list(missing))).write.partitionBy(self.column).parquet(staging)
            for value, final in missing.items():
                part = f"{staging}/{self.column}={value}"
                if files.exists(part):
                    if not files.rename(part, final) and not files.exists(final):
                        raise RuntimeError(f"could not commit batch {batch_id} to {final}")
                else:
                    files.mkdirs(final)
            files.remove(staging)  # made above; only Spark's success marker is left in it
        if self.fail_after_batch is not None and batch_id == self.fail_after_batch:
            raise RuntimeError(f"injected failure after committing batch {batch_id}")


class PinnedVersions:
    """Which model version scores each micro-batch of a stream.

    A batch's version is looked up once and written down in the stream's checkpoint folder before anything is scored,
    so a batch that is tried again keeps its version, whatever has been released since.
    """

    def __init__(self, checkpoint: str, current: Callable[[], int]):
        self.folder = f"{checkpoint.rstrip('/')}/model_versions"
        self.current = current

    def of(self, spark: SparkSession, batch_id: int) -> int:
        files, path = Files(spark), f"{self.folder}/{batch_id}"
        if not files.exists(path):
            files.write_text(path, str(self.current()))
        return int(files.read_text(path))


def read_committed(spark: SparkSession, table_path: str, schema=None) -> DataFrame:
    """All committed batches of a table; ``batch_id`` comes from the folder names."""
    reader = spark.read.option("basePath", table_path)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path)
    return df.withColumn("batch_id", F.col("batch_id").cast("bigint"))
