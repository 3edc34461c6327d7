"""A stored table that a stream updates in place, part by part.

Parquet files cannot be changed, so a part is replaced whole: its new rows go to a new folder, and a new snapshot, a
small file that names the folder of every part, takes effect at once. Readers keep the files of the snapshot they
opened, a crash leaves the snapshot before, and a micro-batch that is tried again finds itself in the snapshot. One
stream writes a table at a time. Replaced folders are left for readers; remove those that no recent snapshot names.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.sources.files import Files
from cuvee.sources.topics import FileTopic
from cuvee.streaming.commit import query_id_of


class PartTable:
    """``rows`` of this table have the columns of ``schema`` and ``part``, a whole number."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def snapshot(self) -> dict:
        """The newest snapshot: its ``number``, the folder of each of its ``parts`` and each query's last batch."""
        files, folder = Files(self.spark), f"{self.path}/snapshots"
        numbers = [int(name) for name in files.names(folder) if name.isdigit()]
        if not numbers:
            return {"number": -1, "parts": {}, "applied": {}}
        return json.loads(files.read_text(f"{folder}/{max(numbers)}"))

    def read(self, only: Collection[int] | None = None) -> DataFrame:
        """All rows, or those of some parts, as of now; other parts are not touched."""
        parts = {int(p): folder for p, folder in self.snapshot()["parts"].items() if only is None or int(p) in only}
        rows = self.spark.createDataFrame([], T.StructType([*self.schema.fields, T.StructField("part", T.LongType())]))
        by_folder: dict[str, list[int]] = {}
        for part, folder in parts.items():
            by_folder.setdefault(folder, []).append(part)
        for folder, own in by_folder.items():
            base = f"{self.path}/{folder}"
            stored = self.spark.read.schema(self.schema).option("basePath", base).parquet(*(f"{base}/part={p}" for p in own))
            rows = rows.unionByName(stored.withColumn("part", F.col("part").cast("long")))
        return rows

    def update(self, new: DataFrame, merge: Callable[[DataFrame], DataFrame], query_id: str, batch_id: int,
               reach: int = 0) -> None:
        """Merge a micro-batch's rows into the parts they belong to.

        ``merge`` gets the stored and the new rows together. With a ``reach`` the parts up to so many after those of the new
        rows are rewritten too, and ``merge`` also sees as many before them.
        """
        now = self.snapshot()
        if now["applied"].get(query_id, -1) >= batch_id:
            return
        new = new.persist()
        try:
            touched = {r["part"] for r in new.select("part").distinct().collect()}
            stored = {int(p) for p in now["parts"]}
            rewritten = touched | {p + i for p in touched for i in range(1, reach + 1)} & stored
            seen = rewritten | {p - i for p in rewritten for i in range(1, reach + 1)}
            folder = f"data-{uuid.uuid4().hex}"
            if rewritten:
                merged = merge(self.read(seen).unionByName(new)).where(F.col("part").isin(sorted(rewritten)))
                merged.hint("rebalance", "part").write.partitionBy("part").parquet(f"{self.path}/{folder}")
            after = {"number": now["number"] + 1, "parts": now["parts"] | {str(p): folder for p in rewritten},
                     "applied": now["applied"] | {query_id: batch_id}}
            Files(self.spark).write_text(f"{self.path}/snapshots/{after['number']}", json.dumps(after))
        finally:
            new.unpersist()


def keep_updated(table: PartTable, source: FileTopic, checkpoint: str, reduce: Callable[[DataFrame], DataFrame],
                 merge: Callable[[DataFrame], DataFrame], reach: int = 0, max_files_per_trigger: int | None = None) -> None:
    """Merge what has arrived in a topic since the last call into a table; ``reduce`` gives a micro-batch's rows."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        table.update(reduce(batch), merge, query_id_of(table.spark, checkpoint), batch_id, reach)

    stream = source.read_stream(table.spark, max_files_per_trigger=max_files_per_trigger)
    (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply).trigger(availableNow=True).start()
     .awaitTermination())
