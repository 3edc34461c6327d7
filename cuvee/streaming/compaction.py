"""Merging the small files of a table that a stream appends to, one folder per micro-batch.

Merged files lie in folders below ``_merged``, which Spark's readers and file streams pass over, and the micro-batches'
own files stay as they are. A small snapshot file names the merged folders and the last micro-batch of each streaming
query that is in them; it takes effect at once. ``read_compacted`` reads the merged files and the micro-batches that came
after, so a row is never read twice or missed, also while a merge runs or after one crashed. A file stream that follows the
table goes on with the micro-batches' own files. These can go once every stream has passed them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.sources.files import Files

FILE_BYTES = 128 << 20


class CompactedTable:
    """A table of committed micro-batches (``query_id=<id>/batch_id=<n>``) whose small files are merged now and then.

    ``schema`` has the stored columns, without ``query_id`` and ``batch_id``. Micro-batches of a query are committed in order.
    One merge runs at a time; appends go on meanwhile.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.files = spark, path.rstrip("/"), Files(spark)
        own = [T.StructField("query_id", T.StringType()), T.StructField("batch_id", T.LongType())]
        self.schema = T.StructType([*schema.fields, *own])

    def snapshot(self) -> dict:
        """The newest: its ``number``, merged ``folders`` with their bytes, and each query's last merged batch."""
        folder = f"{self.path}/_snapshots"
        numbers = [int(name) for name in self.files.names(folder) if name.isdigit()]
        if not numbers:
            return {"number": -1, "folders": {}, "merged": {}}
        return json.loads(self.files.read_text(f"{folder}/{max(numbers)}"))

    def appended(self, merged: dict[str, int]) -> dict[str, list[int]]:
        """Committed batches by query that are not merged yet."""
        queries = (name.removeprefix("query_id=") for name in self.files.names(self.path) if name.startswith("query_id="))
        found = {q: sorted(int(b.removeprefix("batch_id=")) for b in self.files.names(f"{self.path}/query_id={q}")
                           if b.startswith("batch_id=")) for q in queries}
        return {q: new for q, batches in found.items() if (new := [b for b in batches if b > merged.get(q, -1)])}

    def rows_of(self, folders: list[str], batches: dict[str, list[int]]) -> DataFrame:
        paths = [f"{self.path}/query_id={q}/batch_id={b}" for q, own in batches.items() for b in own]
        parts = [self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths)] if paths else []
        if folders:
            parts.append(self.spark.read.schema(self.schema).parquet(*(f"{self.path}/{f}" for f in folders)))
        rows = self.spark.createDataFrame([], self.schema)
        for part in parts:
            rows = rows.unionByName(part.select(*(F.col(f.name).cast(f.dataType) for f in self.schema)))
        return rows

    def read(self) -> DataFrame:
        """All rows committed until now."""
        now = self.snapshot()
        return self.rows_of(list(now["folders"]), self.appended(now["merged"]))

    def _merge(self, rows: DataFrame, n_files: int) -> tuple[str, int, int]:
        """Write rows as so many files of about equal size: their folder, its bytes and the number of files."""
        folder = f"_merged/{uuid.uuid4().hex}"
        rows.repartition(n_files).write.parquet(f"{self.path}/{folder}")
        return folder, self.files.size(f"{self.path}/{folder}"), n_files

    def compact(self, file_bytes: int = FILE_BYTES) -> None:
        """Merge what was appended since the last merge into files of about ``file_bytes``.

        Files of a merge are about equally large. Only a merge that fits in a single file can leave one below half the
        size; the next merge takes that one in again, while full files are never rewritten.
        """
        now = self.snapshot()
        new = self.appended(now["merged"])
        if not new:
            return
        small = [folder for folder, size in now["folders"].items() if size < file_bytes / 2]
        rows = self.rows_of(small, new)
        sources = [f"{self.path}/{f}" for f in small] + [f"{self.path}/query_id={q}/batch_id={b}" for q, own in new.items() for b in own]
        size = sum(map(self.files.size, sources))
        folder, size, n_files = self._merge(rows, max(1, round(size / file_bytes)))
        if n_files > 1 and size / n_files < file_bytes / 2 or size / n_files > 2 * file_bytes:
            self.files.remove(f"{self.path}/{folder}")  # made just now: small files took more or less room than large ones do
            folder, size, _ = self._merge(rows, max(1, round(size / file_bytes)))
        after = {"number": now["number"] + 1,
                 "folders": {f: s for f, s in now["folders"].items() if f not in small} | {folder: size},
                 "merged": now["merged"] | {q: batches[-1] for q, batches in new.items()}}
        self.files.write_text(f"{self.path}/_snapshots/{after['number']}", json.dumps(after))
