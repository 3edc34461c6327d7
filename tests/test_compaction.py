"""Merged files give the same rows as the micro-batches' own, whatever is appended or crashes meanwhile."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.plans import scored
from cuvee.sources.files import Files
from cuvee.streaming.compaction import CompactedTable

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType())])
BYTES = 60_000


def _append(spark, path: str, query: str, batch: int, n: int = 400) -> None:
    """A made-up micro-batch with nulls, empty text and white space, in two small files."""
    text = F.when(F.col("id") % 7 == 0, None).when(F.col("id") % 7 == 1, "").when(F.col("id") % 7 == 2, " ü ").otherwise(
        F.sha2(F.concat_ws(":", F.lit(query), F.lit(batch), "id"), 256))
    spark.range(n).select("id", text.alias("text")).repartition(2).write.parquet(f"{path}/query_id={query}/batch_id={batch}")


def _rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.select("query_id", "batch_id", "id", F.coalesce("text", F.lit("<null>"))).collect())


def _own_files(spark, table: CompactedTable) -> list[tuple]:
    return _rows(spark.read.schema(table.schema).parquet(table.path))


def test_merging_keeps_all_rows_and_bounds_file_sizes(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="compact-")
    table = CompactedTable(spark, path, SCHEMA)
    assert table.read().count() == 0
    table.compact(BYTES)
    for batch in range(9):
        _append(spark, path, "a", batch)
    for new in ((), (("a", 9), ("b", 0)), (("b", 1),)):
        for query, batch in new:
            _append(spark, path, query, batch)
        before = table.read()
        assert _rows(before) == _own_files(spark, table)
        table.compact(BYTES)
        assert _rows(table.read()) == _rows(before) == _own_files(spark, table)
        assert not any(table.appended(table.snapshot()["merged"]).values())
        sizes = [os.path.getsize(f) for folder in table.snapshot()["folders"] for f in glob.glob(f"{path}/{folder}/*.parquet")]
        assert sum(s < BYTES / 2 for s in sizes) <= 1 and max(sizes) <= 2 * BYTES and len(sizes) > 2

    done = table.snapshot()
    table.compact(BYTES)
    assert table.snapshot() == done
    _append(spark, path, "b", 2)

    def stop(*_):
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as m:
        m.setattr(Files, "write_text", stop)
        with pytest.raises(InterruptedError):
            table.compact(BYTES)
    assert _rows(table.read()) == _own_files(spark, table)


def test_repairing_a_repaired_table_changes_nothing(spark, small_dir):
    fixed = scored.repair_scored_offsets(spark, small_dir, location=tempfile.mkdtemp(prefix="repair-"))
    messages = spark.read.parquet(f"{small_dir}/source_messages.parquet")
    again = scored.repaired_rows(messages, fixed)
    assert fixed.where("added").count() > 0
    assert fixed.drop("added").exceptAll(again.drop("added")).count() == again.drop("added").exceptAll(fixed.drop("added")).count() == 0
    assert again.where("added").count() == 0
