"""Recovery of the streaming jobs: restarts, crashes between write and commit, and new checkpoints."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cuvee.sources.topics import FileTopic
from cuvee.streaming import pipeline

AT = dt.datetime(2026, 5, 2, 12, 0, tzinfo=dt.timezone.utc)


def _stage_topic(spark, tables_dir, groups):
    """Copy topic messages into a fresh folder as one file per group of partitions (a topic with appends)."""
    folder = tempfile.mkdtemp(prefix="topic-")
    msgs = spark.read.parquet(os.path.join(tables_dir, "source_messages.parquet"))
    for g in groups:
        msgs.where(F.col("partition").isin(g)).coalesce(1).write.mode("append").parquet(folder)
    return folder, msgs.where(F.col("partition").isin([p for g in groups for p in g]))


def _expected_accepted(spark, msgs):
    return pipeline.score_readings(msgs).where(F.col("accepted")).count()


def test_crash_after_write_duplicates_nothing(spark, small_dir):
    topic_dir, msgs = _stage_topic(spark, small_dir, [[0, 1, 2], [3, 4, 5], [6, 7]])
    ws = tempfile.mkdtemp(prefix="ws-")
    source = FileTopic(topic_dir)
    args = (spark, source, f"{ws}/scored", f"{ws}/rejects", f"{ws}/ck")
    with pytest.raises(StreamingQueryException):
        pipeline.start_topic_to_table(*args, max_per_trigger=1, fail_after_batch=1).awaitTermination()
    pipeline.start_topic_to_table(*args, max_per_trigger=1).awaitTermination()
    table = pipeline.read_scored(spark, f"{ws}/scored")
    assert table.count() == _expected_accepted(spark, msgs)
    assert table.select("partition", "offset").distinct().count() == table.count()
    assert sorted(r.batch_id for r in table.select("batch_id").distinct().collect()) == [0, 1, 2]

    stream = pipeline.scored_table_stream(spark, f"{ws}/scored")
    pipeline.start_table_to_topic(stream, FileTopic(f"{ws}/target", pipeline.RECORD_SCHEMA), f"{ws}/ck2", AT) \
        .awaitTermination()
    target = FileTopic(f"{ws}/target", pipeline.RECORD_SCHEMA).read(spark)
    assert target.count() == table.count()


def test_new_checkpoint_writes_its_own_batch_zero(spark, small_dir):
    topic_dir, msgs = _stage_topic(spark, small_dir, [[0, 1, 2, 3, 4, 5, 6, 7]])
    ws = tempfile.mkdtemp(prefix="ws-")
    for ck in ("ck_a", "ck_b"):
        pipeline.start_topic_to_table(spark, FileTopic(topic_dir), f"{ws}/scored", f"{ws}/rejects", f"{ws}/{ck}") \
            .awaitTermination()
    raw = spark.read.parquet(f"{ws}/scored")
    assert raw.where(F.col("batch_id") == 0).select("query_id").distinct().count() == 2
    assert raw.count() == 2 * _expected_accepted(spark, msgs)


def test_rerun_reads_only_new_input(spark, small_dir):
    topic_dir = tempfile.mkdtemp(prefix="topic-")
    msgs = spark.read.parquet(os.path.join(small_dir, "source_messages.parquet"))
    good = pipeline.score_readings(msgs).where(F.col("accepted")).select(*msgs.columns).orderBy("partition", "offset")
    first, later = good.limit(3), good.limit(5).subtract(good.limit(3))
    first.coalesce(1).write.parquet(topic_dir, mode="append")
    ws = tempfile.mkdtemp(prefix="ws-")

    def run():
        pipeline.start_topic_to_table(spark, FileTopic(topic_dir), f"{ws}/scored", f"{ws}/rejects", f"{ws}/ck") \
            .awaitTermination()

    run()
    run()
    later.coalesce(1).write.parquet(topic_dir, mode="append")
    run()
    counts = {r.batch_id: r["count"] for r in pipeline.read_scored(spark, f"{ws}/scored").groupBy("batch_id").count().collect()}
    assert counts == {0: 3, 1: 2}


def test_republish_resumes_from_checkpoint(spark, small_dir):
    scored_dir = tempfile.mkdtemp(prefix="scored-")
    rows = spark.read.parquet(os.path.join(small_dir, "scored_readings.parquet"))
    rows.limit(5).coalesce(1).write.parquet(scored_dir, mode="append")
    ws = tempfile.mkdtemp(prefix="ws-")
    target = FileTopic(f"{ws}/target", pipeline.RECORD_SCHEMA)

    def run():
        stream = pipeline.scored_table_stream(spark, scored_dir, pipeline.SCORED_SCHEMA)
        pipeline.start_table_to_topic(stream, target, f"{ws}/ck", AT, key_col=None).awaitTermination()

    run()
    run()
    assert target.read(spark).count() == 5
    rows.limit(2).coalesce(1).write.parquet(scored_dir, mode="append")
    run()
    assert target.read(spark).count() == 7
    values = [r.value.decode() for r in target.read(spark).collect()]
    assert all(v.endswith('"processingTime":"2026-05-02T12:00:00.000Z"}') and '"batch_id"' not in v for v in values)


def test_publish_values_follow_the_stored_text(spark, odd_dir):
    out = pipeline.publish_stable_keys(spark, odd_dir, at=AT)
    white = spark.read.parquet(os.path.join(odd_dir, "white_wine.parquet"))
    assert out.count() == white.count()
    one = out.first().value.decode()
    assert one.startswith('{"') and '"is_red":0.0,"processingTime":"2026-05-02T12:00:00.000Z"}' in one


def _stage_by_time(spark, tables_dir, slices):
    """Copy topic messages into a fresh folder as one file per slice of append time, as a topic grows."""
    folder = tempfile.mkdtemp(prefix="topic-")
    msgs = spark.read.parquet(os.path.join(tables_dir, "source_messages.parquet"))
    us = F.unix_micros("timestamp")
    bounds = msgs.select(us.alias("t")).approxQuantile("t", [i / slices for i in range(1, slices)], 0.0)
    edges = [None] + bounds + [None]
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (us > F.lit(int(lo)))
        if hi is not None:
            cond = cond & (us <= F.lit(int(hi)))
        msgs.where(cond).coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_redelivery_filter_is_the_same_in_small_batches(spark, odd_dir):
    from cuvee.streaming import stateful
    from oracle import assert_matches_sql
    topic_dir = _stage_by_time(spark, odd_dir, 4)
    ws = tempfile.mkdtemp(prefix="ws-")
    kept = stateful.stream_dedupe_redeliveries(spark, odd_dir, workspace=ws, source=FileTopic(topic_dir),
                                               max_files_per_trigger=1)
    assert_matches_sql(kept, stateful.STREAM_DEDUPE_REDELIVERIES_SQL, odd_dir)
    again = stateful.stream_dedupe_redeliveries(spark, odd_dir, workspace=ws, source=FileTopic(topic_dir))
    assert again.count() == kept.count()


def test_split_commit_completes_only_what_is_missing(spark):
    import json
    from cuvee.streaming.commit import SplitBatchCommitter, read_committed
    ws = tempfile.mkdtemp(prefix="ws-")
    os.makedirs(f"{ws}/ck")
    with open(f"{ws}/ck/metadata", "w") as f:
        json.dump({"id": "q-test"}, f)
    batch = spark.createDataFrame([("scored", 1), ("scored", 2), ("rejected", 3)], "outcome string, n int")
    only_scored = SplitBatchCommitter("outcome", {"scored": f"{ws}/a"}, f"{ws}/ck")
    only_scored(batch, 0)
    both = SplitBatchCommitter("outcome", {"scored": f"{ws}/a", "rejected": f"{ws}/b"}, f"{ws}/ck")
    both(batch, 0)
    both(batch, 0)
    both(batch.where(F.col("outcome") == "scored"), 1)
    a, b = read_committed(spark, f"{ws}/a"), read_committed(spark, f"{ws}/b")
    assert sorted(r.n for r in a.collect()) == [1, 1, 2, 2] and a.where(F.col("batch_id") == 0).count() == 2
    assert [r.n for r in b.collect()] == [3]
    assert os.path.isdir(f"{ws}/b/query_id=q-test/batch_id=1")


def test_hourly_counts_take_late_readings_in_small_batches(spark, odd_dir):
    from cuvee.streaming import stateful
    from oracle import assert_matches_sql
    topic_dir = _stage_by_time(spark, odd_dir, 4)
    out = stateful.stream_hourly_yes_rate(spark, odd_dir, workspace=tempfile.mkdtemp(prefix="ws-"),
                                          source=FileTopic(topic_dir), max_files_per_trigger=1)
    assert_matches_sql(out, stateful.STREAM_HOURLY_YES_RATE_SQL, odd_dir)


def test_flagship_is_the_same_in_small_batches(spark, odd_dir):
    from oracle import assert_matches_sql
    topic_dir = _stage_by_time(spark, odd_dir, 3)
    ws = tempfile.mkdtemp(prefix="ws-")
    paths = pipeline.run_scoring_pipeline(spark, FileTopic(topic_dir), ws, AT, max_per_trigger=1)
    out = pipeline.decode_target(FileTopic(paths["target"], pipeline.RECORD_SCHEMA).read(spark))
    assert_matches_sql(out, pipeline.score_stream_to_topic_sql(AT), odd_dir)
    assert pipeline.read_scored(spark, paths["scored"]).select("batch_id").distinct().count() == 3


def test_all_rows_of_a_run_carry_one_instant(spark, small_dir):
    topic_dir, _ = _stage_topic(spark, small_dir, [[0, 1, 2], [3, 4, 5], [6, 7]])
    paths = pipeline.run_scoring_pipeline(spark, FileTopic(topic_dir), tempfile.mkdtemp(prefix="ws-"), max_per_trigger=1)
    out = pipeline.decode_target(FileTopic(paths["target"], pipeline.RECORD_SCHEMA).read(spark))
    assert out.select("processingTime").distinct().count() == 1


def test_order_of_arrival_changes_no_aggregate(spark, small_dir):
    """One file per group of partitions: most messages arrive long after later ones were seen."""
    from cuvee.streaming import stateful
    from oracle import assert_matches_sql
    topic_dir, _ = _stage_topic(spark, small_dir, [[6, 7], [3, 4, 5], [0, 1, 2]])
    for job, sql in ((stateful.stream_dedupe_redeliveries, stateful.STREAM_DEDUPE_REDELIVERIES_SQL),
                     (stateful.latest_reading_per_sample, stateful.LATEST_READING_PER_SAMPLE_SQL),
                     (stateful.stream_hourly_yes_rate, stateful.STREAM_HOURLY_YES_RATE_SQL)):
        out = job(spark, small_dir, workspace=tempfile.mkdtemp(prefix="ws-"), source=FileTopic(topic_dir),
                  max_files_per_trigger=1)
        assert_matches_sql(out, sql, small_dir)


def test_tables_stream_alike_as_a_file_and_as_a_folder(spark, small_dir):
    from cuvee.streaming import stateful
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in ("source_messages", "scored_readings"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    jobs = [pipeline.score_topic_to_table, pipeline.republish_scored_table, pipeline.score_stream_to_topic,
            stateful.stream_dedupe_redeliveries, stateful.stream_hourly_yes_rate]
    for job in jobs:
        n = job(spark, small_dir).count()
        assert n > 0 and job(spark, folder).count() == n, job.__name__


def test_bad_bytes_are_set_aside_without_stopping_the_stream(spark, small_dir):
    from cuvee.schema import TOPIC_SCHEMA
    folder, ws = tempfile.mkdtemp(prefix="topic-"), tempfile.mkdtemp(prefix="ws-")
    # made-up record that is not valid UTF-8
    spark.createDataFrame([(b"k\xff", b"\xff\xfe{", "t", 0, 0, dt.datetime(2026, 3, 1), 0)], TOPIC_SCHEMA).write.mode(
        "append").parquet(folder)
    pipeline.start_topic_to_table(spark, FileTopic(folder), f"{ws}/scored", f"{ws}/rejects", f"{ws}/ck").awaitTermination()
    from cuvee.streaming.commit import read_committed
    assert [r.reason for r in read_committed(spark, f"{ws}/rejects").collect()] == ["not_object"]


def test_redelivery_filter_chains_through_dropped_copies(spark):
    from cuvee.schema import TOPIC_SCHEMA
    from cuvee.streaming import stateful
    t0 = dt.datetime(2026, 3, 1, 10, 59, 0)
    # made-up copies of one record: +10 min (dropped), +60 min after that (exactly W: dropped),
    # +59 min after that (dropped, chained through dropped copies), +61 min after that (kept)
    minutes = [0, 10, 70, 129, 190]
    rows = [(b"k", b'{"x":1}', "t", 0, i, t0 + dt.timedelta(minutes=m), 0) for i, m in enumerate(minutes)]
    rows += [(None, None, "t", 1, 0, t0, 0), (None, b"", "t", 1, 1, t0, 0), (None, b"", "t", 1, 2, t0, 0)]
    folder = tempfile.mkdtemp(prefix="topic-")
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    kept = stateful.stream_dedupe_redeliveries(spark, folder, workspace=tempfile.mkdtemp(prefix="ws-"),
                                               source=FileTopic(folder))
    got = sorted((r.partition, r.offset) for r in kept.collect())
    assert got == [(0, 0), (0, 4), (1, 0), (1, 1)]


def test_updates_rewrite_only_the_parts_they_touch(spark, tmp_path):
    from pyspark.sql import types as T
    from cuvee.streaming.parts import PartTable
    table = PartTable(spark, str(tmp_path / "table"), T.StructType([T.StructField("n", T.LongType())]))

    def add(rows, batch_id, query="q", reach=0):
        new = spark.createDataFrame(rows, "n long, part long")
        table.update(new, lambda x: x.groupBy("part").agg(F.sum("n").alias("n")), query, batch_id, reach)
        return {r.part: r.n for r in table.read().collect()}

    assert add([(1, 0), (2, 1), (3, 7)], 0) == {0: 1, 1: 2, 7: 3}
    before = table.snapshot()["parts"]
    assert add([(10, 1)], 1) == {0: 1, 1: 12, 7: 3}
    after = table.snapshot()["parts"]
    assert [p for p in after if after[p] != before[p]] == ["1"]
    assert add([(10, 1)], 1) == {0: 1, 1: 12, 7: 3}  # tried again
    assert add([(5, 0)], 0, query="another checkpoint") == {0: 6, 1: 12, 7: 3}
    assert add([], 2) == {0: 6, 1: 12, 7: 3}
    assert {r.part for r in table.read([0, 7]).collect()} == {0, 7}


def test_redelivery_filter_looks_only_at_times_around_new_messages(spark, tmp_path):
    from cuvee.schema import TOPIC_SCHEMA
    from cuvee.streaming import stateful
    from cuvee.streaming.parts import PartTable
    topic, ws = str(tmp_path / "topic"), str(tmp_path / "ws")

    def arrive(*days_and_minutes):  # made-up copies of one record
        rows = [(b"k", b"v", "t", 0, 10_000 * d + m, dt.datetime(2026, 3, 1 + d) + dt.timedelta(minutes=m), 0) for d, m in days_and_minutes]
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        kept = stateful.stream_dedupe_redeliveries(spark, "", workspace=ws, source=FileTopic(topic))
        return sorted(r.offset for r in kept.collect())

    table = PartTable(spark, f"{ws}/copy_windows", stateful.COPY_WINDOWS_SCHEMA)
    assert arrive((0, 100), (9, 100)) == [100, 90_100]
    first = table.snapshot()["parts"]
    assert arrive((9, 150), (9, 300)) == [100, 90_100, 90_300]
    second = table.snapshot()["parts"]
    assert len(first) == len(second) == 2 and sum(second[p] == first[p] for p in first) == 1
    assert arrive((9, 50)) == [100, 90_050, 90_300]  # comes late and takes the place of the one after it
    dropped = [r for r in table.read().collect() if not r.kept]
    assert dropped and all(r.first.key is None and r.first.value is None for r in dropped)
