"""Registration by several writers, promotion, adaptive tuning, and what a model relies on."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cuvee.models import adaptive
from cuvee.models.registry import ModelRegistry
from cuvee.plans import inspection, tracking


@pytest.fixture(scope="module")
def tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_parallel_writers_lose_and_repeat_no_version(spark, tables, tmp_path):
    found = tracking.register_runs_in_parallel(spark, tables, workspace=str(tmp_path / "r")).collect()
    given = spark.read.parquet(f"{tables}/model_versions.parquet")
    name = tracking.busiest_name(given)
    last = max(int(r.version) for r in given.where(F.col("name") == name).collect())
    assert len(found) > 3 and sorted(r.version for r in found) == list(range(last + 1, last + 1 + len(found)))
    stored = {r.version: r.run_id for r in ModelRegistry(spark, str(tmp_path / "r")).versions().where(F.col("name") == name).collect()}
    assert all(stored[str(r.version)] == r.run_id for r in found)
    best = {r.experiment_id: r.run_id for r in tracking.best_run_per_experiment(spark, tables).where("test_auc is not null").collect()}
    assert {r.experiment_id: r.run_id for r in found} == best


def test_a_single_version_is_registered_without_a_spark_job(spark, tmp_path):
    given = [("m", "9", "r0", "s0", "READY", None), ("m", "10", "r0", "s0", "READY", None)]
    registry = ModelRegistry.seeded(spark, str(tmp_path / "r"), spark.createDataFrame(
        given, "name string, version string, run_id string, source string, status string, creation_time timestamp"))
    assert registry.register_one("m", "r1", "s1") == 11
    spark.sparkContext.setJobGroup("one version", "")
    assert [registry.register_one("m", f"r{i}", f"s{i}") for i in range(2, 9)] == list(range(12, 19))
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("one version")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    entry = spark.createDataFrame([("m", "r9", "s9"), ("n", "r9", "s9")], "name string, run_id string, source string")
    assert {(r.name, r.version) for r in registry.register(entry).collect()} == {("m", "19"), ("n", "1")}
    assert registry.register_one("m", "r10", "s10") == 20 and registry.register_one("n", "r10", "s10") == 2
    assert registry.source_of("m", 14) == "s4" and registry.versions().where("creation_time is not null").count() == 12


def test_better_challengers_become_champions(spark, tables, tmp_path):
    compared = tracking.promote_challenger(spark, tables, str(tmp_path / "r")).collect()
    registry = ModelRegistry(spark, str(tmp_path / "r"))
    now = {r.name: r.version for r in tracking.reg.alias_targets(registry.aliases()).where("alias = 'champion'").collect()}
    assert {r.promote for r in compared} == {True, False}
    for r in compared:
        assert now.get(r.name) == (r.challenger_version if r.promote else r.champion_version)


def test_suggestions_are_repeatable_and_within_range(spark, tables):
    runs = spark.read.parquet(f"{tables}/runs.parquet")
    found = {r.parent_run_id: tuple(r) for r in adaptive.suggest_next_trials(spark, tables, seed=5).collect()}
    assert set(found) == {r[0] for r in runs.select("parent_run_id").distinct().collect()} - {None}
    for _, _, n, rate, depth in found.values():
        assert 20 <= n <= 1000 and np.exp(-3) <= rate <= 1 and 2 <= depth <= 5
    fields = adaptive.with_run_fields(runs).where("parent_run_id is not null").orderBy(F.rand(1)).repartition(3)
    assert {r.parent_run_id: tuple(r) for r in adaptive.suggest_settings(fields, seed=5).collect()} == found
    bare = fields.limit(1).withColumn("test_auc", F.lit(None).cast("double"))
    assert adaptive.suggest_settings(bare).first().trials == 0


def test_shuffled_columns_keep_their_values(spark):
    rows = [(i, float(i % 7), None if i % 5 == 0 else float(i)) for i in range(300)]
    frame = spark.createDataFrame(rows, "id int, a double, b double").repartition(4)
    out = inspection.with_shuffled_columns(frame, ["a", "b"], seed=2).collect()
    assert len(out) == 900
    own = {i: (a, b) for i, a, b in rows}
    for name, place in (("a", 0), ("b", 1)):
        copies = [r for r in out if r.shuffled == name]
        assert Counter(r[name] for r in copies) == Counter(v[place] for v in own.values())
        assert all((r.a, r.b)[1 - place] == own[r.id][1 - place] for r in copies)
        assert sum((r.a, r.b)[place] != own[r.id][place] for r in copies) > 100
    assert all((r.a, r.b) == own[r.id] for r in out if r.shuffled is None)
    assert inspection.with_shuffled_columns(frame.limit(0), ["a"]).count() == 0


def test_each_row_has_its_trees_added_up_one_by_one():
    batch = pa.RecordBatch.from_pydict({"label": [True, False, True], "trees": [[9.0, 9.0, 9.0], [0.5, -1.0, 2.0], [0.1, 0.2, 0.3]]})
    found, = inspection.running_sums([batch.slice(1), batch.slice(0, 0)])
    assert found.to_pylist() == [{"label": False, "sums": [0.5, -0.5, 1.5]}, {"label": True, "sums": [0.1, 0.1 + 0.2, 0.1 + 0.2 + 0.3]}]
