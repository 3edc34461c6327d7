"""Trained models: quality floor, reload parity and run logging (small fits keep this quick)."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from cuvee.models.registry import ModelRegistry
from cuvee.plans import tracking


@pytest.fixture(scope="module")
def tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_registry_numbers_versions_per_name(spark):
    reg = ModelRegistry.seeded(spark, tempfile.mkdtemp(prefix="reg-"), spark.createDataFrame(
        [("m", "9", "r0", "s0", "READY", None)],
        "name string, version string, run_id string, source string, status string, creation_time timestamp"))
    new = reg.register(spark.createDataFrame([("m", "r1", "s1"), ("n", "r2", "s2")],
                                             "name string, run_id string, source string"))
    assert {(r.name, r.version) for r in new.collect()} == {("m", "10"), ("n", "1")}
    reg.set_aliases(spark.createDataFrame([("m", "prod", 10)], "name string, alias string, version int"))
    assert reg.resolve("m", "prod") == 10 and reg.source_of("m", 10) == "s1"


def test_deployment_scores_the_test_table(spark, tables):
    folder = tempfile.mkdtemp(prefix="deploy-") + "/registry"
    report = tracking.deploy_latest_version(spark, tables, workspace=folder)
    scored = spark.read.parquet(f"{folder}/test_table_scores")
    version = scored.select("name", "version").distinct().collect()
    assert len(version) == 1
    assert report.where((F.col("name") == version[0].name) & (F.col("latest_version") == version[0].version)).count() == 1
    white = spark.read.parquet(f"{tables}/white_wine.parquet").count()
    assert 0.9 * white < scored.count() <= white
