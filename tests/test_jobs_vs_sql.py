"""Every job with reference SQL gives the same rows as DuckDB running that SQL on the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from cuvee.plans import samples
from cuvee.streaming import pipeline
from oracle import assert_matches_sql, duck
APPROXIMATE = {"ROC_AUC_APPROX_SQL", "MEASUREMENT_QUANTILES_APPROX_SQL", "DISTINCT_KEYS_APPROX_SQL"}


def test_flagship_matches_sql_at_a_given_instant(spark, odd_dir):
    at = dt.datetime(2026, 5, 2, 12, 0, 0, 123000, tzinfo=dt.timezone.utc)
    df = pipeline.score_stream_to_topic(spark, odd_dir, at=at)
    assert_matches_sql(df, pipeline.score_stream_to_topic_sql(at), odd_dir)


def test_approx_auc_within_bound(spark, odd_dir):
    got = samples.roc_auc_approx(spark, odd_dir).first()
    want = duck(odd_dir).execute(samples.ROC_AUC_APPROX_SQL).fetchall()[0]
    assert (got.rows, got.positives) == (want[0], want[1])
    assert abs(got.auc - want[2]) <= 0.001


def test_approx_quantiles_within_rank_bound(spark, odd_dir):
    got = samples.measurement_quantiles_approx(spark, odd_dir).where(F.col("measurement") == "alcohol").collect()
    con = duck(odd_dir)
    from cuvee.plans.sample_sql import NUMBERS, RAW_SAMPLES
    for r in got:
        values = sorted(v[0] for v in con.execute(
            f"SELECT alcohol FROM (SELECT is_red, {NUMBERS} FROM {RAW_SAMPLES}) WHERE is_red = {r.is_red} "
            "AND alcohol IS NOT NULL").fetchall())
        n = len(values)
        assert r.n == n
        for q, v in zip([0.01, 0.25, 0.5, 0.75, 0.99], [r.p01, r.p25, r.p50, r.p75, r.p99]):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_frozen_auc_on_holdout_is_sane(spark, small_dir):
    row = samples.holdout_auc_frozen(spark, small_dir).first()
    assert row.rows > 0 and 0.5 < row.auc <= 1.0 and not math.isnan(row.auc)


def test_duckdb_available():
    assert duckdb.__version__
