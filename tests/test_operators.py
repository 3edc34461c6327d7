"""Metrics, ranking, registry rules, signatures, decoding and the predictor client."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cuvee.functions.messages import decode_readings
from cuvee.models.predictor import score_with_predictor
from cuvee.models.registry import alias_targets, latest_versions
from cuvee.operators import metrics


def test_exact_auc_small_case(spark):
    df = spark.createDataFrame([(0.1, False), (0.4, False), (0.4, True), (0.8, True), (0.35, True)], "s double, y boolean")
    row = metrics.exact_auc(df, "s", "y").first()
    assert (row.rows, row.positives, row.auc) == (5, 3, 0.75)


def test_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([(0.1, True), (0.4, True)], "s double, y boolean")
    assert metrics.exact_auc(df, "s", "y").first().auc is None


def _pairwise_auc(rows):
    pos = [s for s, y in rows if y]
    neg = [s for s, y in rows if not y]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30).map(lambda i: i / 30), st.booleans()), min_size=1, max_size=60))
def test_exact_auc_matches_pairwise_count(spark, rows):
    df = spark.createDataFrame(rows, "s double, y boolean")
    got = metrics.exact_auc(df, "s", "y", buckets=4).first().auc
    want = _pairwise_auc(rows)
    assert (got is None and want is None) or math.isclose(got, want, rel_tol=1e-12)


def test_roc_points(spark):
    df = spark.createDataFrame([(0.1, False), (0.4, False), (0.4, True), (0.8, True)], "s double, y boolean")
    got = {r.threshold: (r.tpr, r.fpr) for r in metrics.roc_points(df, "s", "y").collect()}
    assert got == {0.1: (1.0, 1.0), 0.4: (1.0, 0.5), 0.8: (0.5, 0.0)}


def _runs(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [("r1", 0.88, t + dt.timedelta(1)), ("r2", 0.91, t + dt.timedelta(2)), ("r3", None, t + dt.timedelta(5)),
            ("r4", 0.91, t + dt.timedelta(4)), ("r5", float("nan"), t + dt.timedelta(3))]
    df = spark.createDataFrame(rows, "run_id string, test_auc double, start_time timestamp")
    return df.withColumn("test_auc", F.when(~F.isnan("test_auc"), F.col("test_auc"))).withColumn("e", F.lit(1))


def test_latest_version_compares_integers(spark):
    df = spark.createDataFrame([("m", "2", "READY"), ("m", "9", "READY"), ("m", "10", "FAILED_REGISTRATION")],
                               "name string, version string, status string")
    row = latest_versions(df).first()
    assert (row.latest_version, row.versions, row.ready_versions) == (10, 3, 2)


def test_alias_target_is_newest_set(spark):
    t = dt.datetime(2026, 3, 1)
    df = spark.createDataFrame([(1, "m", "prod", "3", t, "SET"), (2, "m", "prod", "4", t, "SET"),
                                (3, "m", "champion", "4", t, "SET"), (4, "m", "champion", None, t, "DELETE")],
                               "event_id long, name string, alias string, version string, set_at timestamp, action string")
    got = {(r.alias, r.version) for r in alias_targets(df).collect()}
    assert got == {("prod", 4)}


def test_decoder_reasons(spark):
    ok = ('{"fixed_acidity":"7","volatile_acidity":"0.3","citric_acid":"0.3","residual_sugar":"2","chlorides":"0.05",'
          '"free_sulfur_dioxide":"30","total_sulfur_dioxide":"100","density":"0.99","pH":"3.2","sulphates":"0.5",'
          '"alcohol":"11","is_red":0.0,"processingTime":"2026-03-01T10:00:00.000Z"}')
    # made-up messages, each broken in one way
    values = [ok, None, "", "{bad", "[" + ok + "]", ok.replace('"pH"', '"ph"'), ok.replace('"pH":"3.2"', '"pH":"3,2"'),
              ok.replace('"is_red":0.0', '"is_red":"0.0"'), ok.replace('"alcohol":"11"', '"alcohol":11'),
              ok.replace('"processingTime"', '"processing_time"')]
    df = spark.createDataFrame([(None if v is None else bytearray(v.encode()),) for v in values], "value binary")
    got = decode_readings(df).select("accepted", "reason", "alcohol", "processingTime").collect()
    assert [r.reason for r in got] == [None, "empty", "empty", "not_object", "not_object", "missing_field",
                                       "bad_number", "bad_is_red", None, None]
    assert got[8].alcohol == 11.0 and got[9].processingTime is None and got[0].processingTime is not None


def test_predictor_reply_length_is_checked(spark):
    class Short:
        def predict(self, request):
            return [True] * (len(request["index"]) - 1)

    df = spark.createDataFrame([(1, 1.0), (2, 2.0)], "id long, x double")
    with pytest.raises(Exception):
        score_with_predictor(df, ["x"], Short, "p", keep=["id"]).collect()


def test_predictor_requests_are_bounded(spark):
    class Echo:
        def predict(self, request):
            assert len(request["index"]) <= 3
            return [row[0] > 5 for row in request["data"]]

    df = spark.range(10).select(F.col("id"), F.col("id").cast("double").alias("x")).coalesce(1)
    got = score_with_predictor(df, ["x"], Echo, "p", max_rows=3, keep=["id"]).orderBy("id").collect()
    assert [r.p for r in got] == [i > 5 for i in range(10)]


def test_scoring_path_is_narrow_and_jvm_only(spark, small_dir):
    import os
    from cuvee.streaming.pipeline import score_readings
    msgs = spark.read.parquet(os.path.join(small_dir, "source_messages.parquet"))
    plan = score_readings(msgs)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_leaderboard_limits_before_the_shuffle(spark, small_dir):
    from cuvee.plans.tracking import run_leaderboard_topk
    plan = run_leaderboard_topk(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2


def test_decoder_reads_bare_numbers_in_any_json_form(spark):
    base = ('{"fixed_acidity":"7","volatile_acidity":"0.3","citric_acid":"0.3","residual_sugar":"2","chlorides":"0.05",'
            '"free_sulfur_dioxide":"30","total_sulfur_dioxide":"100","density":"0.99","pH":"3.2","sulphates":"0.5",'
            '"alcohol":ALC,"is_red":1}')
    # made-up messages: exponent forms, bare and quoted
    values = [base.replace("ALC", "1.15e1"), base.replace("ALC", '"1.15e1"'), base.replace("ALC", '" 11.5 "')]
    df = spark.createDataFrame([(bytearray(v.encode()),) for v in values], "value binary")
    got = decode_readings(df).select("reason", "alcohol", "is_red").collect()
    assert [(r.reason, r.alcohol, r.is_red) for r in got] == [(None, 11.5, 1.0), ("bad_number", None, None),
                                                               (None, 11.5, 1.0)]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.decimals(min_value=0, max_value=500, places=3, allow_nan=False), min_size=11, max_size=11),
       st.sampled_from([0.0, 1.0]))
def test_reading_json_round_trip(spark, numbers, is_red):
    from cuvee.functions.messages import encode_record
    from cuvee.schema import MEASUREMENTS
    texts = [str(n) for n in numbers]
    row = spark.createDataFrame([tuple(texts) + (is_red,)], ", ".join(f"{m} string" for m in MEASUREMENTS) + ", is_red double")
    rec = row.select(*encode_record(F.lit("k"), [F.col(m) for m in MEASUREMENTS] + [F.col("is_red")]))
    got = decode_readings(rec).first()
    assert got.accepted and got.is_red == is_red
    assert [getattr(got, m) for m in MEASUREMENTS] == [float(t) for t in texts]
