"""Reading rules, labels, keys and row-wise operators on small hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cuvee.functions.keys import random_event_key, sample_holdout, stable_event_key
from cuvee.functions.numbers import measurement_number, quality_value, strict_threshold_label
from cuvee.models.frozen import FROZEN_WINE_MODEL
from cuvee.operators.columns import normalize_names, prediction_label, union_sources


def test_measurement_text_rules(spark):
    # made-up lab text covering each kind of dirt
    rows = [("3.2",), (" 3.2 ",), ("3.2 ",), ("3,2",), ("NA",), ("",), (None,), ("np.float64(9.5)",),
            ("-0.5",), (".5",), ("10",), ("1e3",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(measurement_number("t")).collect()]
    assert got == [3.2, 3.2, 3.2, None, None, None, None, None, -0.5, 0.5, 10.0, None]


def test_grade_and_inclusive_label(spark):
    df = spark.createDataFrame([("6",), ("7",), (" 7",), ("6.5",), (None,)], "q string")
    got = df.select(quality_value("q").alias("g")).select("g", (F.col("g") >= 7).alias("label")).collect()
    assert [(r.g, r.label) for r in got] == [(6, False), (7, True), (7, True), (None, None), (None, None)]


def test_strict_label_raises_on_decimal_text(spark):
    df = spark.createDataFrame([("6.5",)], "q string")
    with pytest.raises(Exception):
        df.select(strict_threshold_label("q")).collect()


def test_prediction_label_keeps_null(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "p boolean")
    assert [r[0] for r in df.select(prediction_label("p")).collect()] == ["yes", "no", None]


def test_normalize_names_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`fixed acidity` int, pH int")
    assert normalize_names(df).columns == ["fixed_acidity", "pH"]
    with pytest.raises(ValueError):
        normalize_names(spark.createDataFrame([(1, 2)], "`a b` int, a_b int"))


def test_union_keeps_the_same_row_twice(spark):
    a = spark.createDataFrame([(1, "x")], "id int, v string")
    assert union_sources(a, a).count() == 2


def test_holdout_depends_only_on_the_key(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "sample_id")
    one = {r.sample_id for r in df.where(sample_holdout()).collect()}
    two = {r.sample_id for r in df.repartition(7).where(sample_holdout()).collect()}
    assert one == two and 300 < len(one) < 500


def test_keys(spark):
    df = spark.range(500).select(random_event_key().alias("k"), stable_event_key(F.lit(42)).alias("s"))
    rows = df.collect()
    assert len({r.k for r in rows}) == 500 and all(len(r.k) == 32 for r in rows)
    assert {r.s for r in rows} == {"a1d0c6e83f027327d8461063f4ac58a6"}


def test_frozen_model_nulls_and_values(spark):
    df = spark.createDataFrame([(10.0, 0.3, 0.6), (12.0, 0.2, 0.4), (None, 0.2, 0.4)],
                               "alcohol double, volatile_acidity double, sulphates double")
    got = FROZEN_WINE_MODEL.transform(df).select("margin", "prediction").collect()
    assert (got[0].margin, got[0].prediction) == (-0.75 + 0.125 + 0.125, False)
    assert (got[1].margin, got[1].prediction) == (0.5 + 0.125 - 0.125, True)
    assert got[2].margin is None and got[2].prediction is None


def test_csv_scan_reads_text_and_normalizes(spark):
    import tempfile
    folder = tempfile.mkdtemp(prefix="csv-")
    # made-up lab file
    with open(f"{folder}/white.csv", "w") as f:
        f.write('"fixed acidity";"pH";"quality"\n7.0;3.2;6\n6,5;NA;7\n')
    from cuvee.sources.csv import csv_scan
    df = csv_scan(spark, folder)
    assert df.columns == ["fixed_acidity", "pH", "quality"]
    assert [tuple(r) for r in df.collect()] == [("7.0", "3.2", "6"), ("6,5", "NA", "7")]


def test_struct_flatten_and_processing_time(spark):
    import datetime as dt
    from cuvee.operators.columns import processing_time, struct_flatten
    df = spark.createDataFrame([(1, (2, "x"))], "k int, data struct<a:int,b:string>")
    assert struct_flatten(df, "data", ["k"]).columns == ["k", "a", "b"]
    at = dt.datetime(2026, 3, 1, 12, 0)
    assert df.select(processing_time(at).alias("t")).first().t == at


def test_kafka_options_map_to_the_connector():
    from cuvee.sources.topics import KafkaTopic
    # made-up broker address and credentials
    topic = KafkaTopic("broker:9093", "cellar.readings.v1", username="u", password="p")
    opts = topic.read_options("earliest", max_offsets_per_trigger=500)
    assert opts["kafka.bootstrap.servers"] == "broker:9093" and opts["subscribe"] == "cellar.readings.v1"
    assert opts["startingOffsets"] == "earliest" and opts["maxOffsetsPerTrigger"] == "500"
    assert opts["kafka.security.protocol"] == "SASL_SSL" and opts["kafka.sasl.mechanism"] == "PLAIN"
    assert opts["kafka.sasl.jaas.config"].startswith("org.apache.kafka.common.security.plain.PlainLoginModule")
    plain = KafkaTopic("broker:9092", "t", security_protocol="PLAINTEXT").client_options()
    assert "kafka.sasl.jaas.config" not in plain


def test_decoder_on_odd_json(spark):
    """Made-up messages: each gives the right number or the right reason."""
    from cuvee.functions.messages import decode_readings
    from cuvee.schema import MEASUREMENTS

    def message(**changed):
        fields = {m: '"1.5"' for m in MEASUREMENTS} | {"is_red": "0.0"} | changed
        return "{" + ",".join(f'"{k}":{v}' for k, v in fields.items()) + "}"

    good = message()
    cases = [(good, None), (message(alcohol="0.0005"), None), (message(alcohol="12345678.5"), None),
             (message(alcohol='"5.0E-4"'), "bad_number"), (good + " xyz", "not_object"), (good + good, "not_object"),
             (good.replace('"', "'"), "not_object"), (message(note="NaN"), "not_object"),
             (message(alcohol="NaN"), "not_object"), (message(is_red='"0.0"'), "bad_is_red"), ("  " + good + "\n", None),
             ("[" + good + "]", "not_object"), (good[:-1], "not_object"), ("", "empty")]
    rows = [(i, text.encode()) for i, (text, _) in enumerate(cases)] + [(len(cases), b"\xff" + good.encode())]
    out = decode_readings(spark.createDataFrame(rows, "n int, value binary")).orderBy("n").collect()
    assert [r.reason for r in out] == [reason for _, reason in cases] + ["not_object"]
    assert (out[1].alcohol, out[2].alcohol) == (0.0005, 12345678.5)
