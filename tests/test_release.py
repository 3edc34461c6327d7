"""The whole model release: one version however often it is started, and an answer for every test row."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from cuvee.plans import inspection, release
from cuvee.schema import FEATURES


def test_equal_samples_stay_on_one_side_of_the_split_by_content(spark):
    def row(sample_id: int, alcohol: float, holdout: bool) -> tuple:
        return sample_id, *(alcohol if f == "alcohol" else 1.0 for f in FEATURES), True, holdout

    from cuvee.functions.keys import sample_holdout
    ids = spark.range(200).select("id", sample_holdout("id").alias("h")).collect()
    held, trained = [r.id for r in ids if r.h], [r.id for r in ids if not r.h]
    # made up: a pair that lies in both parts, smaller id trained; one with it held out; one pair in training; single rows
    pairs = [(trained[0], max(held)), (held[0], max(trained)), (trained[1], trained[2]), (held[1],), (trained[3],)]
    rows = spark.createDataFrame([row(i, float(k), i in held) for k, pair in enumerate(pairs) for i in pair],
                                 f"sample_id long, {', '.join(f'{f} double' for f in FEATURES)}, label boolean, holdout boolean")
    got = {r.sample_id: (r.content_holdout, r.leaked) for r in inspection.with_split_by_content(rows).collect()}
    assert got == {trained[0]: (False, False), max(held): (False, True), held[0]: (True, True), max(trained): (True, False),
                   trained[1]: (False, False), trained[2]: (False, False), held[1]: (True, False), trained[3]: (False, False)}
