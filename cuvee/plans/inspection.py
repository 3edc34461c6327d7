"""What a fitted model relies on, and how many trees it needs: hold-out AUC under changes, in one scoring pass."""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuvee.functions.keys import sample_holdout
from cuvee.models import training as tr
from cuvee.models.training import TreeSettings
from cuvee.operators.metrics import exact_auc
from cuvee.plans.training import BASELINES, holdout_auc, sample_split
from cuvee.schema import FEATURES
from cuvee.session import checkpoint_root, ship_package


def numbered_at_random(rows: DataFrame, seed: int = 0) -> DataFrame:
    """The rows with ``place``, from 0 without gaps, in an order drawn at random.

    Rows are dealt to ranges of a hash and numbered in each; only the ranges' sizes meet in one place.
    """
    checkpoint_root(rows.sparkSession)
    drawn = F.xxhash64(F.lit(seed), F.monotonically_increasing_id(), *rows.columns)
    dealt = rows.withColumn("_drawn", drawn).checkpoint().repartitionByRange("_drawn").sortWithinPartitions("_drawn")
    own = F.monotonically_increasing_id()  # the partition above 33 bits, the row's place in it below
    dealt = dealt.withColumn("_own", own).withColumn("_range", F.shiftright("_own", 33)).drop("_drawn").checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_offset") + F.col("_own").bitwiseAND(F.lit((1 << 33) - 1))
    return dealt.join(offsets, "_range").withColumn("place", place).drop("_own", "_range", "_offset")


def with_shuffled_columns(rows: DataFrame, columns: list[str], seed: int = 0) -> DataFrame:
    """The rows once as they are, ``shuffled`` being null, and once per column with its values permuted among all rows.

    Rows are numbered in a random order, and each column moves its values from place to place by a one-to-one map of its
    own, so a column keeps exactly the values it has. Every row gets the values for all its copies in one join.
    """
    numbered = numbered_at_random(rows, seed).checkpoint()
    n, draw = max(numbered.count(), 1), random.Random(seed)

    def moved() -> Column:
        factor = next(x for x in iter(lambda: draw.randrange(1, min(n, 1 << 30) + 1), None) if gcd(x, n) == 1)
        return F.pmod(F.col("place") * factor + draw.randrange(n), F.lit(n))

    sent = F.explode(F.array(*(F.struct(moved().alias("place"), F.lit(i).alias("column"), F.col(c).alias("value"))
                               for i, c in enumerate(columns))))
    got = (numbered.select(sent.alias("x")).select("x.*").groupBy("place")
           .agg(*(F.max(F.when(F.col("column") == i, F.col("value"))).alias(f"_new{i}") for i in range(len(columns)))))
    copies = F.array(
        F.struct(F.lit(None).cast("string").alias("shuffled"), *columns),
        *(F.struct(F.lit(c).alias("shuffled"), *(F.col(f"_new{i}" if o == c else o).alias(o) for o in columns))
          for i, c in enumerate(columns)))
    others = [c for c in rows.columns if c not in columns]
    return numbered.join(got, "place").select(*others, F.inline(copies))


def measurement_importance(spark: SparkSession, tables_dir: str, settings: TreeSettings = BASELINES[0],
                           seed: int = 0) -> DataFrame:
    """How much hold-out AUC the model loses when one input's values are shuffled: what it relies on."""
    split = sample_split(spark, tables_dir)
    model = tr.fit(split.train, settings)
    scored = tr.predict(model, with_shuffled_columns(split.test.select("label", *FEATURES), FEATURES, seed),
                        keep=["shuffled", "label"])
    unshuffled = F.max(F.when(F.col("shuffled").isNull(), F.col("auc"))).over(Window.partitionBy())  # over a row per feature
    result = (exact_auc(scored, "probability", "label", ["shuffled"]).withColumn("test_auc", unshuffled)
              .where("shuffled is not null")
              .select(F.col("shuffled").alias("feature"), "test_auc", (F.col("test_auc") - F.col("auc")).alias("auc_drop")).checkpoint())
    split.release()
    return result


def running_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labels as they are, and each row's numbers added up from the first to every one of them."""
    for batch in batches:
        label, trees = batch.columns
        if len(label):
            sums = trees.flatten().to_numpy().reshape(len(label), -1).cumsum(axis=1)
            ends = np.arange(len(label) + 1, dtype=np.int32) * sums.shape[1]
            yield pa.RecordBatch.from_arrays([label, pa.ListArray.from_arrays(ends, sums.reshape(-1))], ["label", "sums"])


def auc_by_tree_count(spark: SparkSession, tables_dir: str, settings: TreeSettings = BASELINES[-1]) -> DataFrame:
    """Hold-out AUC of the model cut off after each of its trees, from a single fit.

    Every row is scored once by each tree; the running sums of these are the margins of all the shorter models.
    """
    split = sample_split(spark, tables_dir)
    trees = tr.as_expressions(tr.fit(split.train, settings)).tree_margins()
    ship_package(spark)
    sums = split.test.select("label", F.array(*trees).alias("trees")).mapInArrow(running_sums, "label boolean, sums array<double>")
    scored = sums.select("label", F.posexplode("sums").alias("place", "margin"))
    found = exact_auc(scored, "margin", "label", ["place"]).select((F.col("place") + 1).alias("n_estimators"), F.col("auc").alias("test_auc"))
    every = spark.range(1, settings.n_estimators + 1).select(F.col("id").cast("int").alias("n_estimators"))
    result = every.join(found, "n_estimators", "left").checkpoint()
    split.release()
    return result


def with_split_by_content(rows: DataFrame) -> DataFrame:
    """Adds ``content_holdout``, the split part of the smallest ``sample_id`` with the same features, and ``leaked``.

    Samples with equal features are all on one side of it. A row is ``leaked`` if it is a hold-out row by its own id and
    a training row has the same features.
    """
    groups = rows.groupBy(*FEATURES).agg(F.min("sample_id").alias("_first"), F.max(~F.col("holdout")).alias("_trained"))
    marked = groups.select(*FEATURES, sample_holdout("_first").alias("content_holdout"), "_trained")
    return (rows.join(marked, FEATURES).withColumn("leaked", F.col("holdout") & F.col("_trained")).drop("_trained"))


def train_without_leaks(spark: SparkSession, tables_dir: str, settings: TreeSettings = BASELINES[0]) -> DataFrame:
    """Hold-out AUC of the usual split by sample, and of one that keeps identical samples together.

    The difference is what the usual split's figure owes to samples that lie in both of its parts.
    """
    split = sample_split(spark, tables_dir)
    rows = with_split_by_content(split.cached).persist()
    counts = rows.agg(*(F.count_if(c).alias(n) for n, c in {
        "by_sample": F.col("holdout"), "by_content": F.col("content_holdout"), "leaked": F.col("leaked"),
        "rows": F.lit(True)}.items())).first()

    def measure(name: str, holdout: str) -> tuple:
        model = tr.fit(rows.where(~F.col(holdout)), settings)
        auc = holdout_auc(model, rows.where(F.col(holdout)))
        leaked = counts["leaked"] if name == "by_sample" else 0
        return name, counts["rows"] - counts[name], counts[name], leaked, auc

    with ThreadPoolExecutor(2) as pool:
        measured = list(pool.map(measure, ("by_sample", "by_content"), ("holdout", "content_holdout")))
    rows.unpersist()
    split.release()
    return spark.createDataFrame(measured, "split string, train_rows long, test_rows long, leaked_rows long, test_auc double")
