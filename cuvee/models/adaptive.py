"""Adaptive tuning: settings to try next, drawn from where a search's good trials lie and its others do not.

This is a tree-structured Parzen estimator (Bergstra et al., 2011). Spark counts each search's good and other trials per
setting and bin, so what is left of a search is small however many trials it has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.models.tuning import SEARCH_SPACE, LogUniform, QUniform
from cuvee.operators.ranking import with_run_fields
from cuvee.session import ship_package
from cuvee.sources.tables import read_table

BINS, DRAWS = 32, 24
#: Trials count as good above one of these ranks: the fewer, relative to their number, the more there are.
GOOD_ABOVE = (0.5, 0.7, 0.8, 0.9, 0.95)
LEAST_WIDTH = 0.04


def scaled(space: QUniform | LogUniform, setting: Column) -> Column:
    """A setting's place in its range, 0 to 1."""
    value = F.log(setting) if isinstance(space, LogUniform) else setting
    return (value - space.low) / (space.high - space.low)


def unscaled(space: QUniform | LogUniform, place: float) -> float:
    value = space.low + place * (space.high - space.low)
    return float(np.exp(value)) if isinstance(space, LogUniform) else round(value / space.step) * space.step


def density(counts: np.ndarray, width: float) -> np.ndarray:
    """Smoothed counts per bin with one trial's weight spread evenly, adding up to 1."""
    centre = np.arange(BINS) / BINS
    kernel = np.exp(-0.5 * ((centre[:, None] - centre) / width) ** 2)
    return (kernel / kernel.sum(axis=0) @ counts + 1 / BINS) / (counts.sum() + 1)


def suggest_place(good: np.ndarray, others: np.ndarray, rng: np.random.Generator) -> float:
    """Of some places drawn where good trials lie, the one where good trials outweigh the others most."""
    width = max(LEAST_WIDTH, 0.5 / np.sqrt(1 + good.sum() + others.sum()))
    likely, unlikely = density(good, width), density(others, width)
    drawn = rng.choice(BINS, DRAWS, p=likely / likely.sum())
    return (drawn[np.argmax((likely / unlikely)[drawn])] + rng.random()) / BINS


def suggest_settings(trials: DataFrame, seed: int = 0, space: dict | None = None) -> DataFrame:
    """``parent_run_id``, its number of ``trials`` and a value per setting of the space, for every search.

    ``trials`` has ``parent_run_id``, ``test_auc`` (null if the row is no finished trial) and the settings. The same seed and
    trials give the same settings. Trials without a usable setting count, but teach nothing about it.
    """
    space = space or SEARCH_SPACE
    ship_package(trials.sparkSession)
    auc = F.round("test_auc", 4)  # so that the values a search keeps for its ranks are few
    sizes = trials.groupBy("parent_run_id").agg(F.count("test_auc").alias("trials"),
                                                F.percentile(auc, F.array(*map(F.lit, GOOD_ABOVE))).alias("ranks"))
    rank = F.lit(len(GOOD_ABOVE) - 1)
    for i, above in reversed(list(enumerate(GOOD_ABOVE))):
        rank = F.when((1 - above) * F.sqrt("trials") <= 1, i).otherwise(rank)
    sizes = sizes.select("parent_run_id", "trials", F.get("ranks", rank).alias("bar"))
    places = F.array(*(F.struct(F.lit(i).alias("setting"), scaled(s, F.col(name)).alias("place"))
                       for i, (name, s) in enumerate(space.items())))
    seen = (trials.where("test_auc is not null").join(sizes, "parent_run_id")
            .select("parent_run_id", (auc >= F.col("bar")).alias("good"), F.inline(places)).where("place between 0 and 1"))
    number = (F.col("setting") * 2 + F.col("good").cast("int")) * BINS + F.least(F.floor(F.col("place") * BINS), F.lit(BINS - 1))
    counts = (seen.groupBy("parent_run_id", number.cast("int").alias("bin")).count()
              .groupBy("parent_run_id").agg(F.collect_list("bin").alias("bins"), F.collect_list("count").alias("counts")))

    def suggest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for parent, trials_, bins, numbers in frame.itertuples(index=False):
                found = np.zeros(len(space) * 2 * BINS)
                if bins is not None:
                    found[bins] = numbers
                digest = hashlib.sha256(f"{seed}:{trials_}:{parent}".encode()).digest()
                rng = np.random.default_rng(int.from_bytes(digest[:8]))
                rows.append([parent, trials_, *(unscaled(s, suggest_place(good, others, rng)) for s, (others, good) in zip(
                    space.values(), found.reshape(-1, 2, BINS)))])
            yield pd.DataFrame(rows, columns=["parent_run_id", "trials", *space])

    kinds = ", ".join(f"{name} {'double' if isinstance(s, LogUniform) else 'int'}" for name, s in space.items())
    return (sizes.select("parent_run_id", "trials").join(counts, "parent_run_id", "left")
            .mapInPandas(suggest, f"parent_run_id string, trials long, {kinds}"))


def suggest_next_trials(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """For every tuning search among the tracked runs, the settings to try next."""
    runs = with_run_fields(read_table(spark, tables_dir, "runs")).where("parent_run_id is not null")
    return suggest_settings(runs.select("parent_run_id", "test_auc", *SEARCH_SPACE), seed)
