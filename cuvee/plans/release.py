"""A whole model release as one job: train, register the best model, point the serving alias at it, score.

Every step leaves a row behind, in the run table, the version table or the alias log, and is left out when its row is
there. A release that was cut off therefore goes on where it stopped when it is started again with the same workspace:
finished fits are not repeated, and one version is registered however often it is started.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.models import training as tr
from cuvee.models.registry import ModelRegistry, version_number
from cuvee.models.serving import score_by_alias
from cuvee.models.tracking import RunStore
from cuvee.models.training import TreeSettings
from cuvee.plans.tracking import SERVING_ALIAS, busiest_name
from cuvee.plans.training import (BASELINES, DEFAULT_MODEL_NAME, KEEP, Split, best_logged_run, log_search_parent, run_fits,
                                  sample_split, trial_fits, write_predictions)
from cuvee.session import new_workspace
from cuvee.sources.tables import read_table
from cuvee.streaming.pipeline import test_table


def unfinished(store: RunStore, fits: list[tuple]) -> list[tuple]:
    """Those of the ``fits`` that no finished run of the store has the name and all parameters of."""
    runs = store.runs().where("status = 'FINISHED'").select("run_name", "params").collect()  # a few per release
    logged = {(r["run_name"], frozenset((p["key"], p["value"]) for p in r["params"])) for r in runs}

    def is_logged(settings: TreeSettings, run_name: str, _parent: str | None, extra: dict | None) -> bool:
        return (run_name, frozenset((k, str(v)) for k, v in (settings.params() | (extra or {})).items())) in logged

    return [fit for fit in fits if not is_logged(*fit)]


def train_candidates(store: RunStore, split: Split, baselines: Sequence[TreeSettings], n_trials: int, seed: int,
                     space: dict | None) -> dict:
    """Fit what the store doesn't hold yet of the baselines and the search's trials; the best of all runs."""
    start = dt.datetime.now(dt.timezone.utc)
    search = hashlib.sha256(store.path.encode()).hexdigest()[:32]  # the same parent run after a restart
    fits = [(s, "gradient_boost", None, None) for s in baselines] + trial_fits(store.spark, search, n_trials, seed, space)
    run_fits(store, split, unfinished(store, fits), len(fits))
    if store.runs().where(F.col("run_id") == search).isEmpty():
        log_search_parent(store, search, start)
    return best_logged_run(store)


def version_of_run(registry: ModelRegistry, name: str, run_id: str) -> int | None:
    """The version that a run was registered as under a name, if it was."""
    own = registry.versions().where((F.col("name") == name) & (F.col("run_id") == run_id))
    return own.agg(F.max(version_number("version"))).first()[0]


def train_deploy_and_score(spark: SparkSession, tables_dir: str, name: str | None = None, alias: str = SERVING_ALIAS,
                           workspace: str | None = None, registry: ModelRegistry | None = None, namespace: str = "wine_lab",
                           baselines: Sequence[TreeSettings] = BASELINES, n_trials: int = 2, seed: int = 0,
                           space: dict | None = None) -> DataFrame:
    """Release a new version of a model and score the unlabelled test table through its serving alias.

    ``name`` defaults to the one with the most versions, ``registry`` to a copy of the given tables under ``workspace``.
    One row per test row, with null answers where a measurement has no number.
    """
    ws = workspace or new_workspace(spark, "release")
    if registry is None:
        registry = ModelRegistry.opened(spark, f"{ws}/registry", read_table(spark, tables_dir, "model_versions"),
                                        read_table(spark, tables_dir, "model_aliases"))
    name = name or busiest_name(read_table(spark, tables_dir, "model_versions")) or DEFAULT_MODEL_NAME
    store, split = RunStore(spark, ws), sample_split(spark, tables_dir)
    best = train_candidates(store, split, baselines, n_trials, seed, space)
    version = version_of_run(registry, name, best["run_id"])
    if version is None:
        write_predictions(tr.predict(tr.load(best["artifact_uri"]), split.test, keep=KEEP), namespace, f"{ws}/tables")
        registry.register(spark.createDataFrame([(name, best["run_id"], best["artifact_uri"])],
                                                "name string, run_id string, source string"))
        version = version_of_run(registry, name, best["run_id"])
    split.release()
    pointed = registry.aliases().where((F.col("name") == name) & (F.col("alias") == alias) & (F.col("action") == "SET")
                                       & (version_number("version") == version))
    if pointed.isEmpty():
        registry.set_aliases(spark.createDataFrame([(name, alias, version)], "name string, alias string, version int"))
    scored = score_by_alias(registry, test_table(read_table(spark, tables_dir, "white_wine")), name, alias, keep=["sample_id"])
    return scored.select("sample_id", "version", "probability", "prediction")
