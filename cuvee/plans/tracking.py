"""Reports over tracked runs and the model registry.

Runs carry parameters as text and metrics as a logged history; the rules for reading them (last value
by step, NaN as missing, ``'200.0'`` as 200) live in ``cuvee.operators.ranking``. Registry tables hold
versions as integer text and aliases as an event log (``cuvee.models.registry``).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cuvee.models import registry as reg
from cuvee.models.frozen import FROZEN_WINE_MODEL
from cuvee.models.registry import ModelRegistry, version_number
from cuvee.models.serving import score_by_alias
from cuvee.operators.columns import tag_source
from cuvee.operators.ranking import first_run, top_runs, with_run_fields
from cuvee.session import new_workspace, use_utc
from cuvee.sources.tables import read_table

DEFAULT_MODEL_NAME = "prod.newteam.wine_model"
SERVING_ALIAS = "prod"


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return with_run_fields(read_table(spark, tables_dir, "runs"))


# ---------------------------------------------------------------------------------------------
def run_params_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run with typed parameters and its final hold-out AUC."""
    return _runs(spark, tables_dir).select(
        "run_id", "experiment_id", "parent_run_id", "run_name", "status", "start_time", "end_time",
        "n_estimators", "max_depth", "learning_rate", "test_auc")


def run_metric_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest value and entry count of every metric of every run.

    Worked out inside each run's own history array, so it needs no shuffle at all.
    """
    runs = read_table(spark, tables_dir, "runs").select("run_id", "metrics")
    keys = F.array_distinct(F.transform("metrics", lambda m: m["key"]))

    def per_key(k):
        same = F.filter("metrics", lambda m: m["key"].eqNullSafe(k))
        last = F.array_max(F.transform(same, lambda m: F.struct(m["step"].alias("s"), m["timestamp"].alias("t"),
                                                                m["value"].alias("v"))))
        return F.struct(k.alias("metric"), last["v"].alias("value"), F.size(same).alias("entries"))

    return runs.select("run_id", F.inline(F.transform(keys, per_key)))


def best_run_per_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best run of each experiment by AUC, newest first on ties, with its parameters."""
    runs = _runs(spark, tables_dir)
    return first_run(runs, ["experiment_id"],
                     ["run_id", "test_auc", "start_time", "n_estimators", "max_depth", "learning_rate"])


def run_leaderboard_topk(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten best runs of each experiment, as a run search returns them."""
    top = top_runs(_runs(spark, tables_dir), ["experiment_id"], k)
    return top.select("experiment_id", F.col("rank").cast("int").alias("rank"), "run_id", "run_name", "status",
                      "test_auc", "start_time")


def tuning_parent_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tuning parent: child count, finished children and the best child."""
    children = _runs(spark, tables_dir).where(F.col("parent_run_id").isNotNull())
    counts = children.groupBy("parent_run_id").agg(
        F.count(F.lit(1)).alias("children"),
        F.count_if(F.col("status") == "FINISHED").alias("finished"),
    )
    best = first_run(children, ["parent_run_id"], ["run_id", "test_auc"])
    return counts.join(best, "parent_run_id").select(
        "parent_run_id", "children", "finished", F.col("run_id").alias("best_child_run_id"),
        F.col("test_auc").alias("best_test_auc"))


def experiment_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per experiment: runs by status, runs with an AUC, and the start-time range."""
    runs = _runs(spark, tables_dir)
    s = F.col("status")
    return runs.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(s == "FINISHED").alias("finished"), F.count_if(s == "FAILED").alias("failed"),
        F.count_if(s == "KILLED").alias("killed"), F.count_if(s == "RUNNING").alias("running"),
        F.count_if(F.col("test_auc").isNotNull()).alias("with_auc"),
        F.min("start_time").alias("first_start"), F.max("start_time").alias("last_start"),
    )


def version_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registered version with the run that produced it (parameters and AUC)."""
    versions = read_table(spark, tables_dir, "model_versions")
    runs = _runs(spark, tables_dir).select(
        F.col("run_id").alias("_run_id"), "experiment_id", "test_auc", "n_estimators", "max_depth", "learning_rate")
    out = versions.join(runs, versions["run_id"] == runs["_run_id"], "left")
    return out.select("name", version_number("version").alias("version"), "status", "run_id", "experiment_id",
                      "test_auc", "n_estimators", "max_depth", "learning_rate")


def latest_version_per_name(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    """Latest version (as an integer), version count and ready versions per model name."""
    versions = read_table(spark, tables_dir, "model_versions")
    latest = reg.latest_versions(versions)
    if names is None:
        return latest
    wanted = spark.createDataFrame([(n,) for n in names], "name string").distinct()
    out = wanted.join(latest, "name", "left")
    return out.select("name", "latest_version", F.coalesce("versions", F.lit(0)).alias("versions"),
                      F.coalesce("ready_versions", F.lit(0)).alias("ready_versions"))


def current_alias_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which version each model alias points to now."""
    use_utc(spark)
    return reg.alias_targets(read_table(spark, tables_dir, "model_aliases"))


def alias_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change history of each model alias."""
    return reg.alias_history(read_table(spark, tables_dir, "model_aliases"))


def next_version_numbers(spark: SparkSession, tables_dir: str, names: list[str] | None = None,
                         run_id: str | None = None, workspace: str | None = None) -> DataFrame:
    """Register one new version per name and report its number.

    Names default to every registered name plus the team's new model name. The registry is a copy
    of the given tables under ``workspace``; each new version is READY and records ``run_id`` (by
    default the best tracked run).
    """
    use_utc(spark)
    versions = read_table(spark, tables_dir, "model_versions")
    if names is None:
        wanted = versions.select("name").unionByName(spark.createDataFrame([(DEFAULT_MODEL_NAME,)], "name string"))
    else:
        wanted = spark.createDataFrame([(n,) for n in names], "name string")
    wanted = wanted.distinct()
    if run_id is None:
        best = first_run(_runs(spark, tables_dir).withColumn("_all", F.lit(0)), ["_all"], ["run_id", "artifact_uri"])
        best_row = best.collect()
        run_id = best_row[0]["run_id"] if best_row else None
        source = best_row[0]["artifact_uri"] if best_row else None
    else:
        source = None
    workspace = workspace or new_workspace(spark, "registry")
    registry = ModelRegistry.seeded(spark, workspace, versions, read_table(spark, tables_dir, "model_aliases"))
    entries = wanted.select("name", F.lit(run_id).cast("string").alias("run_id"),
                            F.lit(source).cast("string").alias("source"))
    new = registry.register(entries)
    return new.select("name", version_number("version").alias("next_version"))


def register_best_run(spark: SparkSession, tables_dir: str, experiment_id: int | None = None,
                      name: str = DEFAULT_MODEL_NAME, workspace: str | None = None) -> DataFrame:
    """Register the best run of an experiment as the next version of a model name.

    The experiment defaults to the one with the most runs (ties: the smallest id).
    """
    runs = _runs(spark, tables_dir)
    if experiment_id is None:
        sizes = runs.groupBy("experiment_id").agg(F.count(F.lit(1)).alias("n"))
        pick = sizes.agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("experiment_id").alias("e")))["e"]).collect()
        experiment_id = pick[0][0]
    best = first_run(runs.where(F.col("experiment_id") == F.lit(experiment_id)), ["experiment_id"],
                     ["run_id", "test_auc", "artifact_uri"])
    workspace = workspace or new_workspace(spark, "registry")
    registry = ModelRegistry.seeded(spark, workspace, read_table(spark, tables_dir, "model_versions"),
                                    read_table(spark, tables_dir, "model_aliases"))
    entries = best.select(F.lit(name).alias("name"), "run_id", F.col("artifact_uri").alias("source"))
    new = registry.register(entries)
    return new.join(best.select("run_id", "test_auc"), "run_id").select(
        "name", version_number("version").alias("version"), "run_id", "test_auc")


def busiest_name(versions: DataFrame) -> str | None:
    """The model name with the most versions; of several, the smallest."""
    sizes = versions.groupBy("name").agg(F.count(version_number("version")).alias("n")).where("n > 0")
    return sizes.agg(F.min(F.struct((-F.col("n")).alias("k"), "name"))["name"]).first()[0]


def register_runs_in_parallel(spark: SparkSession, tables_dir: str, name: str | None = None, writers: int = 8,
                              workspace: str | None = None) -> DataFrame:
    """Register every experiment's best run under one name, each by a writer that does not know of the others.

    The registry is a copy of the given tables under ``workspace``; up to ``writers`` register at the same time. Experiments
    without a hold-out AUC register nothing.
    """
    versions = read_table(spark, tables_dir, "model_versions")
    name, root = name or busiest_name(versions) or DEFAULT_MODEL_NAME, workspace or new_workspace(spark, "registry")
    ModelRegistry.seeded(spark, root, versions, read_table(spark, tables_dir, "model_aliases"))
    best = first_run(_runs(spark, tables_dir).where("test_auc is not null"), ["experiment_id"],
                     ["run_id", "test_auc", "artifact_uri"]).collect()

    def register(run: Row) -> tuple:
        version = ModelRegistry(spark, root).register_one(name, run["run_id"], run["artifact_uri"])
        return name, run["experiment_id"], run["run_id"], run["test_auc"], version

    with ThreadPoolExecutor(writers) as pool:
        registered = list(pool.map(register, best))
    return spark.createDataFrame(registered, "name string, experiment_id long, run_id string, test_auc double, version int")


def promote_challenger(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Compare each name's challenger with its champion by hold-out AUC, and make better ones the champion.

    A version's AUC is that of its run. Only READY versions are promoted, as SET events appended to a copy of the alias log
    under ``workspace``.
    """
    use_utc(spark)
    versions, aliases = (read_table(spark, tables_dir, t) for t in ("model_versions", "model_aliases"))
    judged = (versions.join(_runs(spark, tables_dir).select("run_id", "test_auc"), "run_id", "left")
              .select("name", version_number("version").alias("version"), "status", "test_auc"))

    def named_by(alias: str) -> DataFrame:
        target = reg.alias_targets(aliases).where((F.col("alias") == alias) & F.col("version").isNotNull())
        return target.select("name", "version").join(judged, ["name", "version"], "left").select(
            "name", F.col("version").alias(f"{alias}_version"), F.col("test_auc").alias(f"{alias}_auc"),
            F.col("status").alias(f"{alias}_status"))

    better = F.col("challenger_auc") > F.coalesce("champion_auc", F.lit(float("-inf")))
    other = ~F.col("challenger_version").eqNullSafe(F.col("champion_version"))
    promote = F.coalesce((F.col("challenger_status") == "READY") & other & better, F.lit(False))
    root = workspace or new_workspace(spark, "registry")
    named_by("challenger").join(named_by("champion"), "name", "left").select(
        "name", "champion_version", "challenger_version", "champion_auc", "challenger_auc",
        promote.alias("promote")).write.parquet(f"{root}/comparison")
    compared = spark.read.parquet(f"{root}/comparison")
    registry = ModelRegistry.seeded(spark, root, versions, aliases)
    registry.set_aliases(compared.where("promote").select(
        "name", F.lit("champion").alias("alias"), F.col("challenger_version").alias("version")))
    return compared


def deploy_latest_version(spark: SparkSession, tables_dir: str, alias: str = SERVING_ALIAS,
                          workspace: str | None = None, name: str | None = None) -> DataFrame:
    """Point ``alias`` of every model name at its latest version; report what changed.

    The change is appended to a copy of the alias log under ``workspace`` as SET events. Then the version
    that ``name`` now serves scores the inference test table, the white samples without their grades, into
    ``workspace/test_table_scores``. ``name`` defaults to the one with the most versions (ties: the
    smallest); where its model files are missing, the frozen wine model stands in.
    """
    use_utc(spark)
    versions = read_table(spark, tables_dir, "model_versions")
    aliases = read_table(spark, tables_dir, "model_aliases")
    latest = versions.groupBy("name").agg(F.max(version_number("version")).alias("latest_version"))
    serving = (reg.current_alias_events(aliases).where(F.col("alias") == alias)
               .select("name", F.when(F.col("action") == "SET", version_number("version")).alias("serving_version")))
    out = latest.join(serving, "name", "left").select(
        "name", "latest_version", "serving_version",
        (F.col("serving_version").isNull() | (F.col("serving_version") != F.col("latest_version"))).alias("changed"))
    workspace = workspace or new_workspace(spark, "registry")
    registry = ModelRegistry.seeded(spark, workspace, versions, aliases)
    report_path = f"{workspace}/deploy_report"
    out.write.parquet(report_path)
    report = spark.read.parquet(report_path)
    changes = report.where(F.col("changed") & F.col("latest_version").isNotNull()).select(
        "name", F.lit(alias).alias("alias"), F.col("latest_version").alias("version"))
    registry.set_aliases(changes)
    name = name or busiest_name(versions)
    if name is not None:
        test_table = tag_source(read_table(spark, tables_dir, "white_wine").drop("quality"), "is_red", 0.0)
        scored = score_by_alias(registry, test_table, name, alias, stand_in=FROZEN_WINE_MODEL)
        scored.write.parquet(f"{workspace}/test_table_scores")
    return report


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).
_LAST_AUC = ("(SELECT CASE WHEN isnan(x.v) THEN NULL ELSE x.v END FROM (SELECT list_max(list_transform("
             "list_filter(metrics, lambda m: m.key = 'test_auc'), lambda m: {'s': m.step, 't': m.timestamp, 'v': m.value})) AS x))")


def _param_sql(key: str, kind: str) -> str:
    text = f"list_filter(params, lambda p: p.key = '{key}')[1].value"
    d = f"TRY_CAST(trim({text}) AS DOUBLE)"
    num = f"CASE WHEN isnan({d}) THEN NULL ELSE {d} END"
    return f"TRY_CAST(trunc({num}) AS INTEGER)" if kind == "int" else num


RUN_FIELDS_CTE = f"""
r AS (SELECT *, {_LAST_AUC} AS test_auc, {_param_sql('n_estimators', 'int')} AS n_estimators,
             {_param_sql('max_depth', 'int')} AS max_depth, {_param_sql('learning_rate', 'double')} AS learning_rate
      FROM runs)"""

RUN_PARAMS_TABLE_SQL = f"""
WITH {RUN_FIELDS_CTE.strip()}
SELECT run_id, experiment_id, parent_run_id, run_name, status, start_time, end_time, n_estimators, max_depth,
       learning_rate, test_auc FROM r
"""

RUN_METRIC_LATEST_SQL = """
WITH e AS (SELECT run_id, unnest(metrics) AS m FROM runs)
SELECT run_id, m.key AS metric, max_by(m.value, (m.step, m.timestamp, m.value)) AS value, CAST(count(*) AS INTEGER) AS entries
FROM e GROUP BY run_id, m.key
"""

_ORDER = "test_auc DESC NULLS LAST, start_time DESC, run_id"

BEST_RUN_PER_EXPERIMENT_SQL = f"""
WITH {RUN_FIELDS_CTE.strip()},
k AS (SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY {_ORDER}) AS rn FROM r)
SELECT experiment_id, run_id, test_auc, start_time, n_estimators, max_depth, learning_rate FROM k WHERE rn = 1
"""

RUN_LEADERBOARD_TOPK_SQL = f"""
WITH {RUN_FIELDS_CTE.strip()},
k AS (SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY {_ORDER}) AS rn FROM r)
SELECT experiment_id, CAST(rn AS INTEGER) AS rank, run_id, run_name, status, test_auc, start_time FROM k WHERE rn <= 10
"""

TUNING_PARENT_SUMMARY_SQL = f"""
WITH {RUN_FIELDS_CTE.strip()},
c AS (SELECT *, row_number() OVER (PARTITION BY parent_run_id ORDER BY {_ORDER}) AS rn FROM r WHERE parent_run_id IS NOT NULL)
SELECT parent_run_id, count(*) AS children, count_if(status = 'FINISHED') AS finished,
       any_value(CASE WHEN rn = 1 THEN run_id END) AS best_child_run_id,
       max(CASE WHEN rn = 1 THEN test_auc END) AS best_test_auc
FROM c GROUP BY parent_run_id
"""

EXPERIMENT_RUN_STATUS_SQL = f"""
WITH {RUN_FIELDS_CTE.strip()}
SELECT experiment_id, count(*) AS runs, count_if(status = 'FINISHED') AS finished, count_if(status = 'FAILED') AS failed,
       count_if(status = 'KILLED') AS killed, count_if(status = 'RUNNING') AS running,
       count_if(test_auc IS NOT NULL) AS with_auc, min(start_time) AS first_start, max(start_time) AS last_start
FROM r GROUP BY experiment_id
"""

_VERSION_INT = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"

VERSION_LINEAGE_SQL = f"""
WITH {RUN_FIELDS_CTE.strip()}
SELECT v.name, {_VERSION_INT.format(c='v.version')} AS version, v.status, v.run_id, r.experiment_id, r.test_auc,
       r.n_estimators, r.max_depth, r.learning_rate
FROM model_versions v LEFT JOIN r ON v.run_id = r.run_id
"""

LATEST_VERSION_PER_NAME_SQL = f"""
SELECT name, max({_VERSION_INT.format(c='version')}) AS latest_version, count(*) AS versions,
       count_if(status = 'READY') AS ready_versions
FROM model_versions GROUP BY name
"""

_CURRENT_EVENT = """
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name, alias ORDER BY set_at DESC, event_id DESC) AS rn
                       FROM model_aliases) WHERE rn = 1)"""

CURRENT_ALIAS_TARGETS_SQL = f"""
WITH {_CURRENT_EVENT.strip()}
SELECT name, alias, {_VERSION_INT.format(c='version')} AS version, set_at FROM cur WHERE action = 'SET'
"""

ALIAS_HISTORY_SQL = f"""
WITH {_CURRENT_EVENT.strip()},
h AS (SELECT name, alias, count(*) AS events, count_if(action = 'SET') AS sets, count_if(action = 'DELETE') AS deletes,
             count(DISTINCT CASE WHEN action = 'SET' THEN version END) AS versions
      FROM model_aliases GROUP BY name, alias)
SELECT h.*, CASE WHEN cur.action = 'SET' THEN {_VERSION_INT.format(c='cur.version')} END AS current_version
FROM h JOIN cur USING (name, alias)
"""

NEXT_VERSION_NUMBERS_SQL = f"""
WITH n AS (SELECT name FROM model_versions UNION SELECT 'prod.newteam.wine_model')
SELECT n.name, CAST(coalesce(max({_VERSION_INT.format(c='v.version')}), 0) + 1 AS INTEGER) AS next_version
FROM n LEFT JOIN model_versions v ON n.name = v.name GROUP BY n.name
"""

DEPLOY_LATEST_VERSION_SQL = f"""
WITH {_CURRENT_EVENT.strip()},
l AS (SELECT name, max({_VERSION_INT.format(c='version')}) AS latest_version FROM model_versions GROUP BY name),
s AS (SELECT name, CASE WHEN action = 'SET' THEN {_VERSION_INT.format(c='version')} END AS serving_version
      FROM cur WHERE alias = 'prod')
SELECT l.name, l.latest_version, s.serving_version,
       s.serving_version IS NULL OR s.serving_version <> l.latest_version AS changed
FROM l LEFT JOIN s USING (name)
"""

PROMOTE_CHALLENGER_SQL = f"""
WITH {_CURRENT_EVENT.strip()},
{RUN_FIELDS_CTE.strip()},
v AS (SELECT m.name, {_VERSION_INT.format(c='m.version')} AS version, m.status, r.test_auc
      FROM model_versions m LEFT JOIN r USING (run_id)),
t AS (SELECT name, alias, {_VERSION_INT.format(c='version')} AS version FROM cur WHERE action = 'SET' AND version IS NOT NULL),
n AS (SELECT t.*, v.status, v.test_auc FROM t LEFT JOIN v USING (name, version))
SELECT a.name, b.version AS champion_version, a.version AS challenger_version, b.test_auc AS champion_auc,
       a.test_auc AS challenger_auc,
       coalesce(a.status = 'READY' AND a.version IS DISTINCT FROM b.version
                AND (a.test_auc > b.test_auc OR (a.test_auc IS NOT NULL AND b.test_auc IS NULL)), false) AS promote
FROM (SELECT * FROM n WHERE alias = 'challenger') a LEFT JOIN (SELECT * FROM n WHERE alias = 'champion') b USING (name)
"""

REGISTER_BEST_RUN_SQL = f"""
WITH {RUN_FIELDS_CTE.strip()},
e AS (SELECT experiment_id FROM r GROUP BY experiment_id ORDER BY count(*) DESC, experiment_id LIMIT 1),
b AS (SELECT run_id, test_auc FROM r WHERE experiment_id = (SELECT experiment_id FROM e) ORDER BY {_ORDER} LIMIT 1)
SELECT 'prod.newteam.wine_model' AS name,
       CAST(coalesce((SELECT max({_VERSION_INT.format(c='version')}) FROM model_versions
                      WHERE name = 'prod.newteam.wine_model'), 0) + 1 AS INTEGER) AS version,
       run_id, test_auc FROM b
"""
