"""A model registry kept as two ordinary Parquet tables: versions and alias events.

Versions are numbered per name as integers from 1; the next number is ``1 + max`` over the name's
existing versions read as integers (``10`` beats ``9``). Aliases are an append-only log of SET and
DELETE events; an alias's target is its newest event (by ``set_at``, then ``event_id``) when that event
is a SET. Versions may be registered by several writers at once: each claims its numbers by creating files that must
not exist yet, and writes to a folder of its own. Alias events assume one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from itertools import count, islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.functions.numbers import INTEGER_PATTERN, trimmed
from cuvee.schema import MODEL_ALIASES_SCHEMA, MODEL_VERSIONS_SCHEMA
from cuvee.sources.files import Files


def version_number(c: Column | str = "version") -> Column:
    """Version text read as an integer; null when it is not integer text."""
    t = trimmed(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per name: ``latest_version`` (any status), ``versions`` and ``ready_versions``."""
    return versions.groupBy("name").agg(
        F.max(version_number("version")).alias("latest_version"),
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("status") == "READY").alias("ready_versions"),
    )


def next_version_numbers(versions: DataFrame, names: DataFrame) -> DataFrame:
    """``name``, ``next_version`` for each distinct name in ``names`` (1 for a new name)."""
    latest = versions.groupBy("name").agg(F.max(version_number("version")).alias("_latest"))
    wanted = names.select("name").distinct()
    out = wanted.join(latest, "name", "left")
    return out.select("name", (F.coalesce(F.col("_latest"), F.lit(0)) + F.lit(1)).cast("int").alias("next_version"))


def current_alias_events(aliases: DataFrame) -> DataFrame:
    """The newest event of each (name, alias): by ``set_at``, then the larger ``event_id``."""
    newest = F.max(F.struct("set_at", "event_id", "action", "version")).alias("_e")
    out = aliases.groupBy("name", "alias").agg(newest)
    return out.select("name", "alias", F.col("_e.set_at").alias("set_at"), F.col("_e.event_id").alias("event_id"),
                      F.col("_e.action").alias("action"), F.col("_e.version").alias("version"))


def alias_targets(aliases: DataFrame) -> DataFrame:
    """Where each alias points now: only aliases whose newest event is a SET."""
    cur = current_alias_events(aliases).where(F.col("action") == "SET")
    return cur.select("name", "alias", version_number("version").alias("version"), "set_at")


def alias_history(aliases: DataFrame) -> DataFrame:
    """Per (name, alias): event counts, distinct versions set and the current version."""
    newest = F.max(F.struct("set_at", "event_id", "action", "version")).alias("_e")
    out = aliases.groupBy("name", "alias").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("action") == "SET").alias("sets"),
        F.count_if(F.col("action") == "DELETE").alias("deletes"),
        F.count_distinct(F.when(F.col("action") == "SET", F.col("version"))).alias("versions"),
        newest,
    )
    current = F.when(F.col("_e.action") == "SET", version_number(F.col("_e.version")))
    return out.select("name", "alias", "events", "sets", "deletes", "versions", current.alias("current_version"))


class ModelRegistry:
    """Versions and alias events stored under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions_path = f"{self.root}/model_versions"
        self.aliases_path = f"{self.root}/model_aliases"

    @classmethod
    def seeded(cls, spark: SparkSession, root: str, versions: DataFrame,
               aliases: DataFrame | None = None) -> "ModelRegistry":
        """A new registry at ``root`` (which must not exist yet) starting from existing tables."""
        reg = cls(spark, root)
        versions.select(*[F.col(f.name).cast(f.dataType) for f in MODEL_VERSIONS_SCHEMA.fields]) \
            .write.mode("errorifexists").parquet(reg.versions_path)
        src = aliases if aliases is not None else spark.createDataFrame([], MODEL_ALIASES_SCHEMA)
        src.select(*[F.col(f.name).cast(f.dataType) for f in MODEL_ALIASES_SCHEMA.fields]) \
            .write.mode("errorifexists").parquet(reg.aliases_path)
        return reg

    @classmethod
    def opened(cls, spark: SparkSession, root: str, versions: DataFrame, aliases: DataFrame | None = None) -> "ModelRegistry":
        """The registry at ``root``; where there is none yet, a new one that starts from existing tables.

        A new one is there whole or not at all.
        """
        files, root = Files(spark), root.rstrip("/")
        if not files.exists(root):
            draft = f"{root}-{uuid.uuid4().hex}"
            cls.seeded(spark, draft, versions, aliases)
            if not files.rename(draft, root):
                raise RuntimeError(f"could not create a registry at {root}")
        return cls(spark, root)

    def versions(self) -> DataFrame:
        return self._read(self.versions_path, MODEL_VERSIONS_SCHEMA)

    def aliases(self) -> DataFrame:
        return self._read(self.aliases_path, MODEL_ALIASES_SCHEMA)

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)

    def _append(self, rows: DataFrame, path: str, schema: T.StructType) -> DataFrame:
        """Write rows to a folder of their own below the table, and read them back."""
        own = f"{path}/added-{uuid.uuid4().hex}"
        rows.write.parquet(own)
        return self.spark.read.schema(schema).parquet(own)

    def _claim_versions(self, name: str, first: int, n: int) -> list[int]:
        """``n`` free version numbers from ``first`` on; a number that another writer has taken is passed over."""
        files, folder = Files(self.spark), f"{self.root}/_claimed/{hashlib.sha256(name.encode()).hexdigest()}"
        free = (version for version in count(first) if files.claim(f"{folder}/{version}"))
        return list(islice(free, n))

    def _last_taken(self, name: str) -> int:
        """A taken version number of a name with a free one after it.

        The first to ask looks through the version table and leaves a mark. All numbers that were claimed since follow
        that one without a gap, so their end is found in few steps.
        """
        files, folder = Files(self.spark), f"{self.root}/_claimed/{hashlib.sha256(name.encode()).hexdigest()}"
        marks = files.names(f"{folder}/first")
        if marks:
            last = int(marks[0])
        else:
            last = self.versions().where(F.col("name") == name).agg(F.coalesce(F.max(version_number("version")), F.lit(0))).first()[0]
            files.claim(f"{folder}/first/{last}")
        step = 1
        while files.exists(f"{folder}/{last + step}"):
            last, step = last + step, 2 * step
        while step > 1:
            step //= 2
            if files.exists(f"{folder}/{last + step}"):
                last += step
        return last

    def register_one(self, name: str, run_id: str, source: str, status: str = "READY", at: dt.datetime | None = None) -> int:
        """Append the next version of one name and return its number.

        For writers that each have a single model: this takes no Spark job but the first time a name is registered.
        """
        [version] = self._claim_versions(name, self._last_taken(name) + 1, 1)
        row = (name, str(version), run_id, source, status, at or dt.datetime.now(dt.timezone.utc))
        columns = {f.name: pa.array([value], pa.timestamp("us", "UTC") if f.name == "creation_time" else pa.string())
                   for f, value in zip(MODEL_VERSIONS_SCHEMA.fields, row)}
        out = pa.BufferOutputStream()
        pq.write_table(pa.table(columns), out)
        own = uuid.uuid4().hex
        Files(self.spark).write_bytes(f"{self.versions_path}/added-{own}.parquet", out.getvalue().to_pybytes(), f"{self.root}/_written/{own}")
        return version

    def register(self, entries: DataFrame, status: str = "READY", at: dt.datetime | None = None) -> DataFrame:
        """Append the next version for each row of ``entries`` (``name``, ``run_id``, ``source``).

        Returns the new version rows. Several entries for one name get increasing versions, consecutive unless others
        register the name meanwhile. A writer that dies in between leaves its numbers unused.
        """
        at = at or dt.datetime.now(dt.timezone.utc)
        needed = next_version_numbers(self.versions(), entries).join(entries.groupBy("name").count(), "name").collect()
        claimed = [(r["name"], place, version) for r in needed
                   for place, version in enumerate(self._claim_versions(r["name"], r["next_version"], r["count"]), 1)]
        order = Window.partitionBy("name").orderBy("run_id", "source")
        rows = (entries.withColumn("_place", F.row_number().over(order))
                .join(self.spark.createDataFrame(claimed, "name string, _place int, version int"), ["name", "_place"])
                .select("name", F.col("version").cast("string").alias("version"), "run_id", "source",
                        F.lit(status).alias("status"), F.lit(at).cast("timestamp").alias("creation_time")))
        return self._append(rows, self.versions_path, MODEL_VERSIONS_SCHEMA)

    def set_aliases(self, targets: DataFrame, at: dt.datetime | None = None) -> DataFrame:
        """Append SET events for rows of ``targets`` (``name``, ``alias``, ``version``).

        Event ids are unique and larger than all before, with gaps.
        """
        at = at or dt.datetime.now(dt.timezone.utc)
        top = self.aliases().agg(F.coalesce(F.max("event_id"), F.lit(0))).collect()[0][0]
        events = (targets
                  .withColumn("event_id", F.lit(int(top) + 1) + F.monotonically_increasing_id())
                  .select("event_id", "name", "alias", F.col("version").cast("string").alias("version"),
                          F.lit(at).cast("timestamp").alias("set_at"), F.lit("SET").alias("action")))
        return self._append(events, self.aliases_path, MODEL_ALIASES_SCHEMA)

    def resolve(self, name: str, alias: str) -> int | None:
        """The version an alias points to now (one small lookup on the driver)."""
        rows = alias_targets(self.aliases()).where((F.col("name") == name) & (F.col("alias") == alias)).collect()
        return rows[0]["version"] if rows else None

    def source_of(self, name: str, version: int) -> str | None:
        rows = (self.versions().where((F.col("name") == name) & (version_number("version") == version))
                .select("source").limit(1).collect())
        return rows[0]["source"] if rows else None
