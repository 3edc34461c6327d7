"""Session helpers: a sensible local session and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "cuvee", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with AQE on, UTC time, Arrow transfer and the web UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.constraintPropagation.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Days and hours in this library are UTC; pin the session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def prepare_for_decoding(spark: SparkSession) -> None:
    """Session settings for plans that decode JSON readings.

    The decoder's wide projections (one Variant field, type and number per measurement) make
    Catalyst's constraint inference enumerate alias combinations without bound once a filter or join
    sits above them; planning then never ends. Constraint propagation only adds inferred filters, so
    turning it off changes no result.
    """
    use_utc(spark)
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach and is always used as given.
    Where it is unset, a local master gets a fresh local folder; any other raises an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cuvee-"))
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one job's tables, topics and models."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make ``cuvee`` importable by Python workers on every executor (once per application).

    Jobs that run Python on the executors pickle references to this package. The package is zipped
    on the driver and handed to ``addPyFile``, which Spark copies to each executor, so the job works
    however the driver process found the package. Jobs that start side by side wait for the first one's copy.
    """
    sc = spark.sparkContext
    with _SHIPPING:
        if sc.applicationId in _SHIPPED:
            return
        root = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="cuvee-py-"), "cuvee.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(root):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(root)))
        sc.addPyFile(archive)
        _SHIPPED.add(sc.applicationId)
