"""Scoring with the model version that a registry alias points to."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.models import training as tr
from cuvee.models.frozen import TreeEnsemble
from cuvee.models.registry import ModelRegistry
from cuvee.models.signature import signature_columns
from cuvee.schema import SIGNATURE


def saved_inputs(spark: SparkSession, source: str | None) -> T.StructType | None:
    """The input signature saved beside the model at ``source``; None where no model is saved."""
    if not source:
        return None
    try:
        return tr.load_signature(spark, source)[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    except Py4JJavaError as error:  # a store that this cluster has no file system for
        if "UnsupportedFileSystemException" not in str(error):
            raise
    return None


@dataclass(frozen=True)
class ServedModel:
    """A registered version, loaded for scoring."""

    name: str
    version: int
    model: PipelineModel | TreeEnsemble
    inputs: T.StructType

    def score(self, rows: DataFrame) -> DataFrame:
        """All rows and columns with ``probability`` and ``prediction``, both null where an input has no number.

        Rows are fitted to the inputs saved with the model, so text measurements are read as numbers, extra columns
        don't matter and a missing one raises an error.
        """
        fitted = rows.select(F.struct("*").alias("_row"), *signature_columns(rows, self.inputs))
        if isinstance(self.model, TreeEnsemble):
            scored = self.model.transform(fitted)
        else:
            complete = F.lit(True)
            for name in self.inputs.names:
                complete = complete & F.col(name).isNotNull()
            filled = fitted.select("_row", complete.alias("_complete"), *(
                F.coalesce(name, F.lit(0.0)).alias(name) for name in self.inputs.names))
            scored = tr.predict(self.model, filled, keep=["_row", "_complete"])
            scored = scored.withColumns({c: F.when(F.col("_complete"), F.col(c)) for c in ("probability", "prediction")})
        return scored.select(*(F.col(f"_row.`{c}`").alias(c) for c in rows.columns), "probability", "prediction")


@dataclass(frozen=True)
class ServingAlias:
    """The alias of a model name: what it points to may change at any time."""

    registry: ModelRegistry
    name: str
    alias: str = "prod"

    def version(self) -> int:
        """The version the alias points to now."""
        version = self.registry.resolve(self.name, self.alias)
        if version is None:
            raise LookupError(f"alias {self.alias!r} of {self.name!r} points to no version")
        return version

    def load(self, version: int, stand_in: TreeEnsemble | None = None) -> ServedModel:
        """That version, or ``stand_in`` where its model files are gone."""
        source = self.registry.source_of(self.name, version)
        inputs = saved_inputs(self.registry.spark, source)
        if inputs is not None:
            return ServedModel(self.name, version, tr.load(source), inputs)
        if stand_in is None:
            raise LookupError(f"version {version} of {self.name!r} has no saved model at {source!r}")
        return ServedModel(self.name, version, stand_in, SIGNATURE)


def score_by_alias(registry: ModelRegistry, rows: DataFrame, name: str, alias: str,
                   keep: Sequence[str] = ("sample_id", "is_red"), stand_in: TreeEnsemble | None = None) -> DataFrame:
    """``name``, ``version``, the ``keep`` columns, ``probability`` and ``prediction`` for every row.

    The version is resolved once, when the job starts, as a serving job pins its model. Rows that lack an input's
    number are answered with nulls.
    """
    served = ServingAlias(registry, name, alias)
    model = served.load(served.version(), stand_in)
    return model.score(rows).select(F.lit(name).alias("name"), F.lit(model.version).cast("int").alias("version"), *keep,
                                    "probability", "prediction")
