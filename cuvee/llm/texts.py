"""Running a per-text function over a whole table in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from cuvee.session import ship_package

#: Rows handed to Python at once; keeps a batch of long texts within a worker's memory.
BATCH_ROWS = 1000


def small_batches(docs: DataFrame) -> None:
    """Bound the rows of an Arrow batch for this session's Python stages."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def measure_texts(docs: DataFrame, measure: Callable[[bytes], Sequence], fields: StructType,
                  text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``measure(text)`` for every row, without a shuffle.

    ``measure`` gets the whole text as UTF-8 bytes (empty for null) and returns one value per field.
    Rows are independent: repeated rows give repeated results and an empty table gives none. Columns
    not named in ``keep`` are neither read nor returned.
    """
    ship_package(docs.sparkSession)
    small_batches(docs)
    kept = [F.col(f"`{c}`") for c in keep]
    schema = StructType([*(StructField(c, docs.schema[c].dataType) for c in keep), *fields])
    kinds = [to_arrow_type(f.dataType) for f in fields]
    names = [f.name for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(value.as_py() or b"") for value in batch.column(len(keep))]
            columns = zip(*rows) if rows else [[] for _ in kinds]
            arrays = [pa.array(list(c), kind) for c, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *arrays], names=names)

    return docs.select(*kept, F.col(f"`{text}`").cast("binary")).mapInArrow(run, schema)


def keep_texts(docs: DataFrame, accept: Callable[[bytes], bool], text: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text (empty for null) is accepted."""
    ship_package(docs.sparkSession)
    small_batches(docs)
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).cast(pa.binary())
            yield batch.filter(pa.array([accept(value.as_py() or b"") for value in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def broadcast_if_small(found: DataFrame, row_bytes: Column | None = None, most_mb: int = 8) -> DataFrame:
    """Marks a table for broadcasting if its measured size allows it; else Spark shuffles it as usual.

    ``row_bytes`` is the size of a row, by default that of a few numbers. Pass a table that is saved or
    checkpointed: it is read once to be measured.
    """
    size = found.agg(F.sum(F.lit(64) if row_bytes is None else row_bytes)).first()[0] or 0
    return F.broadcast(found) if size <= most_mb << 20 else found


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
