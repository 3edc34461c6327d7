"""Reading embedding vectors: which ones can be used, and as what numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is there and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.col(vector).isNotNull() & finite)


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, in double precision."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def one_list(values: pa.Array) -> pa.ListArray:
    """All values as the single list of a one-row column."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
