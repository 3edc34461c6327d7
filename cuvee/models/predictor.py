"""Scoring through an outside predictor, one client per partition and bounded requests.

The predictor takes the split layout (``columns``, ``index``, ``data``) and answers one prediction per
row, in order; answers are attached by position. A reply of the wrong length fails the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cuvee.models.frozen import Leaf, TreeEnsemble
from cuvee.session import ship_package


class Predictor(Protocol):
    def predict(self, request: dict) -> list: ...


def split_request(chunk: pd.DataFrame, columns: list[str]) -> dict:
    return {"columns": list(columns), "index": list(range(len(chunk))), "data": chunk[columns].to_numpy().tolist()}


def score_with_predictor(df: DataFrame, features: list[str], factory: Callable[[], Predictor], output: str,
                         output_type: T.DataType = T.BooleanType(), max_rows: int = 1000,
                         keep: list[str] | None = None) -> DataFrame:
    """Send ``features`` of each row to a predictor and add its answer as ``output``.

    ``factory`` is called once per partition; each request holds at most ``max_rows`` rows. The rows
    travel to Python as Arrow batches, so the work scales with the number of partitions.
    """
    ship_package(df.sparkSession)
    keep = keep if keep is not None else [c for c in df.columns if c not in features]
    cols = list(dict.fromkeys(keep + features))
    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField(output, output_type, True)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = factory()
        for pdf in batches:
            for start in range(0, len(pdf), max_rows):
                chunk = pdf.iloc[start:start + max_rows]
                answers = list(client.predict(split_request(chunk, features)))
                if len(answers) != len(chunk):
                    raise ValueError(f"predictor answered {len(answers)} rows for a request of {len(chunk)}")
                out = chunk[keep].copy()
                out[output] = answers
                yield out

    return df.select(*cols).mapInPandas(run, schema)


class TreeEnsemblePredictor:
    """A local predictor client that evaluates a tree ensemble with NumPy."""

    def __init__(self, model: TreeEnsemble):
        self.model = model

    def _tree(self, node, frame: dict[str, np.ndarray], n: int) -> np.ndarray:
        if isinstance(node, Leaf):
            return np.full(n, float(node.value))
        x = frame[node.feature]
        return np.where(x <= node.threshold, self._tree(node.left, frame, n), self._tree(node.right, frame, n))

    def margins(self, request: dict) -> np.ndarray:
        data = np.asarray(request["data"], dtype=float).reshape(len(request["index"]), len(request["columns"]))
        frame = {c: data[:, i] for i, c in enumerate(request["columns"])}
        total = np.zeros(len(request["index"]))
        for weight, tree in self.model.trees:
            total += weight * self._tree(tree, frame, len(total))
        return total

    def predict(self, request: dict) -> list[bool]:
        return [bool(m > 0) for m in self.margins(request)]
