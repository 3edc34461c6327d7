"""Tree ensembles written down as data and compiled to column expressions.

A frozen model scores inside whole-stage codegen with no Python on the executors and no model to
ship: each tree becomes a nested ``CASE WHEN feature <= threshold``. Probabilities follow MLlib's
boosted-tree form ``1 / (1 + exp(-2 * margin))`` and the class is ``margin > 0``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Leaf:
    value: float


@dataclass(frozen=True)
class Split:
    """Go ``left`` when ``feature <= threshold``, else ``right``; a null feature gives null."""
    feature: str
    threshold: float
    left: "Node"
    right: "Node"


Node = Union[Leaf, Split]


def _compile(node: Node) -> Column:
    if isinstance(node, Leaf):
        return F.lit(float(node.value))
    x = F.col(node.feature)
    t = F.lit(float(node.threshold))
    return F.when(x <= t, _compile(node.left)).when(x > t, _compile(node.right))


def _features(node: Node, out: set[str]) -> set[str]:
    if isinstance(node, Split):
        out.add(node.feature)
        _features(node.left, out)
        _features(node.right, out)
    return out


@dataclass(frozen=True)
class TreeEnsemble:
    """Weighted regression trees whose weighted sum is the margin of a binary classifier."""
    trees: tuple[tuple[float, Node], ...]

    @property
    def features(self) -> list[str]:
        out: set[str] = set()
        for _, tree in self.trees:
            _features(tree, out)
        return sorted(out)

    def tree_margins(self) -> list[Column]:
        """What each tree adds to the margin."""
        return [F.lit(float(weight)) * _compile(tree) for weight, tree in self.trees]

    def margin(self) -> Column:
        return reduce(add, self.tree_margins()).cast("double")

    def probability(self, margin: Column | None = None) -> Column:
        m = self.margin() if margin is None else margin
        return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * m))

    def prediction(self, margin: Column | None = None) -> Column:
        m = self.margin() if margin is None else margin
        return m > F.lit(0.0)

    def transform(self, df: DataFrame, margin_col: str = "margin", probability_col: str = "probability",
                  prediction_col: str = "prediction") -> DataFrame:
        """Adds margin, probability and prediction; all three are null when a used feature is null."""
        out = df.withColumn(margin_col, self.margin())
        return out.withColumns({
            probability_col: self.probability(F.col(margin_col)),
            prediction_col: self.prediction(F.col(margin_col)),
        })


# The frozen three-tree wine model, used to check scoring end to end:
# margin = a + b/2 + c/2 with
#   a = -0.75 if alcohol <= 10.25, -0.25 if alcohol <= 11.75, else 0.5
#   b =  0.25 if volatile_acidity <= 0.3125, else -0.5
#   c = -0.25 if sulphates <= 0.5, else 0.25
FROZEN_WINE_MODEL = TreeEnsemble(trees=(
    (1.0, Split("alcohol", 10.25, Leaf(-0.75), Split("alcohol", 11.75, Leaf(-0.25), Leaf(0.5)))),
    (0.5, Split("volatile_acidity", 0.3125, Leaf(0.25), Leaf(-0.5))),
    (0.5, Split("sulphates", 0.5, Leaf(-0.25), Leaf(0.25))),
))
