"""A text quality classifier learned from trusted positives and unlabelled text.

The model minimises the non-negative unbiased risk of positive-unlabelled learning (Kiryo et al., 2017):
the risk on negatives is the risk on unlabelled text less the positives' share of it, and is kept from
falling below zero. Inputs are taken from the characters of a text alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField, StructType

from cuvee.llm.texts import measure_texts
from cuvee.sources.tables import read_table

#: A score from here on counts as good.
THRESHOLD = 0.3
#: At most about so many positives, and so many unlabelled texts, are gathered to fit the model.
FIT_ROWS = 20_000
FOLDS, HELD_OUT_FOLD = 5, 0

#: Kinds of bytes, told apart by the inputs: letters, capitals, digits, blanks, line ends, marks of
#: sentences, other symbols, and bytes of characters beyond ASCII.
_KINDS = np.full(256, 6, np.int64)
_KINDS[128:] = 7
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t\r\x0b\x0c", b"\n", b".,;:'\"()-")):
    _KINDS[list(_bytes)] = _kind


def text_features(raw: bytes) -> list[float]:
    """Shares of neighbouring byte kinds, and length, variety and repetition of a text's words and lines."""
    words = raw.split()
    pairs = np.zeros(64)
    if len(raw) > 1:
        kinds = _KINDS[np.frombuffer(raw, np.uint8)]
        pairs = np.bincount(kinds[:-1] * 8 + kinds[1:], minlength=64) / (len(raw) - 1)
    n = len(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return [*np.sqrt(pairs), np.log1p(n), len(set(words)) / max(n, 1), sum(map(len, words)) / max(n, 1) / 10,
            1 - len(set(lines)) / max(len(lines), 1), sum(map(eq, words, words[1:])) / max(n, 1)]


@dataclass(frozen=True)
class QualityModel:
    """A linear model of scaled inputs; ``score`` is the estimated chance of good quality."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features) -> np.ndarray:
        margin = (np.asarray(features, float) - self.mean) / self.scale @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_positive_unlabelled(positives: np.ndarray, unlabelled: np.ndarray, prior: float | None,
                            steps: int = 600, rate: float = 0.05, decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative risk with logistic loss by full-batch Adam; the result is repeatable.

    Without a ``prior`` the model only tells the positives from the unlabelled texts, as if these were all negative.
    """
    weight, prior = (1.0, 0.0) if prior is None else (prior, prior)
    both = np.concatenate([positives, unlabelled])
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-3
    p, u = ((np.c_[(x - mean) / scale, np.ones(len(x))]) for x in (positives, unlabelled))
    w, m, v = np.zeros(p.shape[1]), 0.0, 0.0
    for step in range(1, steps + 1):
        good_p, good_u = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in (p, u))
        as_positive = -p.T @ (1 - good_p) / len(p)
        as_negative = u.T @ good_u / len(u) - prior * p.T @ good_p / len(p)
        risk = np.mean(np.logaddexp(0, u @ w)) - prior * np.mean(np.logaddexp(0, p @ w))
        gradient = weight * as_positive + as_negative if risk >= 0 else -as_negative
        gradient = gradient + decay * w
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient ** 2
        w = w - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, scale, w[:-1], float(w[-1]))


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among the unlabelled texts.

    Half of the texts fit a model that tells the two sets apart; the others are scored by it. Above any score there are at
    least as many unlabelled texts as the positives among them, so the least ratio of the two sets' shares bounds the prior
    (Garg et al., 2021). Each share's random error is added, so that a few texts at the very top do not decide.
    """
    model = fit_positive_unlabelled(positives[::2], unlabelled[::2], None)
    known, others = (np.sort(model.score(x[1::2] if len(x) > 1 else x)) for x in (positives, unlabelled))
    above = known[np.unique(np.linspace(0, len(known) - 1, 200).astype(int))]
    of_known, of_others = (1 - np.searchsorted(x, above) / len(x) for x in (known, others))
    error = np.sqrt(1 / len(known)) + np.sqrt(1 / len(others))
    best = np.argmin((of_others + error) / of_known)
    return float(np.clip(of_others[best] / of_known[best], 0.01, 0.99))


def fold(doc_id: Column) -> Column:
    """One of five parts by id; null ids are in the held-out part."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS, F.lit(HELD_OUT_FOLD))


def train_quality_model(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel | None:
    """Fit on the training parts: texts labelled good are trusted, all texts stand for unlabelled ones.

    No other labels are used; the class prior is estimated. Both sets are hash samples of about ``fit_rows``
    texts at most; the model is the only thing learned from a sample. Without documents or good labels there is none.
    """
    training = fold(F.col("doc_id")) != HELD_OUT_FOLD
    known = labels.where(training).groupBy("doc_id").agg(F.max("quality").alias("good"))
    n_good, n_docs = known.where("good = 1").count(), docs.count()
    if not n_good or not n_docs:
        return None
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    trusted = known.where((F.col("good") == 1) & (draw < fit_rows / n_good)).select("doc_id")
    others = training & (draw >= 1 - fit_rows / n_docs)
    texts = docs.select("doc_id", "text")
    chosen = (texts.join(trusted, "doc_id", "left_semi").withColumn("trusted", F.lit(True))
              .unionByName(texts.where(others).withColumn("trusted", F.lit(False))))
    fields = StructType([StructField("features", ArrayType(FloatType()))])
    rows = measure_texts(chosen, lambda raw: (text_features(raw),), fields, keep=("trusted",)).collect()
    inputs = {kind: np.array([r["features"] for r in rows if r["trusted"] is kind], float) for kind in (True, False)}
    if not all(map(len, inputs.values())):
        return None
    return fit_positive_unlabelled(inputs[True], inputs[False], estimate_prior(inputs[True], inputs[False]))


def score_quality(docs: DataFrame, model: QualityModel | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns and ``score``, 0 to 1, for every row; null and empty texts are scored like any other.

    Without a model every text scores 1, so nothing is rejected.
    """
    def score(raw: bytes) -> tuple[float]:
        return (float(model.score(text_features(raw))) if model else 1.0,)

    return measure_texts(docs, score, StructType([StructField("score", DoubleType())]), keep=keep)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document; a fifth of the ids is never learned from."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", (fold(F.col("doc_id")) == HELD_OUT_FOLD).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
