"""Clusters, nearest neighbours and word search against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cuvee.llm import clustering, lexical, neighbours

VECTORS = "vec_id long, embedding array<float>, cluster string, score int"


def _with_odd_rows(vectors: np.ndarray) -> list[tuple]:
    """Made-up rows: numbered vectors, a repeated row, and vectors that cannot be used."""
    rows = [(i, v.tolist(), "x", 0) for i, v in enumerate(vectors)]
    width = vectors.shape[1]
    return [*rows, rows[3], (901, None, "x", 0), (902, [], "x", 0), (903, [None] * width, "x", 0),
            (904, [float("nan")] * width, None, 0), (905, [float("inf")] * width, "x", None), (906, [1.0], "x", 0)]


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((9, 40))
    found = (centres[rng.integers(0, 9, 700)] + rng.standard_normal((700, 40)) / 2).astype(np.float32)
    found[100:180] = found[100]
    return found


def test_clusters_equal_those_of_a_plain_version(spark, vectors):
    table = spark.createDataFrame(_with_odd_rows(vectors), VECTORS).repartition(5)
    placed, centroids = clustering.cluster_vectors(table, n_clusters=7, rounds=4, dimension=40)
    ids = [*range(len(vectors)), 3]
    steps = np.floor(64 * vectors[ids].astype(float)).astype(int)
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())[:7]
    plain = steps[first]
    for _ in range(4):
        nearest = ((steps[:, None] - plain) ** 2).sum(axis=2).argmin(axis=1)
        plain = np.array([steps[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any() else plain[k]
                          for k in range(7)])
    distance = ((steps[:, None] - plain) ** 2).sum(axis=2)
    expected = sorted(zip(ids, distance.argmin(axis=1).tolist(), distance.min(axis=1).tolist()))
    assert sorted(map(tuple, placed.collect())) == expected
    assert {(r.cluster, r.place): r.value for r in centroids.collect()} == {
        (k, j): plain[k, j] for k in range(7) for j in range(40)}


def test_clusters_of_few_far_and_no_vectors(spark):
    rows = [(None, [1.0, -2.0], "x", 0), (3, [1e30, 0.0], "x", 0), (3, [1e30, 0.0], "x", 0)]
    table = spark.createDataFrame(rows, VECTORS)
    placed, _ = clustering.cluster_vectors(table, dimension=2)
    assert sorted((r.vec_id or 0, r.distance) for r in placed.collect()) == [(0, 0), (3, 0), (3, 0)]
    assert clustering.cluster_vectors(table.limit(0), dimension=2)[0].count() == 0
    big = np.array([[1 << 27, -(1 << 27)]])
    assert clustering.partial_distances(big, -big).tolist() == [[2 * (1 << 28) ** 2]]


def test_neighbours_are_found_with_their_exact_products(spark, vectors):
    table = spark.createDataFrame(_with_odd_rows(vectors * np.float32(3)), VECTORS).repartition(5)
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 10 == 0, wanted=12).collect()
    ids, wide = np.array([*range(len(vectors)), 3]), 3.0 * vectors.astype(float)
    hits = 0
    for query in range(0, len(vectors), 10):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 13))
        products = (wide.astype(np.float32).astype(float) @ wide[query].astype(np.float32).astype(float))[ids]
        others = np.flatnonzero(ids != query)
        best = others[np.lexsort((ids[others], -np.round(products[others], 6)))][:12]
        hits += len({r.vec_id for r in own} & set(ids[best].tolist()))
        np.testing.assert_allclose([r.score for r in own], [products[r.vec_id] for r in own], rtol=1e-9)
        assert query not in {r.vec_id for r in own}
    assert hits >= 0.98 * 12 * len(vectors) / 10


def test_ties_few_rows_and_other_lengths(spark):
    same = [(i, [1.0, 1.0], "x", 0) for i in (10, 7, 5, 6)]
    table = spark.createDataFrame([*same, (20, [1.0, 2.0, 3.0], "x", 0), (None, [9.0, 9.0], "x", 0), (8, [0.0, 0.0], "x", 0)], VECTORS)
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 10 == 0)
    assert [tuple(r) for r in found.orderBy("query_id", "rank").collect()] == [
        (10, 1, 5, 2.0), (10, 2, 6, 2.0), (10, 3, 7, 2.0)]
    assert neighbours.nearest_neighbours(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_packed_numbers_come_back():
    numbers = np.array([0, 1, 127, 128, 16383, 16384, 1 << 40, (1 << 62) - 1, 0])
    packed, size = lexical.pack_numbers(numbers)
    assert lexical.unpack_numbers(packed).tolist() == numbers.tolist() and size.sum() == len(packed)


def _plain_ranking(docs: list[tuple], items: list[tuple], wanted: int) -> set[tuple]:
    def terms(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text))

    counted = [(doc_id, terms(text)) for doc_id, text in docs]
    n_docs, n_words = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = set()
    for item in {i for i, _ in items if i is not None}:
        asked = set().union(*(terms(text) for i, text in items if i == item))
        scores = []
        for doc_id, c in counted:
            m = 10 + 90 * c.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in asked if c[t])
            if score:
                scores.append((-score, doc_id is None, doc_id))
        out |= {(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:wanted], 1)}
    return out


def test_word_search_equals_a_plain_ranking(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lexical, "PART_ITEMS", 4)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["Größe", "ÉTÉ", "x y", "naïve", "A1"]
    common = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, common, k=rng.choice([3, 10, 60])))) for i in range(5000)]
    docs += [(9000, None), (9001, "--- \n"), (None, "w3 w9 W50"), (17, docs[17][1]), (9002, "w59, " * 30000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 25)))) for i in range(12)]
    items += [(3, "w59 w58"), (None, "w1"), (50, None), (51, "?!"), (52, "unheard")]
    table = spark.createDataFrame([(*d, "x", 1.0) for d in docs], "doc_id long, text string, term string, score double")
    asked = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, rank int")
    index = lexical.build_index(table.repartition(2), str(tmp_path / "index"))
    found = lexical.search_index(index, asked, wanted=10)
    assert {tuple(r) for r in found.collect()} == _plain_ranking(docs, items, 10)
    empty = lexical.build_index(table.limit(0), str(tmp_path / "empty"))
    assert lexical.search_index(empty, asked).count() == 0
    assert lexical.search_index(index, asked.limit(0)).count() == 0
