"""SimHash links and connected components against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from cuvee.llm import simhash
from cuvee.llm.components import connected_components


def _components(nodes, edges):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def test_links_connect_all_pairs_within_the_radius(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(30)]
    prints = sorted({simhash._signed(c ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(6))}))
                     for c in centres for _ in range(20)})
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = [(r.a, r.b) for r in simhash.fingerprint_links(frame).collect()]
    pairs = [(a, b) for i, a in enumerate(prints) for b in prints[:i] if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3]
    assert _components(prints, links) == _components(prints, pairs)
    assert len(links) < len(pairs)


def test_bit_sliced_distances_in_one_large_group():
    rng = np.random.default_rng(2)
    prints = np.unique(np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64) | np.uint64(1) << rng.integers(
        0, 64, 300).astype(np.uint64))
    a, b = simhash.links_within(prints, np.array([len(prints)]), 3)
    assert (np.bitwise_count(a ^ b) <= 3).all()
    pairs = [(int(x), int(y)) for i, x in enumerate(prints) for y in prints[:i] if int(x ^ y).bit_count() <= 3]
    nodes = prints.tolist()
    assert _components(nodes, zip(a.tolist(), b.tolist())) == _components(nodes, pairs)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 200), (300, 301), (301, 300)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = _components({n for e in edges for n in e}, edges)
    assert {r.node: r.root for r in found.collect()} == {n: r for n, r in expected.items() if n != r}


def test_documents_without_words_or_ids(spark):
    rows = [(5, None), (3, ""), (4, " \n"), (9, "two words"), (8, "Two  Words"), (None, "two words"), (1, "a b c d e f g")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, component_id int")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert [found[i].component_id for i in (5, 3, 4, 9, 8, None, 1)] == [3, 3, 3, 8, 8, 8, 1]
    assert found[3].fingerprint == 0
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_fingerprints_match_bits_counted_one_by_one(spark):
    def plain(text: str | None) -> int:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    draw = random.Random(3)
    texts = [None, "", " \n", "one", "One  TWO", "É é É é x", "a b c a b c a b c"]
    texts += [" ".join(draw.choices(["Ab", "c", "dé", "　", "x\x0by", "1,"], k=draw.randrange(1, 400))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}
