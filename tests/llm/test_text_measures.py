"""Repetition rules, similarity digests, quality scores and packing against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from cuvee.llm import packing, quality, repetition, similarity_digest

#: Made-up texts: null, empty, blank, short, repeated, non-ASCII and long ones.
TEXTS = [None, "", " \n\t", "one", "a b a b a b a b", "Ünï çödé 😀 wörds\u00a0stay\njoined", "same line\nsame line\nother",
         " ".join(f"w{i % 37}" for i in range(4000)), "same line\nsame line\nother"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(None, "no id at all", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def test_repeated_words_are_counted_exactly():
    rng = random.Random(1)
    for _ in range(50):
        words = [rng.choice("abcdef") for _ in range(rng.randrange(60))]
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        got = repetition.measure_repetition(" ".join(words).encode())
        assert got[0] == len(words) and got[4] == len(inside)


def test_repetition_rules_on_odd_rows(docs):
    rows = repetition.repetition_rules(docs).collect()
    assert len(rows) == docs.count()
    found = {r.doc_id: r for r in rows}
    assert found[0].n_words == 0 and found[0].base_failed and not found[0].kept
    assert found[6].n_dup_lines == 1 and found[5].n_words == 5 and found[5].word_chars == 24
    assert repetition.repetition_rules(docs.limit(0)).count() == 0


def test_digests_of_edited_texts_equal_those_made_from_scratch(docs):
    numbered = docs.where("doc_id is not null")
    rows = {r.doc_id: r for r in similarity_digest.digests_with_neighbour(numbered).collect()}
    texts = {i: text or "" for i, text in enumerate(TEXTS)}
    order = sorted(texts, reverse=True)
    assert sorted(rows) == sorted(texts)
    for doc_id, following in zip(order, order[1:] + order[:1]):
        text, half = texts[doc_id], len(texts[doc_id]) // 2
        edited = (text[:len(text) - half] + texts[following][:half]).encode()
        row = rows[doc_id]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited).hexdigest()
        assert row.edited_fingerprint == similarity_digest.digest(similarity_digest.features([edited])[0][1]).hex()
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    assert rows[6].fingerprint == rows[8].fingerprint
    assert similarity_digest.digests_with_neighbour(docs).count() == docs.count()
    assert similarity_digest.digests_with_neighbour(docs.limit(0)).count() == 0


def test_window_collisions_count_equal_pairs():
    data = np.frombuffer(os.urandom(50) + b"the the the the the the the the the", np.uint8) % 16
    w = similarity_digest.WINDOW
    expected = [(np.bincount(data[i:i + w]) ** 2).sum() for i in range(len(data) - w + 1)]
    assert (similarity_digest.window_collisions(data) * 2 + w).tolist() == expected


def test_quality_is_right_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = quality.document_quality(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.93


def test_quality_without_labels_rejects_nothing(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.train_quality_model(docs, labels) is None
    assert {r.score for r in quality.score_quality(docs, None).collect()} == {1.0}


def test_packing_gives_every_token_back(docs):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, capacity=64).collect()
    by_doc, by_sequence = {}, {}
    for r in sorted(rows, key=lambda r: r.start):
        assert len(r.tokens) == 4 * r.length and len(by_doc.get(r.doc_id, b"")) == 4 * r.start
        by_doc[r.doc_id] = by_doc.get(r.doc_id, b"") + r.tokens
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text in [*enumerate(TEXTS), (None, "no id at all")]:
        ids = reference.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(by_doc[doc_id], "<u4").tolist() == ids
    for places in by_sequence.values():
        ends = [0, *np.cumsum([length for _, length in sorted(places)])]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64


def test_the_fullest_sequence_closes_first():
    kept = packing.OpenSequences(10, most=2)
    assert [kept.place(n) for n in (4, 7, 8)] == [(0, 0), (1, 0), (2, 0)]  # the third opening closes sequence 1
    assert kept.place(3) == (0, 4) and kept.place(2) == (2, 8)
