"""Texts that could stop or stall a job, and reply order; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from cuvee.llm import packing, personal_data, quality, quotes, secret_scan


def test_very_many_matches_in_one_text(spark):
    docs = spark.createDataFrame([(1, "ann@b.co " * 30_000), (2, "x")], "doc_id long, text string")
    found = {r.doc_id: r.email for r in personal_data.find_personal_data(docs).collect()}
    assert [(s.start, s.end) for s in found[1]] == [(9 * i, 9 * i + 8) for i in range(30_000)] and not found[2]


def test_services_keys_are_found_where_a_plain_search_finds_them(spark):
    rng = random.Random(4)
    keys = ["AIza" + "k" * 35, "sk_live_" + "7" * 20, "eyJhbGciOiJI.eyJzdWIiOiIx.c2ln", "-----BEGIN RSA PRIVATE KEY-----", "nothing"]
    rows = [(i, " ".join(rng.choices(keys, k=4))) for i in range(40)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for rule in secret_scan.SERVICE_RULES:
        for r in found:
            assert [(s.start, s.end) for s in r[rule.kind]] == [m.span() for m in re.finditer(rule.pattern, dict(rows)[r.doc_id])]


def test_a_label_counts_however_far_back_it_is(spark):
    gap = " " * 500
    rows = [(i, f"account{gap}55512{i:05d}") for i in range(3)] + [(9, f"one two three{gap}7005551234")]
    slots = (spark.createDataFrame(rows, "doc_id long, text string")
             .select("doc_id", personal_data._slots(quotes.F.col("text")).alias("slots")).collect())
    assert [r.slots[0].context.split() for r in slots] == [["account"]] * 3 + [["one", "two", "three"]]


def test_long_white_space_and_quote_marks(spark):
    texts = [" " * 1_000_000 + "end", "short"]
    rows = packing.pack_documents(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()
    assert sum(r.length for r in rows) > len(texts) and {r.doc_id for r in rows} == {0, 1}
    told = [(1, 0, "user", "hello there"), (1, 1, "user", ">" * 100_000 + " x\n> hello there\nyes")]
    linked = quotes.link_quotations(spark.createDataFrame(told, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.turn, r.reply_to, r.depth) for r in linked] == [(0, None, 0), (1, 0, 100_000)]


def test_file_places_keep_their_order_beyond_many_files():
    import pyarrow as pa
    order = {f"f{i}": i for i in (131_072, 262_144, 300_001, 300_002)}
    batch = pa.record_batch([pa.array([1] * 4), pa.array(["t"] * 4), pa.array(list(order)), pa.array([5, 0, 1, 0])], names=list("abcd"))
    starts = [first for first, _ in packing.consecutive(iter([batch]), order)]
    assert starts == sorted(set(starts)) and len(starts) == 4
    with pytest.raises(ValueError):
        list(packing.consecutive(iter([batch]), {name: 1 << 20 for name in order}))


def test_the_prior_is_estimated_from_positives_alone(spark):
    rng = np.random.default_rng(1)
    for prior in (0.2, 0.5, 0.8):
        good, bad = rng.normal(2, 1, (4000, 3)), rng.normal(-2, 1, (4000, 3))
        mixed = np.concatenate([good[:int(2000 * prior)], bad[:int(2000 * (1 - prior))]])
        assert abs(quality.estimate_prior(good[2000:], rng.permutation(mixed)) - prior) < 0.06
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(9)], "doc_id long, quality int, toxic int")
    assert quality.train_quality_model(docs, labels) is None


def test_positive_labels_are_enough(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score_quality(docs, quality.train_quality_model(docs, labels.where("quality = 1")))
    judged = scored.join(labels, "doc_id").where(quality.fold(quotes.F.col("doc_id")) == quality.HELD_OUT_FOLD)
    right = judged.where((judged.score >= quality.THRESHOLD) == (judged.quality == 1)).count()
    assert right >= 0.95 * judged.count()


def test_replies_follow_what_they_answer(spark):
    rng, rows = random.Random(6), []
    for conv in range(6):
        chance = (0.1, 0.5, 1.0)[conv % 3]  # from long lines of replies to wide threads
        for turn in range(60):
            near = turn - 1 if rng.random() > chance else rng.randrange(turn) if turn else None
            rows.append((conv, turn, near if turn and rng.random() > 0.05 else None))
    answers: dict = {}
    for conv, turn, to in rows:
        answers.setdefault((conv, to), []).append(turn)

    def below(conv, turn):
        return [turn, *(x for reply in answers.get((conv, turn), []) for x in below(conv, reply))]

    expected = [(conv, t, root) for conv in range(6) for root in answers[conv, None] for t in below(conv, root)]
    found = quotes.reply_paths(spark.createDataFrame(rows, "conv_id long, turn long, reply_to long").repartition(3))
    assert [(r.conv_id, r.turn, r.thread) for r in found.orderBy("conv_id", "reply_path").collect()] == expected


def test_side_threads_come_one_after_the_other(spark):
    told = [("c", 0, "a", "first topic"), ("c", 1, "b", "second topic"), ("c", 2, "a", "> first topic\nanswer one"),
            ("c", 3, "b", "> second topic\nanswer two"), ("c", 3, "b", "> second topic\nanswer two"),
            ("c", 4, None, "> answer one\nmore"), (None, 1, "a", "> first topic"), ("c", None, "a", None)]
    messages = spark.createDataFrame([(*t, 1) for t in told], "conv_id string, turn int, role string, text string, thread int")
    rows = quotes.link_quotations(messages).collect()
    assert [r.turn for r in rows if r.reply_path] == [0, 2, 4, 1, 3, 3] and len(rows) == len(told)
    assert quotes.link_quotations(messages.limit(0)).count() == 0
