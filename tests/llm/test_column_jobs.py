"""Personal data, secrets, URL rules, mixing, quotations and the pipeline."""

from __future__ import annotations

import os
import random
import re
from math import prod

from pyspark.sql import functions as F

from cuvee.llm import mixing, personal_data, quotes, secret_scan, urls
from cuvee.llm.trigrams import trigram_query


def _luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


#: The plain patterns, without the guards that keep them fast, and the tests of their matches.
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(d := re.sub("[ -]", "", m[0])) <= 19 and _luhn(d)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15),
}
SECRETS = {
    "assign": (r"""(?:(?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}
#: Made-up identifiers and credentials, next to things that only look like them.
TEXTS = [None, "", "a@b.c_x@d.org a@b.c%z@y.com", "1.2.3.4.5.6.7.8 1.2.3 300.1.1.1 0255.001.2.3",
         "4111 1111 1111 1111 or 4111-1111-1111-1112", "+1 (499) 555-6503 +1+1 555 555 5555", "😀 x@y.zz 😀 10.0.0.1" * 9,
         "PassWord = 'abcdefgh' tokens: x api_key:\"12345678", "AKIA" + "A" * 12 + " AKIAX " + "f" * 40 + "g" + "0" * 32]


def _check_spans(spark, find, patterns):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, TEXTS[2], 1)] * 2, "doc_id long, text string, hex int")
    rows = find(docs).collect()
    assert len(rows) == len(TEXTS) + 2 and find(docs.limit(0)).count() == 0
    for row in rows:
        text = TEXTS[2 if row.doc_id is None else row.doc_id] or ""
        for kind, (pattern, valid) in patterns.items():
            expected = [(m.start(), m.end()) for m in re.finditer(pattern, text) if valid(m)]
            assert [(s.start, s.end) for s in row[kind]] == expected, (kind, text)


def test_personal_data_as_by_the_plain_patterns(spark):
    _check_spans(spark, personal_data.find_personal_data, PERSONAL)


def test_secrets_as_by_the_plain_patterns(spark):
    _check_spans(spark, secret_scan.find_secrets, SECRETS)


def test_contexts_of_known_numbers_reveal_unseen_ones(spark):
    rows = [(i, f"note {i}: please call me at +1 (499) 555-{6500 + i} today") for i in range(40)]
    rows += [(100, "please call me at 555-010-9999 today"), (101, "we made 555-010-8888 of them")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.context_spans] for r in personal_data.find_personal_data(docs).collect()}
    assert found[100] == ["phone_context"] and found[101] == [] and found[1] == []
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[100] == "please call me at <ID> today" and masked[1] == "note 1: please call me at <PHONE> today"


def test_one_word_labels_reveal_unseen_numbers(spark):
    # made-up names and numbers
    rows = [(i, f"Person{i} Miller{i}, phone: +1 (499) 555-{6500 + i}") for i in range(40)]
    rows += [(100, "Phone: +1 (499) 555-6400\nPhone: 5550109999"), (101, "Jane Doe, phone: 5550108888")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.context_spans] for r in personal_data.find_personal_data(docs).collect()}
    assert found[100] == found[101] == ["phone_context"] and found[1] == []


def test_discovered_numbers_support_new_contexts(spark):
    # made-up numbers: "ring" precedes none that is well-formed, only some that "phone:" reveals
    rows = [(i, f"phone: +1 (499) 555-{6500 + i}") for i in range(40)]
    rows += [(100 + i, f"phone: 55501099{10 + i}") for i in range(12)] + [(200 + i, f"ring 55501099{10 + i}") for i in range(12)]
    rows += [(300, "ring 5550107777"), (301, "made 5550106666")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.context_spans] for r in personal_data.find_personal_data(docs).collect()}
    assert found[100] == found[200] == found[300] == ["phone_context"] and found[301] == []


def test_trigram_queries():
    assert trigram_query("AKIA[A-Z0-9]+") == [["aki", "kia"]]
    assert trigram_query("(abcd|xyz)?[0-9]+") == [] and trigram_query("(abc|xyz)1") == [["abc", "bc1"], ["xyz", "yz1"]]


def test_listed_urls_are_found_exactly(spark):
    pages = spark.createDataFrame([(1, None), (2, "x"), (3, "http://a.net"), (4, "http://ex.ORG/a?b"), (5, "a://b://c/\nd#e"),
                                   (6, "http://Example.org/es/1"), (7, "https://www.bad.net/p.html?x=1"), (8, "http://good.net/p")],
                                  "page_id int, url string")
    listed = spark.createDataFrame([("http://bad.net/p#top",), (None,), ("http://ex.org/a",)], "url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, listed).collect()}
    assert got == {1: ("", "", None, "allow"), 2: ("", "", None, "allow"), 3: ("a.net", "", None, "allow"),
                   4: ("ex.org", "/a", "org/", "allow"), 5: ("b:", "//c/\nd", None, "allow"),
                   6: ("example.org", "/es/1", "example.org/es/", "block"), 7: ("www.bad.net", "/p.html", None, "block"),
                   8: ("good.net", "/p", None, "allow")}


def test_url_verdicts_match_a_plain_reading_of_rules_and_list(spark):
    draw = random.Random(5)
    hosts = ["a.net", "www.a.net", "Example.org", "x.example.org", "notexample.org", "b.com", "com", "sub.b.COM", "org", "forg"]
    paths = ["", "/", "/es/", "/es/1.html", "/en/12", "/en/2", "/fr/x", "/de/x", "/de", "/p.htm", "/p/"]

    def made_up_url() -> str:
        return f"{draw.choice(['http', 'https'])}://{draw.choice(hosts)}{draw.choice(paths)}{draw.choice(['', '?q=/es/', '#/de/'])}"

    def parts(url: str | None) -> tuple[str, str]:
        if url is None or "://" not in url:
            return "", ""
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        return host.lower(), path

    def canonical(url: str | None) -> str:
        host, path = parts(url)
        return host.removeprefix("www.") + re.sub(r"(\.html?|/+)$", "", path)

    def judge(url: str | None, listed: set[str]) -> tuple:
        host, path = parts(url)
        fitting = [(len(h + p), h + p, verdict) for verdict, h, p in urls.RULES
                   if (host == h or host.endswith("." + h)) and path.startswith(p)]
        if fitting:
            return host, path, *max(fitting)[1:]
        return host, path, None, "block" if canonical(url) and canonical(url) in listed else "allow"

    rows = [(i % 900, made_up_url(), "x", 1) for i in range(1000)] + [(900, None, None, None), (901, "", "", 0)]
    pages = spark.createDataFrame(rows, "page_id int, url string, verdict string, word int")  # names that the filter uses too
    for n in (0, 60):
        addresses = [made_up_url() for _ in range(n)]
        found = urls.judge_urls(pages, spark.createDataFrame([(a, 0) for a in addresses * 2], "url string, block int"))
        want = [(i, *judge(url, {canonical(a) for a in addresses})) for i, url, *_ in rows]
        assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert urls.judge_urls(pages.limit(0), pages.select("url")).count() == 0


def test_the_url_filter_grows_with_its_list_up_to_a_bound():
    assert urls.filter_blocks(0) == 1 and urls.filter_blocks(4_000_000) == 1_000_001
    assert urls.filter_blocks(10 ** 12) == urls.MOST_BLOCKS


def test_mixing_keeps_every_source_within_a_block(spark):
    weights = spark.createDataFrame([("a", 5.0), ("b", 3.0), ("c", 1.5), (None, 0.5)], "source string, weight double")
    rows = [(i, "t", None if i % 4 == 3 else "abc"[i % 4], i) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_position int")
    mixed = mixing.mix_sources(docs, weights, block_docs=1, period=100).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(4000))
    assert [r.mix_position for r in mixed] == sorted({r.mix_position for r in mixed})
    shares = {r.source: r.levels[0].share / 100 for r in mixing.source_schedule(weights.na.fill(""), 100).collect()}
    taken = dict.fromkeys(shares, 0)
    for n, r in enumerate(mixed[:1500], 1):  # all sources last that long
        taken[r.source or ""] += 1
        assert all(abs(taken[s] - shares[s] * n) < 1 + 1e-9 for s in shares)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_many_sources_are_scheduled_in_groups(spark):
    # 300 sources of 3 documents and 20 of 60, of which at most 20 are scheduled together
    rows = [(s * 100 + i, "t", f"s{s}") for s in range(320) for i in range(3 if s < 300 else 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = docs.groupBy("source").agg(F.count("*").cast("double").alias("weight"))
    levels = {r.source: r.levels for r in mixing.source_schedule(weights, 40).collect()}
    assert len(levels) == 320 and max(map(len, levels.values())) >= 2
    for path in levels.values():
        assert all(len(set(level.slots)) == level.share and level.slots[-1] < level.period for level in path)
    mixed = mixing.mix_sources(docs, weights, block_docs=1, period=40).collect()
    assert sorted(r.doc_id for r in mixed) == sorted(r[0] for r in rows)
    assert len({r.mix_position for r in mixed}) == len(rows)

    # by the shares that were rounded to whole parts of the period, each source is within a block per level
    share = {s: prod(level.share / level.period for level in path) for s, path in levels.items()}
    assert abs(sum(share.values()) - 1) < 1e-9
    first_end = min(max(r.mix_position for r in mixed if r.source == s) for s in levels)
    taken = dict.fromkeys(levels, 0)
    for n, r in enumerate((r for r in mixed if r.mix_position <= first_end), 1):
        taken[r.source] += 1
        assert r.mix_position == n - 1
        assert all(abs(taken[s] - share[s] * n) < len(path) for s, path in levels.items())


def test_replies_lose_their_quotes_and_find_what_they_answer(spark):
    # made-up mail thread
    messages = spark.createDataFrame([
        (1, 0, "user", "Hello there\nHow are you?"), (1, 1, "assistant", "> Hello there\n> How are you?\nFine, thanks"),
        (1, 2, "user", ">> how are  you?\n> Fine, thanks\nGood"), (2, 0, None, None), (2, 1, "user", "> unknown\nx")],
        "conv_id int, turn int, role string, text string")
    got = [(r.conv_id, r.turn, r.reply_to, r.depth, r.text) for r in
           quotes.link_quotations(messages).orderBy("conv_id", "turn").collect()]
    assert got == [(1, 0, None, 0, "Hello there\nHow are you?"), (1, 1, 0, 1, "Fine, thanks"), (1, 2, 1, 2, "Good"),
                   (2, 0, None, 0, ""), (2, 1, None, 1, "x")]


def test_quotes_of_all_levels_find_their_latest_speaker(spark):
    # made-up mail thread
    messages = spark.createDataFrame([
        (1, 1, "user", "Thanks"), (1, 2, "user", "Other"), (1, 3, "user", "thanks"), (1, 4, "user", "> Thanks\n>> Other\nYes"),
        (1, 5, "user", "> lost\n>> Other\nNo"), (1, 5000, "user", "> Thanks\nLate")],
        "conv_id int, turn int, role string, text string")
    got = {r.turn: (r.reply_to, [tuple(x) for x in r.links or []]) for r in quotes.link_quotations(messages).collect()}
    assert got == {1: (None, []), 2: (None, []), 3: (None, []), 4: (3, [(1, 3), (2, 2)]), 5: (2, [(2, 2)]),
                   5000: (3, [(1, 3)])}


def test_pipeline_keeps_good_documents_once(spark):
    import corpus_pipeline
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.keep_good_quality(spark, docs, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    lost = docs.join(good, "doc_id", "left_anti").join(labels, "doc_id").where(F.col("quality") == 1).count()
    assert good.columns == docs.columns and lost <= 0.02 * docs.count() and good.count() < docs.count()
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() <= good.count()


def test_pipeline_keeps_one_row_of_each_group_of_copies(spark):
    import corpus_pipeline
    copied, other = "the quick brown fox jumps over the lazy dog again", "a wholly different text about wine and its makers"
    docs = spark.createDataFrame([
        (1, copied, "a"), (1, copied, "a"), (2, copied, "b"), (3, other, None), (2, "this text shares only its id", "b"),
        (None, copied, "c"), (4, None, "d"), (5, "", "d")], "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect() if r.text) == [
        (0, copied), (1, copied), (2, "this text shares only its id"), (3, other)]
    assert [r.doc_id for r in kept.collect() if not r.text] == [4]


def test_packed_sequences_follow_the_saved_order(spark, tmp_path):
    import corpus_pipeline
    # made-up texts; later files are larger, and Spark reads large files first
    rows = [(i, " ".join(f"{i * k % 9973}" for k in range(1, 40 * (i // 50 + 1)))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(8, "doc_id").sortWithinPartitions("doc_id")
    docs.write.parquet(f"{tmp_path}/docs")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for split in (size, "20000"):  # whole files, and files read in several pieces
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            packed = corpus_pipeline.pack_sequences(spark, spark.read.parquet(f"{tmp_path}/docs"), "").collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        assert {r.doc_id for r in packed} == set(range(400))
        assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed)
        files = [r.doc_id // 50 for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset))]
        assert files == sorted(files)
