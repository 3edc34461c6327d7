"""Leaked credentials: regular expressions checked only where a trigram index says they can match.

Every rule's expression gives a Boolean query over trigrams. The index holds, for each trigram in these
queries, the documents that contain it; intersecting its postings leaves candidates, whose texts are then
searched. Rules without mandatory trigrams are searched for in all texts, in the pass that builds the index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.spans import SPANS, SpanRule, all_spans, describe_spans, find_spans
from cuvee.llm.texts import ascii_lower, broadcast_if_small
from cuvee.llm.trigrams import trigram_query
from cuvee.session import checkpoint_root
from cuvee.sources.tables import read_table

_ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

BASE_RULES = (
    SpanRule("assign", _ASSIGN, "", lambda hit: F.length(F.regexp_extract(hit, _ASSIGN, 2)) >= 8),
    SpanRule("access", r"AKIA[A-Z0-9]+", "", lambda hit: F.length(hit) >= 16),
    SpanRule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}"),
)
#: Credentials of well-known services, by their published formats.
SERVICE_RULES = (
    SpanRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SpanRule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SpanRule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    SpanRule("payment", r"sk_live_[A-Za-z0-9]{16,}"),
    SpanRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    SpanRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = BASE_RULES + SERVICE_RULES


def find_secrets(docs: DataFrame, rules: tuple[SpanRule, ...] = RULES) -> DataFrame:
    """``doc_id`` and an array of spans per rule, named by its kind, for every row.

    Needs ``doc_id`` and ``text``; other columns are ignored. Null texts count as empty. Every row gets its own
    result, also repeated ones and those without an id: rows are told apart by id and text.
    """
    checkpoint_root(docs.sparkSession)
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for query in queries.values() for way in query for t in way})
    ranked = list(enumerate(rules))
    none = F.array().cast(SPANS)
    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))

    # the one-element array keeps the lower-casing outside the function that runs once per trigram
    held = F.transform(F.array(ascii_lower(F.col("text"))), lambda lowered: F.filter(
        F.array(*map(F.lit, trigrams)).cast("array<string>"), lambda t: F.contains(lowered, t)))[0]
    index = rows.select(
        "doc_id", "text_hash", held.alias("trigrams"),
        *(find_spans(F.col("text"), rule, rank).alias(rule.kind) for rank, rule in ranked if not queries[rule.kind])).checkpoint()
    postings = index.select("doc_id", "text_hash", F.explode("trigrams").alias("trigram")).distinct()
    # which alternatives of which rules a trigram belongs to; the table is as large as the rules are
    uses = F.lit(None).cast("array<struct<kind:string,way:int,needed:int>>")
    for t in trigrams:
        own = [F.struct(F.lit(kind).alias("kind"), F.lit(i).alias("way"), F.lit(len(way)).alias("needed"))
               for kind, query in queries.items() for i, way in enumerate(query) if t in way]
        uses = F.when(F.col("trigram") == t, F.array(*own)).otherwise(uses)
    candidates = (postings.select("doc_id", "text_hash", F.explode(uses).alias("use"))
                  .groupBy("doc_id", "text_hash", "use").agg(F.count("*").alias("held"))
                  .where("held = use.needed")
                  .groupBy(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"))
                  .agg(F.collect_set("use.kind").alias("kinds"))).checkpoint()
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    by_index = [(rank, rule) for rank, rule in ranked if queries[rule.kind]]
    checked = (rows.join(broadcast_if_small(candidates, F.lit(200)), same).select("found_id", "found_hash", *(
        F.when(F.array_contains("kinds", rule.kind), find_spans(F.col("text"), rule, rank)).otherwise(none).alias(rule.kind)
        for rank, rule in by_index)).where(" or ".join(f"size({rule.kind}) > 0" for _, rule in by_index))
        .dropDuplicates(["found_id", "found_hash"]))
    return index.join(checked, same, "left").select(
        "doc_id", *(F.coalesce(F.col(rule.kind), none).alias(rule.kind) for rule in rules))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of credentials in every document."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    base = [rule.kind for rule in BASE_RULES]
    return found.select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in base),
        F.sha2(describe_spans(all_spans(base)), 256).alias("base_sha256"),
        describe_spans(all_spans([rule.kind for rule in RULES])).alias("spans"))
