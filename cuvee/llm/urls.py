"""URL filtering by host rules and by a list of unwanted addresses.

Addresses that no rule decides are first held against a blocked Bloom filter of the list, a small table of
one 64-bit word per block that every executor gets. Only possible hits go on to an exact join with the list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.llm.texts import ascii_lower
from cuvee.session import checkpoint_root

#: (verdict, host, start of the path); the longest fitting rule decides.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
#: Most blocks of the Bloom filter: at most so many rows, of 12 bytes each, are sent to every executor.
MOST_BLOCKS = 1 << 22
#: Addresses per block, of 64 bits. With more than MOST_BLOCKS times as many, more pages go on to the exact join.
BLOCK_ADDRESSES = 4
#: Bits an address sets in its block.
FILTER_BITS = 4


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A to Z lower-cased; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, leading www, page suffix, final slash, query and fragment."""
    return F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), r"(\.html?|/+)$", ""))


def filter_blocks(addresses: int) -> int:
    """Blocks of the filter for a list of so many addresses."""
    return min(MOST_BLOCKS, addresses // BLOCK_ADDRESSES + 1)


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key: Column) -> Column:
    """A word with the key's bits set, taken from a hash of their own."""
    other, word = F.xxhash64(key, F.lit("bits")), F.lit(0).cast("long")
    for i in range(FILTER_BITS):
        place = F.shiftrightunsigned(other, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        word = word.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return word


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a (rule, verdict) struct, or null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        chosen = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for every row.

    ``pages`` needs ``page_id`` and ``url``, ``listed`` an ``url`` column of unwanted addresses; others are
    ignored. An address is unwanted if its canonical form is listed. Null addresses, and those without
    ``://``, have an empty host and path and are allowed. Repeated rows are judged each.
    """
    checkpoint_root(pages.sparkSession)
    unwanted = listed.select(canonical_url(F.col("url")).alias("listed")).where("listed <> ''").distinct().checkpoint()
    blocks = filter_blocks(unwanted.count())
    bloom = unwanted.groupBy(_block(F.col("listed"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("listed"))).alias("word"))
    judged = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("by_rule", rule_for(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "by_rule", canonical_url(F.col("url")).alias("canonical"))
    # at most MOST_BLOCKS rows, however long the list is
    tested = judged.join(F.broadcast(bloom), _block(F.col("canonical"), blocks) == F.col("block"), "left").withColumn(
        "possible", F.col("by_rule").isNull() & (F.col("canonical") != "")
        & F.coalesce(F.col("word").bitwiseAND(_bits(F.col("canonical"))) == _bits(F.col("canonical")), F.lit(False)))
    hits = tested.where("possible").join(unwanted, F.col("canonical") == F.col("listed"), "left").select(
        "page_id", "host", "path", F.lit(None).cast("string").alias("rule"),
        F.when(F.col("listed").isNotNull(), "block").otherwise("allow").alias("verdict"))
    rest = tested.where("not possible").select(
        "page_id", "host", "path", "by_rule.rule", F.coalesce("by_rule.verdict", F.lit("allow")).alias("verdict"))
    return rest.unionByName(hits)
