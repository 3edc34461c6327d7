"""Ranked word search over a block-structured inverted index.

Documents form shards, each with one packed posting list per term. Lists are cut into blocks, and a block tells its
highest word count and its shortest document, which bound every score in it. A shard is searched with Block-Max
MaxScore: lists that even together cannot lift a document among the best only confirm what the other lists bring up, and
their blocks are unpacked only where the block's bound leaves a document a chance. The best of all shards are merged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuvee.llm.texts import ascii_lower, broadcast_if_small
from cuvee.llm.vectors import one_list
from cuvee.session import checkpoint_root, new_workspace, ship_package
from cuvee.sources.tables import read_table

BEST = 10
#: A shard ends at so many documents or bytes of text.
SHARD_DOCS, SHARD_BYTES = 1 << 15, 16 << 20
BLOCK_POSTINGS = 128
#: Documents of a shard that are ranked at once; what is found so far spares work on those that follow.
WINDOW_DOCS = 1 << 11
#: Items that are searched for together in a shard.
PART_ITEMS = 1 << 10

#: Terms are runs of ASCII letters, digits and all characters beyond ASCII; this matches what lies between.
NO_TERM = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_BYTES = bytes(range(128)).decode().lower().encode() + bytes(range(128, 256))
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in _TERM_BYTES)

#: Stands for a missing document id, and so comes after all others.
NO_ID = np.iinfo(np.int64).max

#: A row per shard and term, and one per shard without a term. That has its documents' ids, their lengths in ``blocks``
#: and the sum of these in ``n_postings``.
INDEX = "shard long, term binary, n_postings long, blocks binary, postings binary, ids array<long>"


def pack_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers in groups of seven bits, lowest first, all groups but the last marked; and the bytes of each."""
    size = np.ones(len(values), np.int64)
    for bits in range(7, 63, 7):
        size += values >> bits > 0
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    packed = np.repeat(values, size) >> 7 * place & 127
    return (packed | (place < np.repeat(size, size) - 1) << 7).astype(np.uint8), size


def unpack_numbers(packed: np.ndarray) -> np.ndarray:
    if not len(packed):
        return np.zeros(0, np.int64)
    end = np.flatnonzero(packed < 128) + 1
    first = np.concatenate([[0], end[:-1]])
    place = np.arange(len(packed)) - np.repeat(first, end - first)
    return np.add.reduceat((packed & 127).astype(np.int64) << 7 * place, first)


def _binaries(packed: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(packed))])


def index_shard(shard: int, ids: pa.Array, n_terms: np.ndarray, terms: pa.Array, n_distinct: np.ndarray,
                found: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The index rows of a shard; ``terms`` and ``found`` are its documents' different terms and their counts.

    Documents are numbered from the shortest, so those of a block are alike in length and its bound is close.
    """
    names = ["shard", "term", "n_postings", "blocks", "postings", "ids"]
    order = np.argsort(n_terms, kind="stable")
    lengths = n_terms[order]
    yield pa.RecordBatch.from_arrays(
        [pa.array([shard]), pa.nulls(1, pa.binary()), pa.array([int(n_terms.sum())]),
         pa.array([pack_numbers(lengths)[0].tobytes()]), pa.nulls(1, pa.binary()), one_list(ids.take(pa.array(order)))], names=names)

    number = np.empty_like(order)
    number[order] = np.arange(len(order))
    words = terms.dictionary_encode()
    code, doc = words.indices.to_numpy().astype(np.int64), np.repeat(number, n_distinct)
    by_term = np.argsort(code * len(order) + doc)
    code, doc, found = code[by_term], doc[by_term], found[by_term]
    lists = np.flatnonzero(np.diff(code, prepend=-1))
    list_bounds = np.r_[lists, len(code)]
    place = np.arange(len(code)) - np.repeat(lists, np.diff(list_bounds))
    gap = np.diff(doc, prepend=0)
    gap[lists] = doc[lists]
    packed, size = pack_numbers(np.stack([gap, found], axis=1).ravel())
    bytes_before = np.r_[0, np.cumsum(size)[1::2]]

    blocks = np.flatnonzero(place % BLOCK_POSTINGS == 0)
    block_bounds = np.r_[blocks, len(code)]
    last = doc[block_bounds[1:] - 1]
    described = np.stack([last, np.maximum.reduceat(found, blocks), lengths[doc[blocks]],
                          np.diff(bytes_before[block_bounds])], axis=1)
    packed_blocks, size = pack_numbers(described.ravel())
    block_bytes_before = np.r_[0, np.cumsum(size)[3::4]][np.searchsorted(block_bounds, list_bounds)]
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(lists), shard)), words.dictionary.take(pa.array(code[lists])),
         pa.array(np.diff(list_bounds)), _binaries(packed_blocks, block_bytes_before),
         _binaries(packed, bytes_before[list_bounds]), pa.nulls(len(lists), pa.list_(pa.int64()))], names=names)


def build_index(docs: DataFrame, folder: str) -> DataFrame:
    """Save the inverted index of all documents in a new folder and return it; texts are read once and not shuffled.

    Needs ``doc_id``, a whole number, and ``text``. Documents without terms are not in it; repeated rows are each.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, n_bytes = TaskContext.get().partitionId() << 33, 0
        ids, n_terms, n_distinct, found, terms, packed = [], [], [], [], [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                raw = text.as_py() or b""
                counts = Counter(raw.translate(_TERM_BYTES).split())
                if not counts:
                    continue
                ids.append(doc_id.as_py())
                n_terms.append(counts.total())
                n_distinct.append(len(counts))
                found.append(np.fromiter(counts.values(), np.int64, len(counts)))
                terms.extend(counts)
                n_bytes += len(raw)
                full = len(ids) == SHARD_DOCS or n_bytes >= SHARD_BYTES
                if full or len(terms) > 1 << 18:  # as Python objects, terms take many times their length
                    packed.append(pa.array(terms, pa.binary()))
                    terms = []
                if full:
                    yield from index_shard(shard, pa.array(ids, pa.int64()), np.array(n_terms), pa.concat_arrays(packed),
                                           np.array(n_distinct), np.concatenate(found))
                    shard, n_bytes = shard + 1, 0
                    ids, n_terms, n_distinct, found, packed = [], [], [], [], []
        if ids:
            packed.append(pa.array(terms, pa.binary()))
            yield from index_shard(shard, pa.array(ids, pa.int64()), np.array(n_terms), pa.concat_arrays(packed),
                                   np.array(n_distinct), np.concatenate(found))

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    texts.mapInArrow(run, INDEX).write.parquet(folder)
    return docs.sparkSession.read.schema(INDEX).parquet(folder)


class PostingList:
    """One term's postings in a shard, unpacked block by block, with its weight and the bounds of its scores."""

    def __init__(self, weight: int, blocks: bytes, postings: bytes, n_postings: int, damping: np.ndarray,
                 damping_of: Callable[[np.ndarray], np.ndarray]) -> None:
        self.weight, self.postings, self.damping = weight, np.frombuffer(postings, np.uint8), damping
        self.last, most, least, size = unpack_numbers(np.frombuffer(blocks, np.uint8)).reshape(-1, 4).T
        self.end = np.cumsum(size)
        self.begin, self.base = self.end - size, np.concatenate([[0], self.last[:-1]])
        self.n = np.full(len(size), BLOCK_POSTINGS)
        self.n[-1] = n_postings - BLOCK_POSTINGS * (len(size) - 1)
        self.block_bound = np.append(self._score(most, damping_of(least)), 0)  # none beyond the last block
        self.bound = int(self.block_bound.max())

    def _score(self, found: np.ndarray, damping: np.ndarray) -> np.ndarray:
        return self.weight * (1_000_000_000 * found // (1000 * found + 8 * damping))

    def unpack(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of some blocks and the term's score in each."""
        packed = np.concatenate([self.postings[self.begin[b]:self.end[b]] for b in blocks])
        gap, found = unpack_numbers(packed).reshape(-1, 2).T
        n, doc = self.n[blocks], np.cumsum(gap)
        first = np.cumsum(n) - n
        doc = doc + np.repeat(self.base[blocks] - doc[first] + gap[first], n)
        return doc, self._score(found, self.damping[doc])

    @cached_property
    def everything(self) -> tuple[np.ndarray, np.ndarray]:
        """All blocks; items that share the term share the work."""
        return self.unpack(np.arange(len(self.last)))


def best_documents(lists: list[PostingList], ids: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the best documents of a shard for the terms of these lists, ties by id."""
    lists = sorted(lists, key=lambda x: -x.bound)
    rest = np.cumsum([0, *(x.bound for x in reversed(lists))])[::-1]  # what the lists from i on can add at most
    best, best_ids, bar = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
    for start in range(0, len(ids), WINDOW_DOCS):
        total = np.zeros(min(WINDOW_DOCS, len(ids) - start), np.int64)
        n_essential = int(np.count_nonzero(rest >= bar))  # the lists after these stay below the bar, even together
        for x in lists[:n_essential]:
            doc, score = x.everything
            a, b = np.searchsorted(doc, [start, start + len(total)])
            total[doc[a:b] - start] += score[a:b]
        doc = np.flatnonzero(total)
        hope, doc = total[doc], doc + start
        others = [(x, np.searchsorted(x.last, doc)) for x in lists[n_essential:]]
        for x, block in others:
            hope += x.block_bound[block]
        for x, block in others:
            chance = np.flatnonzero((hope >= bar) & (x.block_bound[block] > 0))
            if len(chance):
                held, score = x.unpack(np.unique(block[chance]))
                at = np.minimum(np.searchsorted(held, doc[chance]), len(held) - 1)
                hope[chance] += np.where(held[at] == doc[chance], score[at], 0) - x.block_bound[block[chance]]
        chance = hope >= bar
        if chance.any():
            best, best_ids = np.append(best, hope[chance]), np.append(best_ids, ids[doc[chance]])
            order = np.lexsort((best_ids, -best))[:wanted]
            best, best_ids = best[order], best_ids[order]
            bar = max(int(best[-1]), 1) if len(best) == wanted else 1
    return best_ids, best


def search_index(index: DataFrame, items: DataFrame, wanted: int = BEST) -> DataFrame:
    """``item_id``, ``rank`` from 1, ``doc_id`` and ``score``: the best documents for the terms of each item's text.

    Documents that share no weighty term with an item are not returned, equal scores go by id, and documents without an id
    come last among them. Rows of one item are one item with all their terms; items without an id or without terms have
    no result, and neither has an empty index or table. Other columns are ignored.
    """
    checkpoint_root(index.sparkSession)
    ship_package(index.sparkSession)
    shards, lists = index.where("term is null"), index.where("term is not null")
    n_docs, n_words = (int(x or 0) for x in shards.agg(F.sum(F.size("ids")), F.sum("n_postings")).first())
    terms = F.explode(F.split(ascii_lower(F.col("text")), NO_TERM, -1)).alias("term")
    asked = (items.where("item_id is not null").select(F.col("item_id").cast("long"), terms).where("term <> ''")
             .select("item_id", F.col("term").cast("binary")).distinct().checkpoint())
    n_parts = max(1, -(-asked.select("item_id").distinct().count() // PART_ITEMS))
    part = F.pmod(F.xxhash64("item_id"), F.lit(n_parts)).cast("int").alias("part")
    rare = F.floor(1000 * F.log((2 * n_docs + 2) / (2 * F.sum("n_postings") + 1))).cast("long").alias("weight")
    weights = (lists.select("term", "n_postings").join(broadcast_if_small(asked), "term", "left_semi")
               .groupBy("term").agg(rare).where("weight > 0"))
    looked_up = (asked.groupBy(part, "term").agg(F.collect_list("item_id").alias("items")).join(weights, "term").checkpoint())
    looked_up = broadcast_if_small(looked_up, F.length("term") + 8 * F.size("items") + 32)
    every_part = F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))).alias("part")
    columns = ["shard", "part", "weight", "items", "n_postings", "blocks", "postings", "ids"]
    groups = lists.drop("ids").join(looked_up, "term").unionByName(
        shards.select("*", every_part), allowMissingColumns=True).select(columns)

    def search(group: pa.Table) -> pa.Table:
        shard = group.filter(group["weight"].is_null())
        ids = shard["ids"].combine_chunks().values.fill_null(NO_ID).to_numpy()
        lengths = unpack_numbers(np.frombuffer(shard["blocks"][0].as_py(), np.uint8))

        def damping_of(n: np.ndarray) -> np.ndarray:
            return 10 + 90 * n * n_docs // n_words

        damping = damping_of(lengths)
        by_item: dict[int, list[PostingList]] = {}
        for row in group.filter(group["weight"].is_valid()).select(columns[2:7]).to_pylist():
            postings = PostingList(row["weight"], row["blocks"], row["postings"], row["n_postings"], damping, damping_of)
            for item in row["items"]:
                by_item.setdefault(item, []).append(postings)
        best = [best_documents(own, ids, wanted) for own in by_item.values()]
        found = np.concatenate([x for x, _ in best] or [ids[:0]])
        return pa.table({"item_id": np.repeat(np.array(list(by_item), np.int64), [len(x) for x, _ in best]),
                         "doc_id": pa.array(found, mask=found == NO_ID),
                         "score": np.concatenate([x for _, x in best] or [ids[:0]])})

    found = groups.groupBy("shard", "part").applyInArrow(search, "item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= wanted)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that answer each benchmark item best, such as those that hold its text."""
    index = build_index(read_table(spark, tables_dir, "documents"), f"{new_workspace(spark, 'lexical')}/index")
    return search_index(index, read_table(spark, tables_dir, "benchmark"))
