"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits agree fully on some of their blocks, so equal blocks bring candidates
together. Candidates are compared vertically: bit k of all fingerprints lies in one row of machine words,
and carry-save counters add up 64 distances with each word operation. A comparison ends as soon as every
distance in it exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cuvee.llm.components import connected_components
from cuvee.llm.texts import measure_texts
from cuvee.session import checkpoint_root, ship_package
from cuvee.sources.tables import read_table

SHINGLE_WORDS, RADIUS, SEED = 3, 3, 42
#: A fingerprint is frequent if more than one document in so many has it.
FREQUENT = 1000

#: Row b holds the eight bits of the byte value b, lowest first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACE = np.arange(8, dtype=np.int64) * 256
#: Sorted candidates compared together, and the smallest amount worth a pass.
_POOL = 200_000


def simhash(raw: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a text: each bit's majority over the hashes of all word shingles.

    A to Z are lower-cased. A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = raw.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), SEED) for s in shingles], np.uint64)
    values = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACE
    counts = np.bincount(values.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    bits = np.packbits((counts.ravel() * 2 > len(hashes)).astype(np.uint8), bitorder="little")
    return int(bits.view(np.int64)[0])


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row k holds bit k of all fingerprints, 64 to a word, and one word of zeros at the end."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little")
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8 + 8))).view(np.uint64)


def _shifted(planes: np.ndarray, by: int) -> np.ndarray:
    """The planes of the fingerprints that stand ``by`` places further on."""
    word, bit = divmod(by, 64)
    if not bit:
        return planes[:, word:]
    shifted = planes[:, word:] >> np.uint64(bit)
    shifted[:, :-1] |= planes[:, word + 1:] << np.uint64(64 - bit)
    return shifted


def _mask(flags: np.ndarray, words: int) -> np.ndarray:
    packed = np.packbits(flags, bitorder="little")
    return np.pad(packed, (0, words * 8 - len(packed))).view(np.uint64)


def close_at(planes: np.ndarray, same: np.ndarray, by: int, radius: int) -> np.ndarray:
    """Places i, among those flagged in ``same``, whose fingerprint is within the radius of that at i + by."""
    other = _shifted(planes, by)
    width = other.shape[1]
    alive = _mask(same, planes.shape[1])[:width]
    counters = [np.zeros(width, np.uint64) for _ in range(radius.bit_length())]
    for k in range(0, 64, 8):
        for carry in planes[k:k + 8, :width] ^ other[k:k + 8]:
            for digit in counters:
                carry, digit[:] = digit & carry, digit ^ carry
            alive &= ~carry  # the counters ran over: farther than the radius
        if not alive.any():
            return np.zeros(0, np.int64)
    return np.flatnonzero(np.unpackbits(alive.view(np.uint8), bitorder="little"))


def links_within(prints: np.ndarray, sizes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of one group, enough to connect all that are within the radius.

    ``prints`` holds the groups one after the other and ``sizes`` their lengths. A pair whose ends earlier
    links connect already adds nothing and is left out, so a tight group gives few links, not all pairs.
    """
    found: list[np.ndarray] = []
    ends = np.cumsum(sizes)
    classes = np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)
    for size_class in range(1, int(classes.max(initial=0)) + 1):  # groups of like size shift together
        chosen = np.flatnonzero(classes == size_class)
        if not len(chosen):
            continue
        lengths = sizes[chosen]
        left = np.repeat(np.cumsum(lengths), lengths) - np.arange(lengths.sum())  # rows to the group's end
        own = prints[np.repeat(ends[chosen], lengths) - left]
        planes, root = bit_planes(own), np.arange(len(own))
        for by in range(1, int(lengths.max())):
            i = close_at(planes, left > by, by, radius)
            j = i + by
            new = np.bitwise_count(own[i] ^ own[j]) <= radius
            new &= root[i] != root[j]
            if new.any():
                i, j = i[new], j[new]
                found.append(np.stack([own[i], own[j]]))
                np.minimum.at(root, np.maximum(root[i], root[j]), np.minimum(root[i], root[j]))
                while not np.array_equal(root, above := root[root]):
                    root = above
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    a, b = np.concatenate(found, axis=1)
    return a, b


def block_masks(radius: int) -> list[int]:
    """Masks of two out of ``radius + 2`` blocks of bits: fingerprints within the radius agree on one."""
    cuts = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``fingerprint``) within the radius.

    The links connect exactly what is connected by all pairs within the radius. Each fingerprint goes to
    one group per pair of agreeing blocks, with about 25 equal bits each.
    """
    ship_package(prints.sparkSession)
    keys = F.array(*(F.struct(F.lit(k).cast("byte").alias("blocks"),
                              F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key"))
                     for k, m in enumerate(block_masks(radius))))
    grouped = (prints.select("fingerprint", F.explode(keys).alias("group"))
               .select("group.blocks", "group.key", "fingerprint")
               .repartition("blocks", "key").sortWithinPartitions("blocks", "key"))
    schema = StructType([StructField("a", LongType()), StructField("b", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0

        def compare(rows: np.ndarray, last: bool) -> tuple[pa.RecordBatch, np.ndarray]:
            begins = np.flatnonzero(np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)])
            done = rows.shape[1] if last else int(begins[-1])  # the last group may go on
            begins = begins[begins < done]
            a, b = links_within(np.ascontiguousarray(rows[2, :done]).view(np.uint64),
                                np.diff(np.r_[begins, done]), radius)
            return (pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], names=["a", "b"]),
                    rows[:, done:])

        limit = _POOL
        for batch in batches:
            held.append(np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]))
            n_held += batch.num_rows
            if n_held >= limit:
                out, rest = compare(np.concatenate(held, axis=1), last=False)
                held, n_held = [rest], rest.shape[1]
                limit = max(_POOL, 2 * n_held)
                yield out
        if n_held:
            yield compare(np.concatenate(held, axis=1), last=True)[0]

    return grouped.mapInArrow(run, schema).distinct()


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and signed 64-bit ``fingerprint`` of every row."""
    return measure_texts(docs, lambda raw: (simhash(raw, shingle_words),),
                         StructType([StructField("fingerprint", LongType())]), keep=keep)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS,
                    also: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id reachable over links, for every row.

    Needs ``doc_id`` and ``text``; other columns are ignored, but those named in ``also`` are returned
    too. Documents without words share fingerprint 0 and are linked like any others. Repeated ids stay
    separate rows of one component; a component in which every id is null has a null ``component_id``.
    Equal fingerprints are reduced to one before anything is compared, so exact copies cost nothing here. Documents with a
    frequent fingerprint get their component where they are, so that they don't meet in one task.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words, ["doc_id", *also]).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    parts = connected_components(fingerprint_links(distinct.select("fingerprint"), radius)).checkpoint()
    linked = parts.unionByName(parts.select(F.col("root").alias("node"), "root").distinct())
    members = distinct.join(linked, F.col("fingerprint") == F.col("node")).select("fingerprint", "root", "first_id")
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    merged = members.join(smallest, "root").select("fingerprint", "component_id")
    of_print = (distinct.join(merged, "fingerprint", "left")
                .select("fingerprint", "n", F.coalesce("component_id", "first_id").alias("component_id")).checkpoint())
    often = F.col("n") > prints.count() / FREQUENT
    # fewer than FREQUENT rows, as each stands for more than that share of all documents
    frequent = F.broadcast(of_print.where(often).select("fingerprint", F.struct("component_id").alias("known")))
    marked = prints.join(frequent, "fingerprint", "left")
    rest = marked.where("known is null").drop("known").join(of_print.where(~often), "fingerprint")
    columns = ["doc_id", "fingerprint", "component_id", *also]
    return marked.where("known is not null").withColumn("component_id", F.col("known.component_id")).select(columns).unionByName(
        rest.select(columns))


def hex_digits(value: Column) -> Column:
    """A 64-bit value as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", hex_digits(F.col("fingerprint")))
