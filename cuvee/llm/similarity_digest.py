"""Similarity digests from improbable byte windows.

Each 32-byte window gets its collision entropy; within every neighbourhood the least predictable
window is a feature. Features go into a chain of small Bloom filters, and two documents are compared by
the overlap of their filters, corrected for the overlap that chance alone gives (Roussev, 2010).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from hashlib import sha256
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from cuvee.llm.texts import small_batches
from cuvee.session import ship_package
from cuvee.sources.tables import read_table

WINDOW = 32           # bytes in a feature
REACH = 32            # a feature is the rarest window among this many on either side
FILTER_BYTES = 256    # one Bloom filter: 2048 bits
FILTER_FEATURES = 128  # features in a filter before the next one begins
BITS = 5              # bits set by a feature

_MULTIPLIERS = np.arange(1, 2 * WINDOW // 8, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)


def window_collisions(data: np.ndarray) -> np.ndarray:
    """For every window, the ordered pairs of distinct places that hold equal bytes.

    This is the sum of squared byte counts, up to a constant: the lower, the higher the window's
    collision entropy. Moving a window by one byte only drops the pairs of the byte that leaves and adds
    those of the byte that enters.
    """
    before = np.zeros(len(data), np.uint8)
    after = np.zeros(len(data), np.uint8)
    for lag in range(1, min(WINDOW, len(data))):
        equal = (data[lag:] == data[:-lag]).view(np.uint8)
        before[lag:] += equal
        after[:-lag] += equal
    first = int(before[:WINDOW].astype(np.int64).sum())
    steps = before[WINDOW:].astype(np.int32) - after[:len(data) - WINDOW]
    return np.concatenate([[first], first + np.cumsum(steps, dtype=np.int64)]).astype(np.int32)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, a power of two."""
    step = 1
    while step < width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return values


def features(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text, the starts and 64-bit hashes of its features, in order.

    A feature is a window rarer than all before it and no less rare than all after it within reach. The
    texts are laid end to end, one byte apart, and measured in one pass; windows across two texts count
    as unusable, just as places beyond a text's ends do, and keep neighbours in other texts out of reach. Texts shorter than a window are padded; empty ones have none.
    """
    sizes = np.array([max(len(t), WINDOW) + 1 if t else 0 for t in texts], np.int64)
    ends = np.cumsum(sizes)
    if not len(ends) or not ends[-1]:
        return [(np.zeros(0, np.int64), np.zeros(0, np.uint64)) for _ in texts]
    data = np.frombuffer(b"".join(t.ljust(WINDOW, b"\0") + b"\0" for t in texts if t), np.uint8)
    unusable = np.iinfo(np.int32).max
    rarity = np.concatenate([window_collisions(data), np.full(WINDOW - 1, unusable, np.int32)])
    for end in ends[sizes > 0]:
        rarity[end - WINDOW:end] = unusable
    edge = np.full(REACH, unusable, np.int32)
    around = _lowest(np.concatenate([edge, rarity, edge]), REACH)
    left, right = around[:len(rarity)], around[REACH + 1:]
    rare = np.flatnonzero((rarity < left) & (rarity <= right[:len(rarity)]))
    words = np.ascontiguousarray(data[rare[:, None] + np.arange(WINDOW)]).view(np.uint64)
    mixed = words ^ (words >> np.uint64(29))
    keys = ((mixed * _MULTIPLIERS) ^ (mixed >> np.uint64(32))).sum(axis=1, dtype=np.uint64)
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(27)
    cuts = np.searchsorted(rare, ends)
    begins = np.r_[0, cuts[:-1]]
    return [(rare[i:j] - (end - size), keys[i:j]) for i, j, end, size in zip(begins, cuts, ends, sizes)]


def digest(keys: np.ndarray) -> bytes:
    """Chained Bloom filters of feature hashes; empty where there are none. Equal texts have equal digests."""
    if not len(keys):
        return b""
    _, first = np.unique(keys, return_index=True)
    keys = keys[np.sort(first)]
    chain = np.arange(len(keys)) // FILTER_FEATURES
    bits = np.zeros((int(chain[-1]) + 1, FILTER_BYTES * 8), np.uint8)
    for k in range(BITS):
        bits[chain, ((keys >> np.uint64(11 * k)) & np.uint64(2047)).astype(np.int64)] = 1
    return np.packbits(bits, axis=1).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """0 to 1: the mean, over the shorter chain's filters, of the best match in the other chain.

    A match is the overlap in bits above what chance gives, as a share of the most that is possible.
    Two empty texts are alike; an empty and a non-empty one are not.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    small, large = sorted((np.frombuffer(x, np.uint64).reshape(-1, FILTER_BYTES // 8) for x in (a, b)), key=len)
    sizes = np.bitwise_count(large).sum(axis=1, dtype=np.int64)
    total = 0.0
    for one in small:
        size = int(np.bitwise_count(one).sum(dtype=np.int64))
        shared = np.bitwise_count(large & one).sum(axis=1, dtype=np.int64)
        chance = sizes * size / (FILTER_BYTES * 8)
        total += float(np.clip((shared - chance) / np.maximum(np.minimum(sizes, size) - chance, 1e-9), 0, 1).max())
    return total / len(small)


def edited_features(edited: list[tuple[bytes, int]], left: list[tuple], right: list[tuple]) -> list[np.ndarray]:
    """Feature hashes of texts whose first ``cut`` bytes begin one text and whose rest begins another.

    A feature depends on the bytes around it only, so those known of the two texts hold except near the
    seam and near the end; just these two places are measured anew (all of a short text is).
    """
    reach = REACH + WINDOW
    known = [cut >= 2 * reach and len(text) - cut >= 3 * reach for text, cut in edited]
    seams = features([text[cut - reach - REACH:cut + REACH + reach] if k else text
                      for (text, cut), k in zip(edited, known)])
    tails = features([text[-reach - REACH:] if k else b"" for (text, _), k in zip(edited, known)])
    out = []
    for (text, cut), k, (a, a_keys), (b, b_keys), seam, tail in zip(edited, known, left, right, seams, tails):
        out.append(np.concatenate([
            a_keys[a <= cut - reach],
            seam[1][(seam[0] > REACH) & (seam[0] < reach + 2 * REACH)],
            b_keys[(b >= REACH) & (b <= len(text) - cut - reach)],
            tail[1][tail[0] > REACH]]) if k else seam[1])
    return out


FIELDS = StructType([
    StructField("n_chars", LongType()), StructField("edited_sha256", StringType()),
    StructField("fingerprint", StringType()), StructField("edited_fingerprint", StringType()),
    StructField("near_edited", DoubleType()), StructField("near_next", DoubleType()),
])


def compare_neighbours(rows: list[tuple]) -> list[tuple]:
    """The values of ``FIELDS`` for (text, features, digest, next text, its features, its digest) rows."""
    halves, edited = [], []
    for text, _, _, following, _, _ in rows:
        chars = text.decode("utf-8", "replace")
        half = len(chars) // 2
        kept = chars[:len(chars) - half].encode()
        halves.append(len(chars))
        edited.append((kept + following.decode("utf-8", "replace")[:half].encode(), len(kept)))
    keys = edited_features(edited, [r[1] for r in rows], [r[4] for r in rows])
    out = []
    for (_, _, own, _, _, next_digest), n_chars, (text, _), changed in zip(rows, halves, edited, map(digest, keys)):
        out.append((n_chars, sha256(text).hexdigest(), own.hex(), changed.hex(),
                    likeness(own, changed), likeness(own, next_digest)))
    return out


def digests_with_neighbour(docs: DataFrame) -> DataFrame:
    """Digest every text, an edited copy of it, and compare it with that copy and with the next document.

    The next document is the one before it in ``doc_id`` order; after the smallest id comes the largest
    again. The edited copy has its second half replaced by the start of the next text. Needs ``doc_id``
    (whole numbers) and ``text``; other columns are ignored. Null texts count as empty; equal ids are
    ordered by text, null ids come last; a single document is its own neighbour.

    The texts are shuffled once, into id ranges. Each range also gets the first row of the next range,
    so that no task needs another's rows. Range bounds are fixed values, so a lost range can be rebuilt.
    """
    spark = docs.sparkSession
    ship_package(spark)
    small_batches(docs)
    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = rows.select(F.percentile_approx("doc_id", [i / n for i in range(1, n)], 10 * n)).first()[0] if n > 1 else []
    bounds = sorted(set(found or []))
    # ranges in descending order of id; null ids fall into the last one
    span = (F.lit(len(bounds)) - F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("doc_id")))
            if bounds else F.lit(0))
    spans = len(bounds) + 1
    ranged = rows.withColumn("span", F.coalesce(span, F.lit(spans - 1)).cast("int"))
    order = F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "text")
    tops = ranged.groupBy("span").agg(F.max(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id")).alias("top"))
    held = sorted(((r["span"], r["top"]["doc_id"]) for r in tops.collect()), key=lambda x: x[0])  # a row for each range
    if not held:
        return spark.createDataFrame([], StructType([docs.schema["doc_id"], *FIELDS]))
    before = {s: held[i - 1][0] for i, (s, _) in enumerate(held)}
    at = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
    heads = (ranged.where(F.col("doc_id").isin([i for _, i in held if i is not None]) | F.col("doc_id").isNull())
             .groupBy("span").agg(F.max(order).alias("head"))
             .select("head.doc_id", "head.text", at[F.col("span")].alias("span"), F.lit(True).alias("borrowed")))
    dealt = (ranged.withColumn("borrowed", F.lit(False)).unionByName(heads)
             .repartition(n, "span")
             .sortWithinPartitions("span", "borrowed", F.desc_nulls_last("doc_id"), F.desc("text")))
    schema = StructType([docs.schema["doc_id"], *FIELDS])
    kinds = [to_arrow_type(f.dataType) for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row whose successor has not come yet
        for batch in batches:
            ids, texts, spans_of, borrowed = (c.to_pylist() for c in batch.columns)
            marks = features(texts)
            rows = list(zip(ids, spans_of, borrowed, texts, marks, (digest(keys) for _, keys in marks)))
            pairs = [(a, b) for a, b in zip([last, *rows], rows) if a and not a[2] and a[1] == b[1]]
            last = rows[-1] if rows else last
            out = [(a[0], *values) for (a, _), values in
                   zip(pairs, compare_neighbours([(*a[3:], *b[3:]) for a, b in pairs]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), kind) for c, kind in zip(zip(*out) if out else [[] for _ in kinds], kinds)],
                names=schema.names)

    return dealt.select("doc_id", "text", "span", "borrowed").mapInArrow(run, schema)


def document_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all documents and their likeness to an edited copy and to the next document."""
    return digests_with_neighbour(read_table(spark, tables_dir, "documents"))
