"""Nearest neighbours by largest inner product, found with one bit per rotated dimension.

Vectors are turned by one random rotation and kept as the signs of their components, with the numbers that turn a
product of signs into an estimate of the true inner product and its likely error (RaBitQ, Gao and Long, 2024).
Only vectors whose estimate can still reach a query's best ones are compared in full. Queries stay in a task while
the vectors stream past them, so what a query has found so far spares it work on all that follow.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuvee.llm.vectors import matrix, one_list, usable_vectors
from cuvee.session import checkpoint_root, ship_package
from cuvee.sources.tables import read_table

NEIGHBOURS, QUERY_STEP = 20, 20
#: Shorter vectors get this many bits all the same: more bits than dimensions make estimates sharper.
LEAST_BITS, QUERY_BITS = 256, 4
#: Standard errors that an estimate is trusted to stay within.
CERTAINTY = 3.0
#: Vectors handled together, queries that a task holds, and vectors that stream past them in one task.
CHUNK_ROWS, BLOCK_QUERIES, COLUMN_ROWS = 1024, 1 << 15, 1 << 20
#: Estimates worked out at once.
CELLS = 1 << 20

CHUNK = "dimension int, chunk long, ids array<long>, vectors binary, centre binary, codes binary, scales binary"


@lru_cache(maxsize=4)
def rotation(dimension: int) -> np.ndarray:
    """A random rotation, the same in every task, from a vector to one component per bit."""
    bits = -(-max(dimension, LEAST_BITS) // 64) * 64
    frame, _ = np.linalg.qr(np.random.default_rng(dimension).standard_normal((bits, dimension)))
    return frame.T


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors' centre, their packed signs about it, and per vector the factors of its estimate and error."""
    centre = vectors.mean(axis=0)
    turned = (vectors - centre) @ rotation(vectors.shape[1])
    length, bits = np.linalg.norm(turned, axis=1), turned.shape[1]
    agreement = np.abs(turned).sum(axis=1) / np.maximum(length, 1e-300) / np.sqrt(bits)  # of a vector with its signs
    with np.errstate(divide="ignore", invalid="ignore"):
        scale = np.where(length > 0, length / agreement, 0.0)
    error = scale * np.sqrt(np.maximum(1 - agreement ** 2, 0) / (bits - 1))
    return centre, np.packbits(turned > 0, axis=1), np.stack([scale, error], axis=1)


class QueryBlock:
    """Queries with the best neighbours found for each so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, wanted: int) -> None:
        self.ids, self.vectors, self.wanted = ids, vectors, wanted
        turned = vectors @ rotation(vectors.shape[1])
        self.bits, self.low = turned.shape[1], turned.min(axis=1)
        self.step = np.maximum(turned.max(axis=1) - self.low, 1e-300) / (2 ** QUERY_BITS - 1)
        whole = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.uint8)
        self.planes = [np.packbits(whole >> k & 1, axis=1).view(np.uint64) for k in range(QUERY_BITS)]
        self.total = whole.sum(axis=1, dtype=np.int64) * self.step + self.bits * self.low
        self.length = np.linalg.norm(vectors, axis=1)
        self.scores = np.full((len(ids), wanted), -np.inf)
        self.found = np.full((len(ids), wanted), np.iinfo(np.int64).max)

    def estimate(self, at: slice, centre: np.ndarray, codes: np.ndarray, scales: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inner products of some queries with all vectors of a chunk, and how far off they may be."""
        shared = np.zeros((len(self.ids[at]), len(codes)), np.float32)
        for k, plane in enumerate(self.planes):
            for word in range(codes.shape[1]):
                shared += np.bitwise_count(plane[at, word, None] & codes[:, word]) * np.float32(1 << k)
        ones = np.bitwise_count(codes).sum(axis=1)
        signed = 2 * (self.step[at, None] * shared + self.low[at, None] * ones) - self.total[at, None]
        near = signed / np.sqrt(self.bits) * scales[:, 0] + (self.vectors[at] @ centre)[:, None]
        off = CERTAINTY * (self.length[at, None] * scales[:, 1] + self.step[at, None] * scales[:, 0] / np.sqrt(12))
        return near, off

    def compare(self, ids: np.ndarray, vectors: np.ndarray, centre: np.ndarray, codes: np.ndarray, scales: np.ndarray) -> None:
        """Take a chunk's vectors into account: in full where the estimate leaves a chance."""
        n = max(1, CELLS // len(ids))
        for start in range(0, len(self.ids), n):
            at = slice(start, start + n)
            near, off = self.estimate(at, centre, codes, scales)
            near[self.ids[at, None] == ids] = -np.inf  # no vector is its own neighbour
            bar = self.scores[at, -1]
            if len(ids) >= self.wanted:
                bar = np.maximum(bar, np.partition(near - off, -self.wanted, axis=1)[:, -self.wanted])
            query, row = np.nonzero((near + off >= bar[:, None]) & (near > -np.inf))
            exact = np.einsum("ij,ij->i", self.vectors[at][query], vectors[row])
            self._keep_best(at, query, exact, ids[row])

    def _keep_best(self, at: slice, query: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        n = len(self.ids[at])
        query = np.r_[np.repeat(np.arange(n), self.wanted), query]
        scores, ids = np.r_[self.scores[at].ravel(), scores], np.r_[self.found[at].ravel(), ids]
        order = np.lexsort((ids, -scores, query))
        first = np.searchsorted(query[order], np.arange(n))
        best = order[first[:, None] + np.arange(self.wanted)]
        self.scores[at], self.found[at] = scores[best], ids[best]

    def result(self) -> pa.RecordBatch:
        filled = self.scores > -np.inf
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.ids, filled.sum(axis=1))), pa.array(self.found[filled]), pa.array(self.scores[filled])],
            names=["query_id", "vec_id", "score"])


def _chunks(vectors: DataFrame, encoded: bool) -> DataFrame:
    """Rows packed into chunks of equal dimension; with their codes, if asked for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 33
        for batch in batches:
            lengths = batch.column(1).value_lengths().to_numpy()
            for dimension in np.unique(lengths):
                rows = batch.take(pa.array(np.flatnonzero(lengths == dimension)))
                for start in range(0, rows.num_rows, CHUNK_ROWS):
                    part = rows.slice(start, CHUNK_ROWS)
                    own = matrix(part.column(1))
                    more = [pa.array([x.tobytes()]) for x in encode(own)] if encoded else [pa.nulls(1, pa.binary())] * 3
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([dimension], pa.int32()), pa.array([chunk]), one_list(part.column(0)),
                         pa.array([own.tobytes()]), *more],
                        names=["dimension", "chunk", "ids", "vectors", "centre", "codes", "scales"])
                    chunk += 1

    return vectors.mapInArrow(run, CHUNK)


def nearest_neighbours(table: DataFrame, queries: Column, wanted: int = NEIGHBOURS, vector_id: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``: each query's neighbours by inner product, nearest first.

    ``queries`` tells which rows are queries; all rows are searched, but a query's own id. Ids are whole numbers. Rows
    without an id and vectors that are null, zero, or hold null or non-finite components take no part, and vectors of
    other lengths than the query's are not compared with it. Equal scores go by id. Of query rows that share an id one is
    searched for; repeated rows are found each. Other columns are ignored, and an empty table gives an empty result.

    Estimates err beyond what they are trusted for about once in a thousand, so a neighbour is seldom missed;
    scores are exact.
    """
    spark = table.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    rows = usable_vectors(table.where(F.col(vector_id).isNotNull()), vector).where(F.exists(vector, lambda x: x != 0))
    chosen = (rows.where(queries).groupBy(F.col(vector_id).cast("long").alias("id"))
              .agg(F.max(vector).alias("vector")).checkpoint())
    stored = _chunks(rows.select(F.col(vector_id).cast("long"), vector), encoded=True).checkpoint()
    n_rows = stored.agg(F.sum(F.size("ids"))).first()[0] or 0
    n_blocks = -(-chosen.count() // BLOCK_QUERIES)
    n_columns = max(spark.sparkContext.defaultParallelism, -(-n_rows // COLUMN_ROWS))

    def everywhere(name: str, n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1))).alias(name)

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("chunk"), F.lit(max(n, 1))).cast("int")

    asked = _chunks(chosen, encoded=False)
    asked = asked.select("*", dealt(n_blocks).alias("block"), everywhere("column", n_columns))
    searched = stored.select("*", everywhere("block", n_blocks)).withColumn("column", dealt(n_columns))
    cells = asked.unionByName(searched).select("dimension", "block", "column", "ids", "vectors", "centre", "codes", "scales")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, block = None, [], None
        for batch in batches:
            for row in range(batch.num_rows):
                dimension, *place = key = tuple(batch.column(i)[row].as_py() for i in range(3))
                ids, (own, centre, codes, scales) = batch.column(3)[row].values.to_numpy(), (
                    batch.column(i)[row].as_buffer() for i in range(4, 8))
                own = np.frombuffer(own).reshape(-1, dimension)
                if key != cell:
                    if block:
                        yield block.result()
                    cell, held, block = key, [], None
                if codes is None:
                    held.append((ids, own))
                elif held or block:
                    if held:
                        block, held = QueryBlock(*map(np.concatenate, zip(*held)), wanted), []
                    block.compare(ids, own, np.frombuffer(centre), np.frombuffer(codes, np.uint64).reshape(len(ids), -1),
                                  np.frombuffer(scales).reshape(-1, 2))
        if block:
            yield block.result()

    found = (cells.repartitionById(n_columns, "column")
             .sortWithinPartitions("dimension", "block", "column", F.col("codes").isNotNull())
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= wanted)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth one, by id."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
