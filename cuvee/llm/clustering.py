"""k-means over vectors that are cut into blocks of columns.

A task holds one block of columns for many vectors and needs only the same columns of the centroids. Its exact
partial distances are added up by vector over the blocks, which gives the nearest centroid; each block then
moves its own part of the centroids. All numbers are integers, so results do not depend on the order of sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from cuvee.llm.vectors import matrix, one_list, usable_vectors
from cuvee.session import checkpoint_root, ship_package
from cuvee.sources.tables import read_table

N_CLUSTERS, ROUNDS, DIMENSION = 16, 3, 64
#: Steps per unit that a component is rounded down to, and the most steps from zero; beyond that it counts as the most.
STEPS, MOST_STEPS = 64, 1 << 27
#: Columns of a block, and vectors that are handled together.
BLOCK_COLUMNS, CHUNK_ROWS = 16, 1024
#: Centroids of up to so many bytes are broadcast; larger ones are joined by block.
BROADCAST_BYTES = 8 << 20


def whole_steps(values: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(STEPS * values), -MOST_STEPS, MOST_STEPS).astype(np.int64)


def partial_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of integer rows to integer centroids, exact."""
    reach = int(np.abs(rows).max(initial=0)) + int(np.abs(centroids).max(initial=0))
    kind = float if reach ** 2 * rows.shape[1] < 1 << 52 else np.int64  # floats are faster, and exact up to there
    rows, centroids = rows.astype(kind), centroids.astype(kind)
    return ((rows ** 2).sum(1)[:, None] - 2 * (rows @ centroids.T) + (centroids ** 2).sum(1)).astype(np.int64)


def column_blocks(vectors: DataFrame, vector_id: str, vector: str) -> DataFrame:
    """``chunk``, ``block``, ``ids`` and ``steps``: the block's columns of a chunk of vectors. Only block 0 has ids."""
    schema = StructType([StructField("chunk", LongType()), StructField("block", IntegerType()),
                         StructField("ids", ArrayType(vectors.schema[vector_id].dataType)),
                         StructField("steps", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 33
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(start, CHUNK_ROWS)
                steps, ids = whole_steps(matrix(part.column(1))).astype("<i4"), one_list(part.column(0))
                for block, column in enumerate(range(0, steps.shape[1], BLOCK_COLUMNS)):
                    own = np.ascontiguousarray(steps[:, column:column + BLOCK_COLUMNS])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([chunk]), pa.array([block], pa.int32()),
                         pa.nulls(1, ids.type) if block else ids, pa.array([own.tobytes()])], names=schema.names)
                chunk += 1

    return vectors.select(vector_id, vector).mapInArrow(run, schema)


def first_centroids(vectors: DataFrame, vector_id: str, vector: str, n_clusters: int) -> DataFrame:
    """``cluster``, ``place`` and ``value`` of the vectors whose hashed ids come first."""
    drawn = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col(vector_id).cast("string"), F.lit(""))), 256)
    steps = F.transform(vector, lambda x: F.greatest(F.lit(-MOST_STEPS), F.least(
        F.lit(MOST_STEPS), F.floor(x.cast("double") * STEPS))).cast("long"))
    chosen = vectors.select(drawn.alias("drawn"), steps.alias("steps")).orderBy("drawn", "steps").limit(n_clusters)
    cluster = (F.row_number().over(Window.orderBy("drawn", "steps")) - 1).alias("cluster")
    return chosen.select(cluster, "steps").select("cluster", F.posexplode("steps").alias("place", "value"))


def nearest_centroids(blocks: DataFrame, centroids: DataFrame, n_clusters: int, dimension: int) -> DataFrame:
    """``chunk`` with the ``cluster`` and squared ``distance`` of each of its vectors; ties go to the smaller number."""
    own = (centroids.groupBy(F.floor(F.col("place") / BLOCK_COLUMNS).cast("int").alias("block"))
           .agg(F.array_sort(F.collect_list(F.struct("cluster", "place", "value"))).alias("own"))
           .select("block", F.transform("own", lambda x: x["value"]).alias("own")))
    if n_clusters * dimension * 8 <= BROADCAST_BYTES:
        own = F.broadcast(own)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for steps, values in zip(batch.column(1), batch.column(2)):
                slice_ = values.values.to_numpy().reshape(n_clusters, -1)
                rows = np.frombuffer(steps.as_buffer(), "<i4").reshape(-1, slice_.shape[1]).astype(np.int64)
                parts.append(partial_distances(rows, slice_).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(parts, pa.binary())], names=["chunk", "part"])

    def add_up(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_buffer(), np.int64) for part in group.column("part")).reshape(-1, n_clusters)
        return pa.table({"chunk": group.column("chunk").slice(0, 1),
                         "cluster": one_list(pa.array(total.argmin(axis=1).astype(np.int32))),
                         "distance": one_list(pa.array(total.min(axis=1)))})

    parts = blocks.join(own, "block").select("chunk", "steps", "own").mapInArrow(measure, "chunk long, part binary")
    return parts.groupBy("chunk").applyInArrow(add_up, "chunk long, cluster array<int>, distance array<long>")


def moved_centroids(blocks: DataFrame, nearest: DataFrame, centroids: DataFrame, n_clusters: int, dimension: int) -> DataFrame:
    """Each centroid at the mean of its vectors, rounded down; those without vectors stay where they are."""
    n_blocks = -(-dimension // BLOCK_COLUMNS)
    every_block = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, steps, cluster in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                cluster = cluster.values.to_numpy()
                rows = np.frombuffer(steps.as_buffer(), "<i4").reshape(len(cluster), -1)
                total = sums.setdefault(block, np.zeros((n_clusters, rows.shape[1] + 1), np.int64))
                np.add.at(total, cluster, np.c_[rows, np.ones(len(rows), np.int64)])
        for block, total in sums.items():
            cluster, column = np.indices(total[:, :-1].shape).reshape(2, -1).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cluster), pa.array(column + np.int32(block * BLOCK_COLUMNS)), pa.array(total[:, :-1].ravel()),
                 pa.array(np.repeat(total[:, -1], total.shape[1] - 1))], names=["cluster", "place", "total", "n"])

    sums = (blocks.join(nearest.select("chunk", "cluster", every_block), ["block", "chunk"])
            .select("block", "steps", "cluster").mapInArrow(add_up, "cluster int, place int, total long, n long")
            .groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    mean = F.expr("(total - pmod(total, n)) div n")
    return (centroids.join(sums, ["cluster", "place"], "left")
            .select("cluster", "place", F.when(F.col("n") > 0, mean).otherwise(F.col("value")).alias("value")))


def cluster_vectors(table: DataFrame, n_clusters: int = N_CLUSTERS, rounds: int = ROUNDS, dimension: int = DIMENSION,
                    vector_id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Two tables: ``vec_id``, ``cluster``, ``distance`` of every usable vector, and the final ``centroids``.

    ``centroids`` has ``cluster``, ``place`` (of the component) and ``value``. Usable are vectors of ``dimension`` finite
    components; others are left out. Other columns are ignored. Repeated rows count and are returned each, ids may be
    null, and with fewer vectors than clusters every vector starts one. An empty table gives two empty ones.
    """
    spark = table.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    vectors = usable_vectors(table.select(vector_id, vector).where(F.size(vector) == dimension), vector)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Every round joins the blocks by these columns: kept in memory so, they are shuffled once. Lost ones are made anew.
    blocks = column_blocks(vectors, vector_id, vector).checkpoint().repartition(n_parts, "block", "chunk").persist()
    centroids = first_centroids(vectors, vector_id, vector, n_clusters).checkpoint()
    n_clusters = centroids.where("place = 0").count()
    for _ in range(rounds):
        nearest = nearest_centroids(blocks, centroids, n_clusters, dimension)
        centroids = moved_centroids(blocks, nearest, centroids, n_clusters, dimension).checkpoint()
    nearest = nearest_centroids(blocks, centroids, n_clusters, dimension)
    each = F.explode(F.arrays_zip("ids", "cluster", "distance")).alias("x")
    placed = (nearest.join(blocks.where("block = 0").select("chunk", "ids"), "chunk").select(each)
              .select(F.col("x.ids").alias(vector_id), "x.cluster", "x.distance").checkpoint())
    blocks.unpersist()
    return placed, centroids


def components_text(value: Column) -> Column:
    """A group's components in their order, joined by commas."""
    ordered = F.array_sort(F.collect_list(F.struct("place", value.alias("value"))))
    return F.array_join(F.transform(ordered, lambda x: x["value"].cast("string")), ",")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding, with the spread of its cluster and of the whole clustering."""
    placed, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    spread = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    hashes = centroids.groupBy("cluster").agg(F.sha2(components_text(F.col("value")), 256).alias("centroid_sha256"))
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    per_cluster = spread.join(hashes, "cluster").withColumn("inertia", F.sum("cluster_inertia").over(everything))
    return placed.join(F.broadcast(per_cluster), "cluster").select(  # a row per cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
