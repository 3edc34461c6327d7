"""Connected components of a graph given as an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.session import checkpoint_root


def _hang(edges: DataFrame, node: str, other: str) -> DataFrame:
    """Each node's neighbours in ``edges`` with the node's smallest neighbour, itself included."""
    lowest = edges.groupBy(node).agg(F.min(other).alias("low"))
    return edges.join(lowest, node).withColumn("low", F.least("low", node))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for all nodes but the roots.

    ``edges`` has two columns of whole numbers; direction, repeats and self-links don't matter. Every
    round links larger neighbours to the smallest one, then smaller ones (Kiveris et al., 2014); the
    number of rounds grows with the logarithm of the component size. Minima are pre-aggregated before
    they are shuffled, so a node with very many links is no burden, and rounds are cut by checkpoints in
    shared storage.
    """
    checkpoint_root(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    links = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v")
             .distinct().checkpoint())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _hang(both, "u", "v").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        smaller = _hang(larger, "u", "v")
        links = (smaller.select(F.explode(F.array(F.struct("u", F.col("low").alias("v")),
                                                  F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("x"))
                 .select("x.u", "x.v").where("u <> v").distinct().checkpoint())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum((F.xxhash64("u", "v") % 2 ** 31))).first()
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
