"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.staging import Staging


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Smallest reachable node of every linked node: columns ``node``, ``component``.

    ``links`` holds pairs of ``a`` and ``b`` (long, not null); direction, repeated pairs
    and self-links do not matter, and a node without a link to another is not returned.
    Every pass hangs each node's neighbours on the smallest one, first the larger
    neighbours and then the smaller ones, until no link changes: the number of passes
    grows with the logarithm of the longest chain. Links are only grouped and joined,
    never gathered by node, and each pass is written to the shared folder.
    """
    staging = Staging(links.sparkSession, "components")
    edges = staging.put(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = _digest(edges)
    while True:
        edges = staging.put(_hang_smaller(_hang_larger(edges)))
        staging.drop_last()
        before, state = state, _digest(edges)
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.where("v > u").join(smallest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _hang_smaller(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.withColumnRenamed("m", "v")).distinct()
