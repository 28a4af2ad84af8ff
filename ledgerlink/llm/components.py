"""Connected components of a graph given as an edge table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm import frames


def _sum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def _stars(pairs: DataFrame) -> DataFrame:
    """``pairs`` with the least neighbour ``m`` of each ``u``, itself included."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m"))
    return pairs.join(least.select("u", F.least("u", "m").alias("m")), "u")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with an edge; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the least one it knows, then its smaller ones. The number of
    rounds grows with the logarithm of the longest path. Each round's edges are
    written to the checkpoint folder. Edges with a null end and loops are ignored.
    """
    now = frames.materialize(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                             .filter("u > v").distinct())
    state = _sum(now)
    while True:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _stars(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _stars(large)
        now = frames.materialize(small.select("v", "m").union(small.select("u", "m")).toDF("u", "v")
                                 .filter("u > v").distinct())
        before, state = state, _sum(now)
        if state == before:
            return (now.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .union(now.select("v", "v").distinct()))
