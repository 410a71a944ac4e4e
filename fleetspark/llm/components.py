"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (two columns a, b of one
    orderable type); the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Links turn into
    stars around the smallest node in a number of rounds that grows with the
    logarithm of the graph's size. Each round is checkpointed, so a lost executor
    costs no more than the round it was in."""
    edges = (links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
             .filter("node != low").distinct().checkpoint())
    before = None
    while True:
        both = edges.union(edges.select("low", "node"))
        lowest = both.groupBy("node").agg(F.min("low").alias("lowest"))
        lowest = lowest.select("node", F.least("node", "lowest").alias("lowest"))
        large = both.filter("low > node").join(lowest, "node").select(F.col("low").alias("node"), F.col("lowest").alias("low")).distinct()
        nearest = large.groupBy("node").agg(F.min("low").alias("lowest"))
        small = large.join(nearest, "node").select(
            F.explode(F.array(F.struct("node", F.col("lowest").alias("low")), F.struct(F.col("low").alias("node"), F.col("lowest").alias("low")))).alias("e"))
        edges = small.select("e.*").filter("node != low").distinct().checkpoint()
        after = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, low))")).first()
        if after == before:
            break
        before = after
    return edges.select("node", F.col("low").alias("component")).union(edges.select("low", "low").distinct())
