"""Connected components of a graph of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Every node hands its neighbours its smallest neighbour, first the larger ones and then the
    smaller ones, until only stars around the smallest nodes are left. That takes a number of steps
    that grows with the logarithm of the longest chain. A node with many links is a skewed join key,
    which Spark splits; its minimum is combined before the shuffle.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
                   .where("node > low").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("m")).select("node", F.least("node", "m").alias("m"))
        edges = (both.where("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("m").alias("low"))
                 .distinct())
        least = edges.groupBy("node").agg(F.min("low").alias("m"))
        joined = edges.join(least, "node")
        edges = stored(joined.select("node", F.col("m").alias("low"))
                       .union(joined.where("low > m").select("low", "m")).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select("node", F.col("low").alias("component")).union(edges.select("low", "low").distinct())
