"""Connected components of a graph that lives in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundweave.session import store_step


def connected_components(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node that has a link; component is its smallest node.

    Alternates two star steps until nothing changes: every node points its larger
    neighbours at its smallest one, then points its smaller neighbours there too.  Chains
    halve each time, so the number of steps grows with the logarithm of the longest chain.
    The smallest neighbour is a combined aggregate and reaches the links through a join,
    so a node that holds most of the links is never gathered in one place.  Each step is
    written to the shared folder, which also cuts the lineage.  Links to NULL and from a
    node to itself are ignored.
    """
    spark = links.sparkSession
    edges = (links.select(F.greatest(src, dst).alias("hi"), F.least(src, dst).alias("lo"))
             .where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col("hi") != F.col("lo")))
             .distinct())
    edges, before = store_step(edges, "components"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        edges = store_step(_small_star(_large_star(edges)), "components")
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
        edges.select(F.col("lo").alias("node"), F.col("hi").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("hi"), F.col("least").alias("lo")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    others = (edges.join(least, "hi").where("lo != least")
              .select(F.col("lo").alias("hi"), F.col("least").alias("lo")))
    return others.unionByName(least.withColumnRenamed("least", "lo")).distinct()
