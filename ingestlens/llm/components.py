"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestlens.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for links ``a, b``; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest one, then its smaller neighbours.  Links turn
    into stars within a logarithmic number of rounds, and no step gathers the
    neighbours of a node: each needs only their minimum.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct())
    before = None
    while True:
        # Larger neighbours of every node to its smallest neighbour (or itself).
        both = links.union(links.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        large = (both.where("other > node").join(least, "node")
                 .select(F.col("other").alias("a"), F.least("node", "least").alias("b")).distinct())
        large = cut_lineage(large)
        # Smaller neighbours, and the node itself, to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        links = cut_lineage(small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                            .union(least.select("a", F.col("least").alias("b"))).distinct())
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b"), F.col("b")).distinct())
