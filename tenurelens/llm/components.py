"""Connected components of a link table, by alternating star contraction.

Every round replaces links by links to the smallest neighbour, first over all
neighbours and then over the smaller ones, until the links form stars.  Each
round is two shuffles of the link table, and the number of rounds grows with
the logarithm of the longest chain, not with its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurelens.llm.working import discard, stored


def _to_smallest(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link the neighbours of each node, and the node, to the smallest of them."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = links.where("a > b") if smaller_only else both
    smallest = around.groupBy("a").agg(F.min("b").alias("m")) \
        .withColumn("m", F.least("a", "m"))
    moved = around.join(smallest, "a")
    if smaller_only:
        pairs = moved.select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .unionByName(smallest.select("a", F.col("m").alias("b")))
    else:
        pairs = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .unionByName(smallest.select("a", F.col("m").alias("b")))
    return pairs.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node and the smallest node it can reach.

    `links` has two columns a and b of one orderable type; order, repeats and
    links of a node to itself do not matter, and links with a null end are
    ignored.  Nodes without links do not appear.  Returns (node, component).
    """
    current = stored(links.where("a <> b")
                     .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def fingerprint(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    seen = fingerprint(current)
    while seen[0]:
        earlier, current = current, stored(_to_smallest(_to_smallest(current, False), True))
        discard(earlier)
        now = fingerprint(current)
        if now == seen:
            break
        seen = now
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
