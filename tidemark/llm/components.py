"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialized


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (a, b): one row (node, root) per node.

    Alternating star contraction: every node's larger neighbours, then its smaller ones, are tied to
    the smallest node next to it, until nothing changes; the rounds grow with the logarithm of the
    longest chain. Minima are combined before the shuffle and written before they are joined, so that
    adaptive execution can split the links of a node that has very many. Each step is written to the
    shared work folder.
    """
    both = lambda e: e.select("a", "b").union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = materialized(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct(), "components", "links")
    previous = None
    while True:
        near = both(edges)
        lowest = materialized(near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "components", "lowest")
        large = materialized(near.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")),
                             "components", "large")
        lowest = materialized(large.groupBy("a").agg(F.min("b").alias("low")), "components", "lowest_large")
        small = (large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest.select("a", F.col("low").alias("b"))))
        edges = materialized(small.where("a <> b").distinct(), "components", "round")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == previous:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        previous = state
