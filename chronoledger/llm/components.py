"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoledger.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b), a component being its smallest node.

    Large-star and small-star steps alternate: each node links its neighbours to the smallest one
    it sees, until every component is a star. The number of edges never grows, and the number of
    rounds with the logarithm of the longest path, not with its length.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = stored(
            links.join(least, "a")
            .select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
            .distinct(),
            "component-links",
        )
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = now
