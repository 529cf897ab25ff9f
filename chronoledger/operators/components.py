"""Connected components of a large graph, in few rounds even for long chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the integer edges ``(a, b)``; a component is its smallest node.

    Every node points to a node of its component that is no greater. In each round a node, and the one
    it points to, take over the least pointer that the neighbours' pointers lead to. Paths of
    pointers halve from round to round, so rounds grow with the logarithm of the longest chain. All
    steps are joins and partial aggregations over at most two rows per edge.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = both.checkpoint(eager=True)
    state = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("low")).checkpoint(eager=True)
    total = None
    while True:
        # Pointers only ever fall, so an equal sum means that none has changed.
        now = state.agg(F.sum(F.col("low").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return state.select("node", F.col("low").alias("component"))
        total = now
        ahead = state.select(F.col("node").alias("low"), F.col("low").alias("next"))
        two_steps = state.join(ahead, "low")
        beside = (
            both.join(two_steps.select(F.col("node").alias("b"), "next"), "b").groupBy("a").agg(F.min("next").alias("next"))
        )
        hooks = beside.join(state.select(F.col("node").alias("a"), "low"), "a")
        offers = (
            two_steps.select("node", F.col("next").alias("low"))
            .unionByName(hooks.select(F.col("a").alias("node"), F.col("next").alias("low")))
            .unionByName(hooks.select(F.col("low").alias("node"), F.col("next").alias("low")))
        )
        state = state.unionByName(offers).groupBy("node").agg(F.min("low").alias("low")).checkpoint(eager=True)
