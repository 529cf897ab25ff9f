"""Erasure of customers on request, under every key that master links join to them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import MASTER_SOURCE
from .components import connected_components
from .masterkeys import master_links
from .sizing import at_most

KEY = "counterparty_rk"


@dataclass(frozen=True)
class Remaining:
    """What is left of the customer tables."""

    party: DataFrame
    links: DataFrame
    contact: DataFrame


def erased_keys(links: DataFrame, requested: DataFrame, src: str = MASTER_SOURCE) -> DataFrame:
    """The requested customer keys and all that links of the master source join to them.

    Links count in both directions and through any number of steps; a NULL master joins nothing.
    ``requested`` has one column of keys, NULLs and repeats allowed.
    """
    asked = requested.toDF(KEY).where(F.col(KEY).isNotNull()).distinct()
    edges = master_links(links, src).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    groups = connected_components(edges)
    hit = groups.join(asked, F.col("node") == F.col(KEY), "left_semi").select("component").distinct()
    joined = groups.join(hit, "component", "left_semi").select(F.col("node").alias(KEY))
    return asked.unionByName(joined).distinct()


def erase(party: DataFrame, links: DataFrame, contact: DataFrame, keys: DataFrame) -> Remaining:
    """The tables without the rows of erased keys; links go when either side names one."""
    gone = F.broadcast(keys) if at_most(keys) else keys
    master = gone.select(F.col(KEY).alias("uniq_counterparty_rk"))
    return Remaining(
        party=party.join(gone, KEY, "left_anti").select(party.columns),
        links=links.join(gone, KEY, "left_anti").join(master, "uniq_counterparty_rk", "left_anti").select(links.columns),
        contact=contact.join(gone, KEY, "left_anti").select(contact.columns),
    )
