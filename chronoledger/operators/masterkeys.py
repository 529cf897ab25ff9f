"""Master-key links between customers: conflicts and transitive resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import MASTER_SOURCE
from ..functions.temporal import valid_at


def master_links(links: DataFrame, src: str = MASTER_SOURCE) -> DataFrame:
    """Distinct edges ``src -> dst`` of the master source, without self-links and NULL masters."""
    return (
        links.where(
            (F.col("src_cd") == F.lit(src))
            & F.col("uniq_counterparty_rk").isNotNull()
            & (F.col("uniq_counterparty_rk") != F.col("counterparty_rk"))
        )
        .select(F.col("counterparty_rk").alias("src"), F.col("uniq_counterparty_rk").alias("dst"))
        .distinct()
    )


def master_key_conflicts(links: DataFrame, src: str = MASTER_SOURCE) -> DataFrame:
    """Customers with two or more master-source link rows, and how many distinct masters."""
    return (
        links.where(F.col("src_cd") == F.lit(src))
        .groupBy("counterparty_rk")
        .agg(
            F.count(F.lit(1)).alias("link_rows"),
            F.count_distinct("uniq_counterparty_rk").alias("masters"),
        )
        .where(F.col("link_rows") >= 2)
    )


def party_version_conflicts(party: DataFrame, as_of) -> DataFrame:
    """Customers with more than one version in force at ``as_of``."""
    return (
        party.where(valid_at(as_of))
        .groupBy("counterparty_rk")
        .agg(F.count(F.lit(1)).alias("versions"), F.count_distinct("src_cd").alias("sources"))
        .where(F.col("versions") >= 2)
    )


def _ends_of_runs(single: DataFrame) -> DataFrame:
    """Where runs of single links lead: ``(key, end, hops, endless)`` for every key of ``(key, end, hops)``.

    Every key jumps as far as the key it points to has jumped already, so the jumps double from round to
    round. Runs that end in a circle never leave ``single``; they are ``endless``.
    """
    state, going = single.checkpoint(eager=True), None
    while True:
        ahead = state.select(F.col("key").alias("end"), F.col("end").alias("_far"), F.col("hops").alias("_more"))
        state = state.select("key", "end", "hops").join(ahead, "end", "left").select(
            "key",
            F.coalesce("_far", "end").alias("end"),
            (F.col("hops") + F.coalesce("_more", F.lit(0))).alias("hops"),
            F.col("_far").isNotNull().alias("endless"),
        ).checkpoint(eager=True)
        # Keys lie at all distances up to the longest run. Once a doubled jump brings no key to an end, none will.
        now = state.where("endless").count()
        if now in (0, going):
            return state
        going = now


def resolve_transitive(links: DataFrame, src: str = MASTER_SOURCE) -> DataFrame:
    """Final master key of every linked customer, following master-source links through chains.

    ``status`` is ``cycle`` when a reachable key (itself included) lies on a cycle,
    ``ambiguous`` when more than one reachable key has no outgoing link, else ``resolved``
    with that key as ``master_rk`` and the least number of links to it as ``hops``.

    One row is kept per key or link, never one per reachable pair. Keys with a single link first jump
    to the end of their run, in rounds that grow with the logarithm of its length. Keys with
    several links are then decided from the ends backwards, each once all that it links to is
    decided. What can never be decided leads into a cycle.
    """
    edges = master_links(links, src).checkpoint(eager=True)
    degrees = edges.groupBy(F.col("src").alias("key")).agg(F.count(F.lit(1)).alias("n"), F.min("dst").alias("end"))
    runs = _ends_of_runs(degrees.where("n = 1").select("key", "end", F.lit(1).cast("long").alias("hops")))
    forks = degrees.where("n > 1").select("key")
    # Links of keys with several, each led on to the end of the run that it enters.
    entered = runs.select(F.col("key").alias("dst"), F.col("end").alias("_end"), F.col("hops").alias("_more"), "endless")
    open_links = (
        edges.join(forks, F.col("src") == F.col("key"), "left_semi")
        .join(entered, "dst", "left")
        .groupBy(F.col("src").alias("key"), F.coalesce("_end", "dst").alias("end"))
        .agg(F.min(F.coalesce("_more", F.lit(0)) + 1).alias("hops"), F.bool_or(F.coalesce("endless", F.lit(False))).alias("endless"))
        .checkpoint(eager=True)
    )
    # Ends without links of their own are decided: they are their own master.
    ends = runs.select("end", "endless").unionByName(open_links.select("end", "endless")).where("not endless")
    decided = (
        ends.select(F.col("end").alias("key")).distinct().join(forks, "key", "left_anti")
        .select("key", F.col("key").alias("master_rk"), F.lit(0).cast("long").alias("hops"))
        .checkpoint(eager=True)
    )
    while True:
        known = decided.select(F.col("key").alias("end"), F.col("master_rk"), F.col("hops").alias("_more"), F.lit(True).alias("_known"))
        one_master = (F.count("master_rk") == F.count(F.lit(1))) & (F.min("master_rk") == F.max("master_rk"))
        new = (
            open_links.join(known, "end", "left")
            .groupBy("key")
            .agg(
                F.bool_and(F.col("_known").isNotNull() & ~F.col("endless")).alias("_all"),
                F.when(one_master, F.min("master_rk")).alias("master_rk"),
                F.when(one_master, F.min(F.col("hops") + F.col("_more"))).alias("hops"),
            )
            .where("_all")
            .drop("_all")
            .checkpoint(eager=True)
        )
        if new.isEmpty():
            break
        decided = decided.unionByName(new)
        open_links = open_links.join(new.select("key"), "key", "left_anti").checkpoint(eager=True)
    final = decided.select(F.col("key").alias("end"), "master_rk", F.col("hops").alias("_more"), F.lit(True).alias("_known"))
    on_runs = runs.join(final, "end", "left").select(
        "key", "master_rk", (F.col("hops") + F.col("_more")).alias("hops"), (F.col("_known").isNotNull() & ~F.col("endless")).alias("_known")
    )
    at_forks = forks.join(decided.withColumn("_known", F.lit(True)), "key", "left").select(
        "key", "master_rk", "hops", F.col("_known").isNotNull().alias("_known")
    )
    status = F.when(~F.col("_known"), "cycle").when(F.col("master_rk").isNull(), "ambiguous").otherwise("resolved")
    resolved = status == "resolved"
    return on_runs.unionByName(at_forks).select(
        F.col("key").alias("counterparty_rk"),
        F.when(resolved, F.col("master_rk")).alias("master_rk"),
        F.when(resolved, F.col("hops")).cast("int").alias("hops"),
        status.alias("status"),
    )
