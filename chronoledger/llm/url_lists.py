"""URL filter lists that change over time.

A list entry is added on one date and may be removed, or turned into an exception, on another. The
dated entries become validity intervals, and each capture of a page is judged by the entries in
force when it was fetched, so that a corpus can be filtered again later with the same outcome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_OPEN_END = "9999-12-31 00:00:00"


def _host(url: Column) -> Column:
    """Host name in lower case, without user, port and final dot; empty if there is none."""
    authority = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.regexp_replace(F.lower(authority), r"\.$", "")


def _address(url: Column) -> Column:
    """Host and path, by which single pages are listed."""
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    return F.concat(_host(url), F.when(path == "", "/").otherwise(path))


def _listed(pattern: Column) -> Column:
    """A pattern with its host in lower case; paths are case-sensitive."""
    host = F.substring_index(pattern, "/", 1)
    return F.concat(F.lower(host), F.substring(pattern, F.length(host) + 1, F.length(pattern)))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Intervals [valid_from, valid_to) in which a pattern is `block` or `allow`.

    `entries` has pattern (a host name, for it and all its subdomains, or host/path for one page),
    action (`block`, `allow` or `remove`) and listed_at. An entry holds until the pattern's next
    one. Of entries of one instant, `allow` outranks `block`, and both outrank `remove`. Entries
    without pattern, action or date, or with another action, are ignored.
    """
    rank = F.expr("array_position(array('remove', 'block', 'allow'), action)")
    dated = (
        entries.select(_listed(F.col("pattern")).alias("pattern"), "action", F.col("listed_at").cast("timestamp").alias("valid_from"))
        .where(F.col("pattern").isNotNull() & F.col("valid_from").isNotNull() & (rank > 0))
        .groupBy("pattern", "valid_from")
        .agg(F.max_by("action", rank).alias("action"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("pattern").orderBy("valid_from"))
    return dated.withColumn("valid_to", F.coalesce(following, F.lit(_OPEN_END).cast("timestamp"))).where("action <> 'remove'")


def judged_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture with the list entry that decides on it, as of the time it was fetched.

    `captures` has page_id, url and fetched_at. Of the entries in force, the longest pattern
    decides: a page before its host, a subdomain before its domain. Captures without a url, a host
    or a fetch time match nothing and stay. Repeated captures each keep their row. Other columns
    are ignored. Returns page_id, url, fetched_at, pattern (null if none applies) and blocked.
    """
    host = _host(F.col("url"))
    labels = F.split(host, r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    patterns = F.when(host != "", F.array_distinct(F.concat(F.array(_address(F.col("url"))), suffixes)))
    rows = captures.select("page_id", "url", F.col("fetched_at").cast("timestamp").alias("fetched_at")).withColumn(
        "patterns", patterns
    )
    counted = rows.groupBy("page_id", "url", "fetched_at").agg(F.count("*").alias("copies"), F.first("patterns").alias("patterns"))
    probes = counted.select("page_id", "url", "fetched_at", "copies", F.explode_outer("patterns").alias("probe"))
    intervals = validity_intervals(entries)
    in_force = (
        (F.col("probe") == F.col("pattern"))
        & (F.col("fetched_at") >= F.col("valid_from"))
        & (F.col("fetched_at") < F.col("valid_to"))
    )
    return (
        probes.join(intervals, in_force, "left")
        .groupBy("page_id", "url", "fetched_at")
        .agg(
            F.first("copies").alias("copies"),
            F.max(F.when(F.col("pattern").isNotNull(), F.struct(F.length("pattern"), "pattern", "action"))).alias("best"),
        )
        .select(
            "page_id",
            "url",
            "fetched_at",
            F.col("best.pattern").alias("pattern"),
            F.coalesce(F.col("best.action") == "block", F.lit(False)).alias("blocked"),
            F.explode(F.expr("sequence(1L, copies)")).alias("copy"),
        )
        .drop("copy")
    )
