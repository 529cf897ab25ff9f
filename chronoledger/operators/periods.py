"""Validity periods in days: where two overlap, and unbroken runs of many."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sequence import asc, day_number, ordered_scan


def overlap(a_from: Column, a_to: Column, b_from: Column, b_to: Column) -> tuple[Column, Column]:
    """First and last day that two closed periods share, both NULL if there is none or a bound is missing."""
    first, last = F.greatest(a_from, b_from), F.least(a_to, b_to)
    known = a_from.isNotNull() & a_to.isNotNull() & b_from.isNotNull() & b_to.isNotNull()
    return F.when(known & (first <= last), first), F.when(known & (first <= last), last)


def numbered_runs(
    periods: DataFrame, keys: list[str], first: str, last: str, key_counts_from: DataFrame | None = None
) -> DataFrame:
    """The unbroken run of days that closed periods belong to: one row ``(*keys, first, last, run)`` per first day.

    Periods that overlap or touch share a run. Bounds must not be NULL, and a period not end before it
    starts. One sweep in order of the first day carries the latest end so far; a period that starts
    more than a day after it begins a new run. Keys with very many periods are swept by several
    tasks; ``key_counts_from`` is a cheaper table to find them in, such as the one that the periods
    come from.
    """
    counts = periods if key_counts_from is None else key_counts_from
    spans = periods.select(*keys, first, last).groupBy(*keys, first).agg(F.max(last).alias(last))
    swept = ordered_scan(
        spans, keys, [asc(first)], day_number(F.col(first)), preceding_max={"_before": F.col(last)}, key_counts_from=counts
    )
    opens = F.coalesce(F.col(first) > F.date_add("_before", 1), F.lit(True))
    return ordered_scan(
        swept.withColumn("_opens", opens.cast("long")).drop("_before"),
        keys, [asc(first)], day_number(F.col(first)), running={"run": F.col("_opens")}, key_counts_from=counts,
    ).drop("_opens")


def merged_periods(
    periods: DataFrame, keys: list[str], first: str, last: str, key_counts_from: DataFrame | None = None
) -> DataFrame:
    """First and last day of every unbroken run of days per key (see :func:`numbered_runs`)."""
    runs = numbered_runs(periods, keys, first, last, key_counts_from)
    return runs.groupBy(*keys, "run").agg(F.min(first).alias(first), F.max(last).alias(last)).drop("run")
