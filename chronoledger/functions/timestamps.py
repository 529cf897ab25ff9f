"""Timestamp expressions that do not depend on the session time zone.

Warehouse timestamps carry no zone (``timestamp_ntz``). Epoch arithmetic is done by
subtracting the epoch as an NTZ literal, which yields an exact day-time interval.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import OPEN_TS



def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a ``timestamp_ntz`` literal."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds_decimal(ts: Column | str) -> Column:
    """Exact seconds since 1970-01-01 00:00:00 as ``decimal(20,6)``; NULL stays NULL."""
    return (col_of(ts) - epoch_ntz()).cast("decimal(20,6)")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch as a long."""
    return (epoch_seconds_decimal(ts) * F.lit(1_000_000)).cast("long")


def epoch_text(ts: Column | str) -> Column:
    """Epoch seconds as plain decimal text: no exponent, no trailing fractional zeros or point.

    ``2023-05-18 10:00:00`` gives ``1684404000`` and ``...:00.12`` gives ``1684404000.12``.
    """
    return F.regexp_replace(epoch_seconds_decimal(ts).cast("string"), r"\.?0+$", "")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as a double, microseconds kept as the fraction."""
    return (epoch_seconds_decimal(end) - epoch_seconds_decimal(start)).cast("double")


def open_ts() -> Column:
    """The upper bound of an open version."""
    return F.lit(OPEN_TS).cast("timestamp_ntz")


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or ISO text."""
    return F.lit(value).cast("timestamp_ntz")
