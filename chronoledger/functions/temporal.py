"""Point-in-time tests on effective-dated rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_at(at, from_col: str = "effective_from_date", to_col: str = "effective_to_date", closed: str = "both") -> Column:
    """True when ``at`` lies in the row's validity; a NULL bound makes it NULL, which a
    filter treats as false. Plain comparisons so that Parquet scans can skip row groups.

    ``closed="both"`` reads ``[from, to]`` (effective-dated inputs);
    ``closed="left"`` reads ``[from, to)`` (versions of the order history).
    """
    at_col = at if isinstance(at, Column) else F.lit(at)
    lo, hi = F.col(from_col), F.col(to_col)
    if closed == "both":
        cond = (lo <= at_col) & (at_col <= hi)
    elif closed == "left":
        cond = (lo <= at_col) & (at_col < hi)
    else:
        raise ValueError(f"unknown interval closure {closed!r}")
    return cond
