"""Calendar attributes of a date.

Weeks are ISO 8601 weeks paired with the calendar year, days of week run from Monday 1
to Sunday 7, "holiday" means Saturday or Sunday, and the fiscal year runs from April to
March and is named for the year it ends in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .timestamps import col_of

# Month in which a fiscal year starts (April).
FISCAL_START_MONTH = 4


def date_key(d: Column | str) -> Column:
    """``yyyymmdd`` as an integer."""
    d = col_of(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_week(d: Column | str) -> Column:
    return F.weekofyear(col_of(d)).cast("int")


def iso_day_of_week(d: Column | str) -> Column:
    """Monday 1 to Sunday 7 (``weekday`` counts from Monday 0)."""
    return (F.weekday(col_of(d)) + 1).cast("int")


def is_weekend(d: Column | str) -> Column:
    return F.weekday(col_of(d)) >= 5


def fiscal_year(d: Column | str, start_month: int = FISCAL_START_MONTH) -> Column:
    """Year in which the fiscal year containing ``d`` ends.

    Shifting the date forward by ``(13 - start_month) % 12`` months moves the fiscal
    start month into January, so the shifted calendar year is the fiscal year.
    """
    shift = (13 - start_month) % 12
    return F.year(F.add_months(col_of(d), shift)).cast("int")
