"""Calendar dimension: one row per day with ISO week, weekend flags and fiscal year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import FISCAL_START_MONTH, date_key, fiscal_year, iso_day_of_week, iso_week, is_weekend
from ..schemas import DIM_DATE

# Default span of the dimension.
DEFAULT_START = dt.date(2000, 1, 1)
DEFAULT_END = dt.date(2100, 12, 31)


def date_series(spark: SparkSession, start: dt.date, end: dt.date, name: str = "date_actual") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included (none if ``end < start``)."""
    days = (end - start).days + 1
    return spark.range(max(days, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def days_between(bounds: DataFrame, lo: str = "lo", hi: str = "hi", name: str = "date_actual") -> DataFrame:
    """One row per day between the dates of a one-row DataFrame ``bounds`` (derived data)."""
    return bounds.select(F.explode(F.sequence(F.col(lo), F.col(hi))).alias(name)).where(F.col(lo) <= F.col(hi))


def calendar_attributes(dates: DataFrame, col: str = "date_actual",
                        fiscal_start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """The dimension's columns for each date of ``dates``."""
    d: Column = F.col(col)
    weekend = is_weekend(d)
    return dates.select(
        date_key(d).alias("date_key"),
        d.alias("date_actual"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        iso_week(d).alias("week"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        iso_day_of_week(d).alias("day_of_week"),
        (~weekend).alias("is_weekday"),
        weekend.alias("is_holiday"),
        fiscal_year(d, fiscal_start_month).alias("fiscal_year"),
    )


def date_dimension(spark: SparkSession, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END,
                   fiscal_start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """The calendar dimension from ``start`` to ``end`` with its declared schema."""
    dates = date_series(spark, start, end)
    return calendar_attributes(dates, fiscal_start_month=fiscal_start_month).to(DIM_DATE)
