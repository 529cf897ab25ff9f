"""The customer dimension: one type per customer and day, from versions that overlap.

Both customers and type names are effective-dated, and several versions may hold on one day. The
one that started last counts. Of versions that start on the same day only one can ever count, so
repeats are reduced to one row per key and start day before anything is gathered: what a key
brings to a task is bounded by the calendar, not by its number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import MASTER_SOURCE
from .sizing import broadcast_if_small

FROM, TO = "effective_from_date", "effective_to_date"


def _latest_started(versions: DataFrame, key: str, value: str) -> DataFrame:
    """Per key, its versions by start day as an array of (first, last, value).

    Of those with one start day, the longest stays; then the smallest value, NULL last.
    """
    choice = F.struct((-F.unix_date(TO)).alias("rank"), F.col(value).isNull().alias("missing"), F.col(value).alias("value"))
    one = versions.where(F.col(FROM) <= F.col(TO)).groupBy(key, F.col(FROM).alias("first")).agg(F.min(choice).alias("best"))
    version = F.struct("first", F.date_from_unix_date(-F.col("best.rank")).alias("last"), F.col("best.value").alias("value"))
    return one.groupBy(key).agg(F.sort_array(F.collect_list(version)).alias("versions"))


def _edges(versions: Column) -> Column:
    """Days on which another version may begin to count."""
    return F.concat(
        F.transform(versions, lambda v: v["first"]), F.transform(versions, lambda v: F.date_add(v["last"], 1))
    )


def _by_day(versions: Column, starts: Column, end: Column) -> Column:
    """For the days from each start to the next (the last one: to `end`), the version that counts, or NULL."""
    starts = F.array_sort(F.array_distinct(starts))
    return F.transform(
        starts,
        lambda day, i: F.struct(
            day.alias("valid_from"),
            F.coalesce(F.date_sub(F.get(starts, i + 1), 1), end).alias("valid_to"),
            F.try_element_at(F.filter(versions, lambda v: (v["first"] <= day) & (v["last"] >= day)), F.lit(-1)).alias("version"),
        ),
    )


def customer_dimension(party: DataFrame, type_dict: DataFrame, src: str = MASTER_SOURCE) -> DataFrame:
    """Each customer's type code and name by period, without overlaps.

    A row is the longest run of days with the same code and name. Days without a valid version are
    in no row; a code without a name on a day has a NULL name. Versions with a NULL bound, or an
    end before their start, never hold.
    """
    key, code, name = "counterparty_rk", "counterparty_type_cd", "counterparty_type_desc"
    versions = F.col("versions")
    typed = (
        _latest_started(party.where(F.col("src_cd") == F.lit(src)), key, code)
        .select(key, F.explode(_by_day(versions, _edges(versions), F.lit(None).cast("date"))).alias("p"))
        .where("p.version is not null")
        .select(key, "p.valid_from", "p.valid_to", F.col("p.version.value").alias(code))
    )
    names = broadcast_if_small(_latest_started(type_dict, code, name))
    inside = F.filter(_edges(F.coalesce(versions, F.array())), lambda day: (day > F.col("valid_from")) & (day <= F.col("valid_to")))
    named = typed.join(names, code, "left").select(
        key, code, F.explode(_by_day(versions, F.concat(F.array("valid_from"), inside), F.col("valid_to"))).alias("p")
    ).select(key, "p.valid_from", "p.valid_to", code, F.col("p.version.value").alias(name))

    by_day = Window.partitionBy(key).orderBy("valid_from")
    before = F.lag(F.struct(F.date_add("valid_to", 1).alias("next"), code, name)).over(by_day)
    goes_on = before.eqNullSafe(F.struct(F.col("valid_from").alias("next"), code, name))
    return (
        named.withColumn("_opens", (~goes_on).cast("int"))
        .withColumn("_run", F.sum("_opens").over(by_day))
        .groupBy(key, "_run")
        .agg(F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"),
             F.first(code).alias(code), F.first(name).alias(name))
        .drop("_run")
    )
