"""Analyses of orders' lives, from the change log and the chained history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import fiscal_year
from ..functions.timestamps import epoch_micros, epoch_ntz, open_ts, seconds_between
from ..schemas import LOG_COLS
from .calendar import calendar_attributes, days_between
from .history import KEY, capture_order, distinct_changes
from .sequence import order_struct, ordered_scan

FINAL_STATUSES = ["delivered", "cancellation"]


def closed_durations(chained: DataFrame) -> DataFrame:
    """Closed, non-deleted versions with ``seconds`` = end - start."""
    closed = chained.where((F.col("operation_cd") != "D") & (F.col("valid_to_dttm") != open_ts()))
    return closed.select("status_nm", seconds_between("valid_from_dttm", "valid_to_dttm").alias("seconds"))


def status_durations(chained: DataFrame) -> DataFrame:
    """Versions, total and mean seconds per status over closed, non-deleted versions."""
    return closed_durations(chained).groupBy("status_nm").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("seconds").cast("double").alias("total_seconds"),
        (F.sum("seconds") / F.count(F.lit(1))).cast("double").alias("mean_seconds"),
    )


def status_duration_quantiles(chained: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of closed durations per status.

    ``percentile_approx`` returns observed values within about ``n / accuracy`` ranks of
    the exact ones; its sketches merge map-side, so a dominant status costs no more.
    """
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    return closed_durations(chained).groupBy("status_nm").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "status_nm",
        "n",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def with_next_change(changes: DataFrame, order=None, hot_rows: int | None = None,
                     raw: DataFrame | None = None) -> DataFrame:
    """Distinct changes of non-null keys with the next change's operation, status and capture time.

    ``raw`` (rows before de-duplication) lets hot keys be found from the key column alone.
    """
    order = order or capture_order()
    return ordered_scan(
        changes.where(F.col(KEY).isNotNull()),
        keys=[KEY],
        order=order,
        split_value=epoch_micros(order[0].expr),
        following={
            "next_op": F.col("operation_cd"),
            "next_status": F.col("status_nm"),
            "next_updated": F.col("updated_dttm"),
        },
        hot_rows=hot_rows,
        key_counts_from=raw,
    )


def status_transitions(chained_with_next: DataFrame) -> DataFrame:
    """Counts of status-to-status moves between consecutive non-delete versions."""
    pairs = chained_with_next.where(
        (F.col("operation_cd") != "D") & F.col("next_op").isNotNull() & (F.col("next_op") != "D")
    )
    return pairs.groupBy(F.col("status_nm").alias("from_status"), F.col("next_status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def final_status_violations(with_next: DataFrame) -> DataFrame:
    """Updates captured right after a non-delete change to a final status."""
    bad = with_next.where(
        (F.col("operation_cd") != "D")
        & F.col("status_nm").isin(*FINAL_STATUSES)
        & (F.col("next_op") == "U")
    )
    return bad.select(
        KEY,
        F.col("status_nm").alias("prev_status"),
        F.col("next_status").alias("status_nm"),
        F.col("next_updated").alias("updated_dttm"),
    )


def delivery_times(chained: DataFrame, status: str = "delivered") -> DataFrame:
    """Time from creation to the first version with ``status``, per order instance.

    A reused key starts a new instance, so instances are ``(order_id, create_dttm)``.
    Only non-delete versions with exactly ``status`` count; instances never delivered
    are absent.
    """
    hits = chained.where(
        (F.col("status_nm") == F.lit(status)) & (F.col("operation_cd") != "D") & F.col("create_dttm").isNotNull()
    )
    first = hits.groupBy(KEY, "create_dttm").agg(F.min("valid_from_dttm").alias("delivered_dttm"))
    return first.select(
        KEY, "create_dttm", "delivered_dttm",
        seconds_between(F.col("create_dttm"), F.col("delivered_dttm")).alias("delivery_seconds"),
    )


def stale_open_orders(state: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Live orders not in a final status whose last change took effect over ``days`` days before ``as_of``.

    ``state`` holds each key's last change (six log columns); ``as_of`` is a timestamp
    column or literal. ``age_seconds`` is the time since that change took effect.
    """
    at = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp_ntz")
    since = F.when(F.col("operation_cd") == "D", F.col("updated_dttm")).otherwise(F.col("update_dttm"))
    live = state.where(
        (F.col("operation_cd") != "D")
        & (F.col("status_nm").isNull() | ~F.col("status_nm").isin(*FINAL_STATUSES))
    )
    aged = live.select(
        KEY, "status_nm", since.alias("since_dttm"), seconds_between(since, at).alias("age_seconds")
    )
    return aged.where(F.col("age_seconds") > F.lit(days * 86400))


def lifecycle_summary(log: DataFrame) -> DataFrame:
    """One line per order: first and last capture, changes, deletes and the final change."""
    rows = distinct_changes(log).where(F.col(KEY).isNotNull())
    last = F.max(F.struct(order_struct(capture_order()).alias("o"), "operation_cd", "status_nm"))
    return rows.groupBy(KEY).agg(
        F.min("updated_dttm").alias("first_capture"),
        F.max("updated_dttm").alias("last_capture"),
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("operation_cd") == "D").alias("deletes"),
        last.alias("_last"),
    ).select(
        KEY, "first_capture", "last_capture", "changes", "deletes",
        F.col("_last.operation_cd").alias("last_operation"), F.col("_last.status_nm").alias("last_status"),
    )


def deleted_orders(log: DataFrame) -> DataFrame:
    """Each captured deletion, and whether the key was inserted again afterwards."""
    deletes = distinct_changes(log).where(F.col(KEY).isNotNull() & (F.col("operation_cd") == "D"))
    last_insert = (
        log.where(F.col(KEY).isNotNull() & (F.col("operation_cd") == "I"))
        .groupBy(KEY)
        .agg(F.max("updated_dttm").alias("_last_insert"))
    )
    joined = deletes.join(last_insert, KEY, "left")
    return joined.select(
        KEY,
        "status_nm",
        F.col("update_dttm").alias("last_update_dttm"),
        F.col("updated_dttm").alias("deleted_dttm"),
        F.coalesce(F.col("_last_insert") > F.col("updated_dttm"), F.lit(False)).alias("reinserted"),
    )


def reused_keys(log: DataFrame) -> DataFrame:
    """Keys inserted again after their first delete."""
    rows = log.where(F.col(KEY).isNotNull())
    first_delete = rows.where(F.col("operation_cd") == "D").groupBy(KEY).agg(
        F.min("updated_dttm").alias("first_delete_dttm")
    )
    inserts = rows.where(F.col("operation_cd") == "I").select(KEY, "updated_dttm")
    later = inserts.join(first_delete, KEY).where(F.col("updated_dttm") > F.col("first_delete_dttm"))
    return later.groupBy(KEY, "first_delete_dttm").agg(
        F.min("updated_dttm").alias("reinsert_dttm"),
        F.count_distinct("updated_dttm").alias("reinserts"),
    ).select(KEY, "first_delete_dttm", "reinsert_dttm", "reinserts")


def daily_status_counts(chained: DataFrame, kept_changes: DataFrame) -> DataFrame:
    """Live orders per status at the end of every day spanned by the kept changes.

    Each live version adds +1 on its first day and -1 after its last; per status, the
    running sum over days is the count, and each run of equal counts is expanded to its
    days. Work is proportional to versions plus output rows, not versions times days.
    """
    bounds = kept_changes.agg(
        F.to_date(F.min("updated_dttm")).alias("lo"), F.to_date(F.max("updated_dttm")).alias("hi")
    )
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    live = chained.where(F.col("operation_cd") != "D")
    first_day = F.greatest(F.to_date("valid_from_dttm"), lo)
    last_day = F.least(F.to_date(F.col("valid_to_dttm") - F.expr("INTERVAL 1 DAY")), hi)
    spans = live.select("status_nm", first_day.alias("d0"), last_day.alias("d1")).where(F.col("d0") <= F.col("d1"))
    deltas = spans.select(
        "status_nm",
        F.explode(F.array(
            F.struct(F.col("d0").alias("day"), F.lit(1).alias("delta")),
            F.struct(F.date_add("d1", 1).alias("day"), F.lit(-1).alias("delta")),
        )).alias("e"),
    ).groupBy("status_nm", F.col("e.day").alias("day")).agg(F.sum("e.delta").alias("delta"))
    w = Window.partitionBy("status_nm").orderBy("day")
    runs = deltas.select(
        "status_nm",
        "day",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("orders"),
        F.lead("day").over(w).alias("next_day"),
    ).where(F.col("orders") > 0)
    days = runs.select(
        "status_nm",
        F.explode(F.sequence("day", F.date_sub(F.coalesce("next_day", F.date_add(F.lit(hi), 1)), 1))).alias("day"),
        F.col("orders").cast("long").alias("orders"),
    ).where(F.col("day") <= hi)
    return days.select("day", "status_nm", "orders")


def changes_by_calendar(log: DataFrame) -> DataFrame:
    """Daily change counts per operation with the date dimension's attributes.

    The dimension is generated for the log's own date span and joined to the (small)
    daily counts.
    """
    rows = distinct_changes(log)
    daily = rows.groupBy(F.to_date("updated_dttm").alias("date_actual"), "operation_cd").agg(
        F.count(F.lit(1)).alias("changes")
    )
    span = rows.agg(F.to_date(F.min("updated_dttm")).alias("lo"), F.to_date(F.max("updated_dttm")).alias("hi"))
    dim = calendar_attributes(days_between(span))
    return daily.join(dim, "date_actual", "left").select(
        "date_actual", "operation_cd", "changes", "week", "day_of_week", "is_holiday", "fiscal_year"
    )


def created_by_fiscal_month(log: DataFrame) -> DataFrame:
    """Order creations per fiscal year and calendar month (a reused key's new creation counts)."""
    created = (
        log.where((F.col("operation_cd") == "I") & F.col(KEY).isNotNull() & F.col("create_dttm").isNotNull())
        .select(KEY, "create_dttm")
        .distinct()
    )
    d = F.to_date("create_dttm")
    return created.groupBy(fiscal_year(d).alias("fiscal_year"), F.month(d).cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def change_rate(log: DataFrame, minutes: int = 10) -> DataFrame:
    """Log rows per operation in windows of ``minutes`` aligned to midnight."""
    step = minutes * 60 * 1_000_000
    start_us = F.floor(epoch_micros("updated_dttm") / step) * step
    window_start = epoch_ntz() + F.make_dt_interval(secs=(start_us / 1_000_000).cast("decimal(20,6)"))
    return log.where(F.col("updated_dttm").isNotNull()).groupBy(window_start.alias("window_start"), "operation_cd").agg(
        F.count(F.lit(1)).alias("changes")
    )


def approx_orders_per_day(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct orders changed per capture day (HyperLogLog++ sketches)."""
    return (
        log.where(F.col(KEY).isNotNull())
        .groupBy(F.to_date("updated_dttm").alias("day"))
        .agg(F.approx_count_distinct(KEY, rsd).cast("double").alias("approx_orders"))
    )


def outcomes_by_fiscal_month(*sources: DataFrame) -> DataFrame:
    """What became of the orders created in each fiscal month, over the rows of all logs and histories.

    An order is a key with its creation time, so a reused key is a new order. ``unfinished`` orders were
    neither delivered, nor cancelled, nor deleted; the other counts may share an order.
    """
    rows = sources[0].select(*LOG_COLS)
    for other in sources[1:]:
        rows = rows.unionByName(other.select(*LOG_COLS))
    ever = lambda test: F.bool_or(F.coalesce(test, F.lit(False)))
    orders = rows.where(F.col("order_id").isNotNull() & F.col("create_dttm").isNotNull()).groupBy("order_id", "create_dttm").agg(
        ever(F.col("status_nm") == "delivered").alias("delivered"),
        ever(F.col("status_nm") == "cancellation").alias("cancelled"),
        ever(F.col("operation_cd") == "D").alias("deleted"),
    )
    ends = ["delivered", "cancelled", "deleted"]
    none = ~(F.col("delivered") | F.col("cancelled") | F.col("deleted"))
    return orders.groupBy(fiscal_year("create_dttm").alias("fiscal_year"), F.month("create_dttm").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), *[F.count_if(F.col(c)).alias(c) for c in ends], F.count_if(none).alias("unfinished")
    )
