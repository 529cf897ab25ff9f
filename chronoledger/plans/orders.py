"""Order-history jobs over a tables folder.

Each job takes a Spark session and a folder holding the warehouse tables as
``<table>.parquet`` (``order_data``, ``order_data_changes``, ``order_data_hist``), reads
them with their declared schemas and returns a DataFrame. Jobs that maintain tables
(loads, replays, ingest) write under the session's shared checkpoint folder unless
given an output folder, publish complete versions only, and return the published table.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampNTZType

from ..functions.fingerprint import with_row_hash
from ..functions.timestamps import epoch_text as epoch_text_expr
from ..operators import changes as C
from ..operators import history as H
from ..operators import lifecycle as LC
from ..operators import quality as Q
from ..operators.calendar import calendar_attributes, days_between
from ..operators.sizing import broadcast_if_small
from ..schemas import DIM_DATE, HIST_COLS, LOG_COLS, ORDER_COLS, ORDER_DATA_CHANGES, ORDER_DATA_HIST, ORDER_DATA_STAGE
from ..session import work_path
from ..sources import versioned
from ..sources.constraints import ConstraintViolation, write_checked
from ..sources.ledger import TableSet
from ..sources.tables import load, read_current, reload_table

# Instants used by the stand-in mutations and point-in-time reads.
MUTATION_AT = dt.datetime(2023, 8, 18, 0, 0, 0)
SNAPSHOT_AT = dt.datetime(2023, 7, 1, 0, 0, 0)
DIFF_AFTER = dt.datetime(2023, 8, 1, 0, 0, 0)

_log_messages = logging.getLogger(__name__)


def _log(spark: SparkSession, d: str) -> DataFrame:
    return load(spark, d, "order_data_changes")


def _hist(spark: SparkSession, d: str) -> DataFrame:
    return load(spark, d, "order_data_hist")


def _orders(spark: SparkSession, d: str) -> DataFrame:
    return load(spark, d, "order_data")


# --- fingerprints and staging -------------------------------------------------------


def row_hash(spark: SparkSession, d: str) -> DataFrame:
    """Every log row with its stored fingerprint."""
    return with_row_hash(_log(spark, d).select(*LOG_COLS))


def epoch_text(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct log timestamp with its epoch-seconds text."""
    log = _log(spark, d)
    ts = log.select(
        F.explode(F.array("create_dttm", "update_dttm", "updated_dttm")).alias("ts")
    ).where(F.col("ts").isNotNull()).distinct()
    return ts.select("ts", epoch_text_expr("ts").alias("epoch_text"))


def stage_changes(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Stage the log rows history has not seen, with fingerprints.

    The stage table ``<out>/stage`` is truncated and reloaded with them (a new complete
    version replaces its content), and returned.
    """
    stage_dir = f"{_work(spark, 'stage_changes', out_dir)}/stage"
    reload_table(H.stage_changes(_log(spark, d), _hist(spark, d)), stage_dir, ORDER_DATA_STAGE)
    return read_current(spark, stage_dir, ORDER_DATA_STAGE)


def open_versions(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct change as an open version (deletes as tombstones)."""
    return H.open_versions(H.distinct_changes(_log(spark, d)))


def latest_versions(spark: SparkSession, d: str) -> DataFrame:
    """Each order's latest history versions, ties kept."""
    return H.latest_versions(_hist(spark, d))


def close_versions(spark: SparkSession, d: str) -> DataFrame:
    """History with the latest versions of touched orders closed (first half of the merge)."""
    log, hist = _log(spark, d), _hist(spark, d)
    return H.close_versions(hist, H.stage_changes(log, hist))


# --- scheduled loads ----------------------------------------------------------------


def _work(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or work_path(spark, name, fresh=True)


def _keep_rejected(rejected: DataFrame, out: str) -> None:
    n = versioned.add_unseen(rejected.select(*LOG_COLS), f"{out}/rejected")
    if n:
        _log_messages.warning("%d changes have no key or effective time and are kept in %s/rejected", n, out)


def order_history_load(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """One scheduled load with the close-append merge rules.

    Stages unseen log rows into ``<out>/stage`` (truncate and reload), merges them into the
    history and publishes the result as a new version of ``<out>/order_data_hist``, which
    rewrites only buckets of orders with staged rows. The previous version stays readable until
    the new one is complete; a rerun stages nothing new and so changes nothing.
    """
    out = _work(spark, "order_history_load", out_dir)
    hist_dir = f"{out}/order_data_hist"
    first = versioned.latest_version(spark, hist_dir) is None
    current = _hist(spark, d) if first else versioned.read_latest(spark, hist_dir, ORDER_DATA_HIST)
    log = _log(spark, d)
    reload_table(H.stage_changes(log, current), f"{out}/stage", ORDER_DATA_STAGE)
    stage = read_current(spark, f"{out}/stage", ORDER_DATA_STAGE)
    if first:
        width = versioned.bucket_width(H.raw_keys(log, current), H.KEY)
        versioned.publish_buckets(H.merge_close_append(current, stage), hist_dir, ORDER_DATA_HIST, H.KEY, width)
    elif not stage.isEmpty():
        _merge_buckets(hist_dir, stage, H.merge_close_append)
    return versioned.read_latest(spark, hist_dir, ORDER_DATA_HIST)


def _merge_buckets(hist_dir: str, stage: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Merge staged rows into a history kept in buckets; buckets without staged keys keep their files."""
    touched = versioned.touched_buckets(stage, hist_dir, H.KEY)
    part = versioned.read_latest(stage.sparkSession, hist_dir, ORDER_DATA_HIST, touched)
    versioned.publish_buckets(merge(part, stage), hist_dir, ORDER_DATA_HIST, H.KEY, replaced=touched)


def order_history_load_chained(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """A load that rebuilds gap-free, non-overlapping versions from everything seen.

    The first run chains log and starting history together (the starting history may
    follow other rules) and publishes the result as a version of ``<out>/order_data_hist``;
    rows it cannot place (NULL key or effective time) are kept, once each, in the versioned
    table ``<out>/rejected``, and the log says how many are new.
    Later runs stage only the log rows the published chain has not seen and re-chain just
    the keys they touch, which gives the same rows and rewrites only these keys' buckets. A rerun with nothing new publishes
    nothing.
    """
    out = _work(spark, "order_history_load_chained", out_dir)
    hist_dir = f"{out}/order_data_hist"
    log = _log(spark, d)
    if versioned.latest_version(spark, hist_dir) is None:
        base = _hist(spark, d)
        valid, rejected = H.split_rejected(H.distinct_changes(log, base))
        _keep_rejected(rejected, out)
        raw = H.raw_keys(log, base)
        width = versioned.bucket_width(raw, H.KEY)
        versioned.publish_buckets(H.chain_versions(valid, raw=raw), hist_dir, ORDER_DATA_HIST, H.KEY, width)
    else:
        current = versioned.read_latest(spark, hist_dir, ORDER_DATA_HIST)
        stage = H.unseen_changes(log, current).checkpoint(eager=True)
        valid, rejected = H.split_rejected(stage)
        _keep_rejected(rejected, out)
        if not valid.isEmpty():
            _merge_buckets(hist_dir, valid, H.merge_chained)
    return versioned.read_latest(spark, hist_dir, ORDER_DATA_HIST)


def order_history_partition_rewrite(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """A load for histories too large to rewrite: only orders with new changes are rebuilt.

    The first run takes the loaded history over as it is, in buckets of orders, as the first version
    of ``<out>/order_data_hist``. Every run, the first included, then stages the log rows that the
    history has not seen, chains the versions of their orders anew and publishes a version in which
    only these orders' buckets have new files. Orders without new changes keep their rows, repeats
    included. Staged rows without a key or effective time, and history rows that rebuilt orders
    lose for the same reason, are kept once each in ``<out>/rejected``. A rerun changes nothing, and
    so does a run that stopped before its version was complete.
    """
    out = _work(spark, "order_history_partition_rewrite", out_dir)
    hist_dir = f"{out}/order_data_hist"
    log = _log(spark, d)
    if versioned.latest_version(spark, hist_dir) is None:
        base = _hist(spark, d)
        versioned.publish_buckets(base, hist_dir, ORDER_DATA_HIST, H.KEY, versioned.bucket_width(H.raw_keys(log, base), H.KEY))
    # An equal history row lies in the same bucket, so buckets that the log does not touch are not even read.
    seen = versioned.read_latest(spark, hist_dir, ORDER_DATA_HIST, versioned.touched_buckets(log, hist_dir, H.KEY))
    valid, rejected = H.split_rejected(H.unseen_changes(log, seen).checkpoint(eager=True))
    _, lost = H.split_rejected(H.log_rows(seen).join(valid.select(H.KEY).distinct(), H.KEY, "left_semi"))
    _keep_rejected(rejected.unionByName(lost).distinct(), out)
    if not valid.isEmpty():
        _merge_buckets(hist_dir, valid, H.merge_chained)
    return versioned.read_latest(spark, hist_dir, ORDER_DATA_HIST)


def replay_daily_loads(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Replay the log one capture day at a time with the close-append merge, as daily loads.

    Each day stages that day's unseen rows against the current history and merges them;
    the day's history is published before the next day starts, and the next day reads it
    back, so the plan never grows with the number of days.
    """
    out = _work(spark, "replay_daily_loads", out_dir)
    hist_dir = f"{out}/order_data_hist"
    log = _log(spark, d).withColumn("_day", F.to_date("updated_dttm"))
    days = [r[0] for r in log.select("_day").distinct().orderBy("_day").collect()]
    current = _hist(spark, d)
    for day in days:
        todays = log.where(F.col("_day") == F.lit(day)).select(*LOG_COLS)
        merged = H.merge_close_append(current, H.stage_changes(todays, current))
        path = versioned.publish(merged, hist_dir, ORDER_DATA_HIST)
        current = spark.read.schema(ORDER_DATA_HIST).parquet(path)
    return current


def _daily_changes(log: DataFrame, hist: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What daily close-append loads of the log add to a history, and what they close, in one plan.

    Rows staged by day ``d`` are that day's distinct log rows missing from the starting
    history (earlier days' rows carry other capture dates, so they never match). Per key, the start
    that a day's load closes is the greatest start known before that day (history plus earlier
    days' rows): a running maximum over the key's days, at most one row per key and day.

    Returns the added versions with their ``load_day``, and closings ``(order_id, closed_from, closed_to,
    load_day)``: rows of the order that start at ``closed_from`` and were there before get that end.
    """
    staged = with_row_hash(H.unseen_changes(log, hist)).withColumn("load_day", F.to_date("updated_dttm"))
    per_day = staged.where(F.col("order_id").isNotNull()).groupBy("order_id", "load_day").agg(
        F.max("update_dttm").alias("_day_max_from"),
        F.max(F.when(F.col("operation_cd").isin("U", "D"), F.col("update_dttm"))).alias("closed_to"),
        F.count_if(F.col("operation_cd").isin("U", "D")).alias("_closers"),
    )
    hist_max = hist.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max("valid_from_dttm").alias("_hist_max")
    )
    w = Window.partitionBy("order_id").orderBy("load_day").rowsBetween(Window.unboundedPreceding, -1)
    closings = (
        per_day.join(hist_max, "order_id", "left")
        .withColumn("closed_from", F.greatest(F.col("_hist_max"), F.max("_day_max_from").over(w)))
        .where((F.col("_closers") > 0) & F.col("closed_from").isNotNull())
        .select("order_id", "closed_from", "closed_to", "load_day")
    )
    added = H.open_versions(staged.drop("load_day")).withColumn("load_day", F.to_date("updated_dttm"))
    return added.select(*HIST_COLS, "load_day"), closings


def _history_with(hist: DataFrame, added: DataFrame, closings: DataFrame) -> DataFrame:
    """A history with added versions, each row's end set by the last later load that closes it."""
    last = (
        closings.groupBy("order_id", "closed_from")
        .agg(F.max(F.struct("load_day", "closed_to")).alias("_last"))
        .select("order_id", "closed_from", "_last.*")
    )
    rows = hist.select(*HIST_COLS, F.lit(None).cast("date").alias("load_day")).unionByName(added)
    joined = rows.join(
        last, (rows["order_id"] == last["order_id"]) & (rows["valid_from_dttm"] == last["closed_from"]), "left"
    )
    closed = last["load_day"].isNotNull() & (rows["load_day"].isNull() | (last["load_day"] > rows["load_day"]))
    return joined.select(
        *[
            F.when(closed, F.col("closed_to")).otherwise(rows["valid_to_dttm"]).alias(c)
            if c == "valid_to_dttm"
            else rows[c]
            for c in HIST_COLS
        ]
    )


def history_after_daily_loads(spark: SparkSession, d: str) -> DataFrame:
    """The history that daily close-append loads of the log would leave, in one plan.

    Each row's last closing day is an equi-join on (key, start), so the replay costs a few shuffles
    instead of one full history rewrite per day. Equal to :func:`replay_daily_loads`, which
    publishes every day's history.
    """
    hist = _hist(spark, d)
    return _history_with(hist, *_daily_changes(_log(spark, d), hist))


def history_reference_daily_replay(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Replay the log by daily close-append loads and keep the history as every one of them left it.

    The starting history is stored once, and beside it what each day's load adds and closes, in files of
    that day. :func:`history_after_load` merges them when it reads, so any day's history is there
    without a copy of it. Returns the last one.
    """
    out = _work(spark, "history_reference_daily_replay", out_dir)
    hist = _hist(spark, d)
    versioned.publish(hist, f"{out}/start", ORDER_DATA_HIST)
    for name, rows in zip(("added", "closings"), _daily_changes(_log(spark, d), hist), strict=True):
        by_day = rows.withColumn("day_number", F.unix_date("load_day").cast("long"))
        versioned.append(by_day, f"{out}/{name}", by_day.schema, key="day_number")
    return history_after_load(spark, out)


def history_after_load(spark: SparkSession, out_dir: str, day: dt.date | None = None) -> DataFrame:
    """The history after the load of one day, from the tables of :func:`history_reference_daily_replay`."""

    def upto(name: str, schema: StructType) -> DataFrame:
        days = versioned.bucket_files(spark, f"{out_dir}/{name}")
        wanted = [n for n in days if day is None or n <= (day - dt.date(1970, 1, 1)).days]
        return versioned.read_latest(spark, f"{out_dir}/{name}", schema, wanted)

    added = StructType([*ORDER_DATA_HIST.fields, StructField("load_day", DateType())])
    times = [StructField(name, TimestampNTZType()) for name in ("closed_from", "closed_to")]
    closings = StructType([StructField("order_id", LongType()), *times, StructField("load_day", DateType())])
    start = versioned.read_latest(spark, f"{out_dir}/start", ORDER_DATA_HIST)
    return _history_with(start, upto("added", added), upto("closings", closings))


def date_dimension(spark: SparkSession, d: str) -> DataFrame:
    """The calendar dimension over every day the change log's timestamps touch.

    The span (least to greatest date among create, update and capture times) is derived
    from the log, so the calendar always covers the facts that join to it.
    """
    log = _log(spark, d)
    days = F.explode(F.array(F.to_date("create_dttm"), F.to_date("update_dttm"), F.to_date("updated_dttm")))
    span = log.select(days.alias("day")).agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    return calendar_attributes(days_between(span)).to(DIM_DATE)


# --- chained history reads ----------------------------------------------------------


def history_chained_from_log(spark: SparkSession, d: str) -> DataFrame:
    """The complete chained history from the change log alone."""
    return H.chained_history(_log(spark, d))


def history_as_of(spark: SparkSession, d: str, at=SNAPSHOT_AT) -> DataFrame:
    """Orders live at instant ``at`` in the chained history of the log.

    The version in force at ``at`` is the key's last change (chained order) that takes
    effect at or before ``at``: a per-key maximum, so no full history is built.
    """
    valid, _ = H.split_rejected(H.distinct_changes(_log(spark, d)))
    upto = valid.where(H.effective_time() <= F.lit(at).cast("timestamp_ntz"))
    return H.live_orders(H.last_change(upto, H.chain_order()))


def current_orders(spark: SparkSession, d: str) -> DataFrame:
    """Current state of every live order over log and loaded history."""
    return H.current_orders(_log(spark, d), _hist(spark, d))


def source_snapshot_as_of(spark: SparkSession, d: str, at=SNAPSHOT_AT) -> DataFrame:
    """The source table as it stood at capture instant ``at``."""
    return H.snapshot_as_of(_log(spark, d), at)


def history_reconcile_source(spark: SparkSession, d: str) -> DataFrame:
    """Orders where the history's current state and the live source table disagree."""
    state = H.current_orders(_log(spark, d), _hist(spark, d))
    source = _orders(spark, d).where(F.col("order_id").isNotNull()).distinct()
    src = source.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.first(F.struct(*[c for c in ORDER_COLS if c != "order_id"])).alias("_s")
    )
    h = state.select("order_id", F.struct(*[c for c in ORDER_COLS if c != "order_id"]).alias("_h"))
    j = src.join(h, "order_id", "full")
    issue = (
        F.when(F.col("_h").isNull(), F.lit("missing_in_history"))
        .when(F.col("_rows").isNull(), F.lit("missing_in_source"))
        .when(F.col("_rows") > 1, F.lit("duplicate_in_source"))
        .when(~F.col("_s").eqNullSafe(F.col("_h")), F.lit("different"))
    )
    return j.select("order_id", issue.alias("issue")).where(F.col("issue").isNotNull())


def history_deduplicate(spark: SparkSession, d: str) -> DataFrame:
    """History without exact repeated rows."""
    return _hist(spark, d).distinct()


def history_open_version_conflicts(spark: SparkSession, d: str) -> DataFrame:
    """Orders holding two or more open versions in the stored history, with how many are tombstones."""
    return Q.open_version_conflicts(_hist(spark, d))


def history_overlaps(spark: SparkSession, d: str) -> DataFrame:
    """Per order, how many stored versions overlap another version of the same order."""
    return Q.overlapping_versions(_hist(spark, d))


def stale_open_orders(spark: SparkSession, d: str, days: int = 7) -> DataFrame:
    """Live orders stuck outside a final status for more than ``days`` days.

    Current state comes from log and history together (last change in chained order); age
    is measured up to the log's last capture time, so the report is reproducible.
    """
    log, hist = _log(spark, d), _hist(spark, d)
    valid, _ = H.split_rejected(H.distinct_changes(log, hist))
    state = H.last_change(valid, H.chain_order())
    return LC.stale_open_orders(state, log.agg(F.max("updated_dttm")).scalar(), days)


def history_gaps(spark: SparkSession, d: str) -> DataFrame:
    """Per order, the uncovered stretches between its stored history versions."""
    return Q.version_gaps(_hist(spark, d))


def order_delivery_times(spark: SparkSession, d: str) -> DataFrame:
    """Seconds from creation to first delivery per order instance, from the chained history."""
    return LC.delivery_times(_chained_log(spark, d))


def history_hash_check(spark: SparkSession, d: str) -> DataFrame:
    """Stored history rows whose fingerprint differs from the one recomputed from their six change columns."""
    return Q.hash_mismatches(_hist(spark, d))


# --- log analyses -------------------------------------------------------------------


def _chained_log(spark: SparkSession, d: str) -> DataFrame:
    return H.chained_history(_log(spark, d))


def order_status_durations(spark: SparkSession, d: str) -> DataFrame:
    """Versions, total and mean seconds per status over closed, non-deleted versions of the chained history."""
    return LC.status_durations(_chained_log(spark, d))


def approx_status_duration_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of time spent per status (closed versions)."""
    return LC.status_duration_quantiles(_chained_log(spark, d))


def order_status_transitions(spark: SparkSession, d: str) -> DataFrame:
    """Counts of status-to-status moves between consecutive non-delete versions of the chained history."""
    valid, _ = H.split_rejected(H.distinct_changes(_log(spark, d)))
    return LC.status_transitions(LC.with_next_change(valid, H.chain_order(), raw=H.raw_keys(_log(spark, d))))


def final_status_violations(spark: SparkSession, d: str) -> DataFrame:
    """Updates captured right after an order reached a final status, which the source should have refused."""
    rows = H.distinct_changes(_log(spark, d))
    return LC.final_status_violations(LC.with_next_change(rows, H.capture_order(), raw=H.raw_keys(_log(spark, d))))


def order_lifecycle_summary(spark: SparkSession, d: str) -> DataFrame:
    """One line per order: first and last capture, number of changes and deletes, and the last change."""
    return LC.lifecycle_summary(_log(spark, d))


def deleted_orders(spark: SparkSession, d: str) -> DataFrame:
    """Every captured deletion with the deleted row's last state and whether the key was inserted again later."""
    return LC.deleted_orders(_log(spark, d))


def reused_order_keys(spark: SparkSession, d: str) -> DataFrame:
    """Order keys inserted again after their first delete, with the first reuse and how many reinserts."""
    return LC.reused_keys(_log(spark, d))


def timestamp_consistency_check(spark: SparkSession, d: str) -> DataFrame:
    """Log rows whose timestamps contradict each other, with the first rule they break."""
    return Q.timestamp_issues(_log(spark, d))


def order_daily_status_counts(spark: SparkSession, d: str) -> DataFrame:
    """Live orders per status at the end of every day the log covers, from the chained history."""
    log = _log(spark, d)
    valid, _ = H.split_rejected(H.distinct_changes(log))
    # de-duplication cannot move the least or greatest capture time: take the day range
    # from the raw rows the chain keeps
    kept_raw, _ = H.split_rejected(H.log_rows(log))
    return LC.daily_status_counts(H.chain_versions(valid, raw=H.raw_keys(log)), kept_raw)


def order_changes_by_calendar(spark: SparkSession, d: str) -> DataFrame:
    """Daily change counts per operation with calendar attributes of the capture date."""
    return LC.changes_by_calendar(_log(spark, d))


def orders_created_by_fiscal_month(spark: SparkSession, d: str) -> DataFrame:
    """Order creations (a reused key counts again) per fiscal year and calendar month."""
    return LC.created_by_fiscal_month(_log(spark, d))


def order_outcome_report(spark: SparkSession, d: str) -> DataFrame:
    """What became of the orders created in each fiscal month, over log and loaded history."""
    return LC.outcomes_by_fiscal_month(_log(spark, d), _hist(spark, d))


def change_rate_10min(spark: SparkSession, d: str) -> DataFrame:
    """Log rows per operation in the 10-minute windows of the load schedule, aligned to midnight."""
    return LC.change_rate(_log(spark, d), 10)


def approx_distinct_orders_per_day(spark: SparkSession, d: str) -> DataFrame:
    """Approximate distinct orders changed per capture day (HyperLogLog++ sketches)."""
    return LC.approx_orders_per_day(_log(spark, d))


def key_skew_report(spark: SparkSession, d: str) -> DataFrame:
    """Order keys holding more than 1% of all log rows, so loads can plan for them."""
    return Q.key_skew(_log(spark, d))


def duplicate_log_rows(spark: SparkSession, d: str) -> DataFrame:
    """Log rows delivered more than once, with their number of copies."""
    return Q.duplicate_log_rows(_log(spark, d))


def late_changes(spark: SparkSession, d: str) -> DataFrame:
    """Unseen log rows captured before the history's high-water mark, with how far behind it they are."""
    return Q.late_changes(_log(spark, d), _hist(spark, d))


def change_log_constraint_check(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Violation counts of the log's declared constraints and key.

    The log is then offered to a checked sink at ``<out>/order_data_changes``, which
    writes it only when every count is zero and otherwise refuses, writing nothing.
    """
    log = _log(spark, d)
    checks = Q.change_log_violations(log).checkpoint(eager=True)
    try:
        write_checked(log, checks, f"{_work(spark, 'change_log_constraint_check', out_dir)}/order_data_changes")
    except ConstraintViolation:
        pass
    return checks


def change_counts(spark: SparkSession, d: str) -> DataFrame:
    """Log rows per operation code (I, U and D always listed) and whether any exist."""
    return C.change_counts(_log(spark, d))


def change_log_ingest(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw log files read with the declared schema, and take in those that are new.

    Accepted rows are appended to the table ``order_data_changes`` under ``<out>``, rejected ones to
    ``quarantine`` with their ``reject_reason``. The table ``ingested_files`` lists the files taken in (path,
    size and time of change), and changes in the same step: a repeated run appends nothing, and a
    new file is appended once. Returns every input row with its reason (NULL when accepted).
    """
    tables = TableSet(spark, _work(spark, "change_log_ingest", out_dir))
    raw = load(spark, d, "order_data_changes")
    file = F.struct(*[F.col(f"_metadata.{name}") for name in ("file_path", "file_size", "file_modification_time")])
    files = raw.select(file.alias("file")).distinct().select("file.*")
    new = files.subtract(tables.read("ingested_files", files.schema)).checkpoint(eager=True)
    if not new.isEmpty():
        listed = broadcast_if_small(new.select(F.col("file_path").alias("_path")))
        fresh = raw.select("*", F.col("_metadata.file_path").alias("_path")).join(listed, "_path", "left_semi")
        checked = Q.ingest_reasons(fresh)
        accepted = F.col("reject_reason").isNull()
        rows = {"order_data_changes": checked.where(accepted).select(*LOG_COLS), "quarantine": checked.where(~accepted)}
        tables.commit({
            name: versioned.append(df, f"{tables.root}/{name}", df.schema, tables.version(name))
            for name, df in (rows | {"ingested_files": new}).items()
        })
    return Q.ingest_reasons(raw)


# --- source table mutations ---------------------------------------------------------


def next_order_key(spark: SparkSession, d: str) -> DataFrame:
    """The key the source table hands out next: greatest key plus one, or 1 when empty."""
    return C.next_key(_orders(spark, d))


def _stand_in_updates(table: DataFrame) -> DataFrame:
    """Every non-null key divisible by 10 is to become ``delay``."""
    return table.where(F.col("order_id").isNotNull() & (F.col("order_id") % 10 == 0)).select(
        "order_id", F.lit("delay").alias("status_nm")
    ).distinct()


def _stand_in_deletes(table: DataFrame) -> DataFrame:
    """Every non-null key with remainder 1 modulo 10 is to be deleted."""
    return table.where(F.col("order_id").isNotNull() & (F.col("order_id") % 10 == 1)).select("order_id").distinct()


def insert_rows(spark: SparkSession, d: str, n: int = 5, at=MUTATION_AT) -> DataFrame:
    """The source table with ``n`` new orders appended under consecutive keys after the greatest one."""
    table, _ = C.insert_rows(_orders(spark, d), n, at)
    return table


def update_rows(spark: SparkSession, d: str, at=MUTATION_AT + dt.timedelta(seconds=1)) -> DataFrame:
    """The source table after setting 'delay' on keys divisible by 10 whose status allows an update."""
    table = _orders(spark, d)
    new_table, _ = C.update_rows(table, _stand_in_updates(table), at)
    return new_table


def delete_rows(spark: SparkSession, d: str, at=MUTATION_AT + dt.timedelta(seconds=2)) -> DataFrame:
    """The source table after removing every row of keys with remainder 1 modulo 10, whatever the status."""
    table = _orders(spark, d)
    new_table, _ = C.delete_rows(table, _stand_in_deletes(table), at)
    return new_table


def change_records(spark: SparkSession, d: str, n: int = 5) -> DataFrame:
    """Log rows of an insert, an update and a delete applied in turn to the source table."""
    t1, t2, t3 = (MUTATION_AT + dt.timedelta(seconds=i) for i in range(3))
    # each mutation's snapshot is pinned (reliable checkpoint) so that the next step and its
    # log rows scan it instead of re-deriving the whole chain
    s1, ins = C.insert_rows(_orders(spark, d), n, t1)
    s1 = s1.checkpoint(eager=True)
    s2, upd = C.update_rows(s1, _stand_in_updates(s1), t2)
    s2 = s2.checkpoint(eager=True)
    _, dele = C.delete_rows(s2, _stand_in_deletes(s2), t3)
    return ins.unionByName(upd).unionByName(dele)


def diff_snapshots(spark: SparkSession, d: str, before_at=SNAPSHOT_AT, after_at=DIFF_AFTER) -> DataFrame:
    """Log rows between the source snapshots at two capture instants, rebuilt from the log."""
    log = _log(spark, d)
    before, after = (H.snapshot_as_of(log, at).checkpoint() for at in (before_at, after_at))
    return C.diff_snapshots(before, after, after_at)
