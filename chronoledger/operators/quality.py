"""Data-quality checks over the change log and the order history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.fingerprint import with_row_hash
from ..functions.timestamps import epoch_micros, open_ts, seconds_between
from ..schemas import LOG_COLS
from ..sources.constraints import constraint_violations
from .history import KEY, unseen_changes
from .sequence import asc, ordered_scan


def change_log_violations(log: DataFrame) -> DataFrame:
    """Declared constraints of the change log and its key, as violation counts.

    ``order_id``, ``operation_cd`` and ``updated_dttm`` must be present, the operation must
    be ``I``, ``U`` or ``D``, and ``(order_id, operation_cd, updated_dttm)`` must be unique.
    """
    return constraint_violations(
        log,
        not_null=["order_id", "operation_cd", "updated_dttm"],
        allowed={"operation_cd": ["I", "U", "D"]},
        key=["order_id", "operation_cd", "updated_dttm"],
        key_name="key_unique",
        key_skip_nulls=["order_id"],
    )


def duplicate_log_rows(log: DataFrame) -> DataFrame:
    """Log rows delivered more than once, with their number of copies."""
    return (
        log.groupBy(*LOG_COLS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def late_changes(log: DataFrame, hist: DataFrame) -> DataFrame:
    """Unseen log rows captured before the history's high-water mark.

    Such rows arrived after later rows were already loaded. ``behind_seconds`` is how far
    behind the mark they are.
    """
    hwm = hist.agg(F.max("updated_dttm")).scalar()
    unseen = unseen_changes(log, hist)
    return unseen.where(F.col("updated_dttm") < hwm).select(
        *LOG_COLS, seconds_between(F.col("updated_dttm"), hwm).alias("behind_seconds")
    )


def timestamp_issues(log: DataFrame) -> DataFrame:
    """Log rows whose timestamps contradict each other, with the first rule broken."""
    op = F.col("operation_cd")
    issue = (
        F.when(F.col("create_dttm") > F.col("update_dttm"), F.lit("update_before_create"))
        .when(op.isin("I", "U") & (F.col("update_dttm") != F.col("updated_dttm")), F.lit("update_not_capture"))
        .when((op == "D") & (F.col("updated_dttm") < F.col("update_dttm")), F.lit("capture_before_update"))
    )
    return log.select(*LOG_COLS, issue.alias("issue")).where(F.col("issue").isNotNull())


def hash_mismatches(hist: DataFrame) -> DataFrame:
    """History rows whose stored fingerprint differs from the recomputed one."""
    recomputed = with_row_hash(hist.withColumnRenamed("hash", "stored_hash"), name="expected_hash")
    return recomputed.where(~F.col("stored_hash").eqNullSafe(F.col("expected_hash"))).select(
        *LOG_COLS, "stored_hash", "expected_hash"
    )


def open_version_conflicts(hist: DataFrame) -> DataFrame:
    """Keys holding more than one open version (repeated rows count separately)."""
    open_rows = hist.where(F.col(KEY).isNotNull() & (F.col("valid_to_dttm") == open_ts()))
    return (
        open_rows.groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("open_versions"),
            F.count_if(F.col("deleted_flg") == "1").alias("open_tombstones"),
        )
        .where(F.col("open_versions") >= 2)
    )


def overlapping_versions(hist: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Per key, how many versions overlap another version of the same key.

    Versions are half-open ``[from, to)``; empty ones overlap nothing. Sorted by start, a
    version overlaps an earlier one exactly when the greatest end before it is past its
    start, and a later one exactly when the next start is before its end. Both come from
    one skew-aware ordered scan, with no self-join.
    """
    rows = hist.where(
        F.col(KEY).isNotNull()
        & F.col("valid_from_dttm").isNotNull()
        & F.col("valid_to_dttm").isNotNull()
        & (F.col("valid_from_dttm") < F.col("valid_to_dttm"))
    ).select(KEY, "valid_from_dttm", "valid_to_dttm")
    scanned = ordered_scan(
        rows,
        keys=[KEY],
        order=[asc("valid_from_dttm"), asc("valid_to_dttm")],
        split_value=epoch_micros(F.col("valid_from_dttm")),
        following={"_next_from": F.col("valid_from_dttm")},
        preceding_max={"_prev_to": F.col("valid_to_dttm")},
        hot_rows=hot_rows,
    )
    overlaps = (F.col("_prev_to") > F.col("valid_from_dttm")) | (F.col("_next_from") < F.col("valid_to_dttm"))
    return (
        scanned.where(F.coalesce(overlaps, F.lit(False)))
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("overlapping_rows"))
    )


def version_gaps(hist: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Per key, the stretches of time between its first start and last end that no version covers.

    Versions are half-open ``[from, to)`` over rows with a non-null key and bounds, empty
    ones included as points. Sorted by start, a gap follows a row when the greatest end so
    far is before the next start. ``gaps`` counts them and ``gap_seconds`` sums their length.
    """
    rows = hist.where(
        F.col(KEY).isNotNull() & F.col("valid_from_dttm").isNotNull() & F.col("valid_to_dttm").isNotNull()
    ).select(KEY, "valid_from_dttm", "valid_to_dttm")
    scanned = ordered_scan(
        rows,
        keys=[KEY],
        order=[asc("valid_from_dttm"), asc("valid_to_dttm")],
        split_value=epoch_micros(F.col("valid_from_dttm")),
        following={"_next_from": F.col("valid_from_dttm")},
        preceding_max={"_prev_to": F.col("valid_to_dttm")},
        hot_rows=hot_rows,
    )
    reach = F.greatest(F.col("_prev_to"), F.col("valid_to_dttm"))
    gaps = scanned.where(F.col("_next_from") > reach).select(
        KEY, seconds_between(reach, F.col("_next_from")).alias("_gap")
    )
    return gaps.groupBy(KEY).agg(F.count(F.lit(1)).alias("gaps"), F.sum("_gap").cast("double").alias("gap_seconds"))


def key_skew(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys holding more than ``min_share`` of all log rows (NULL keys count in the total)."""
    total = log.agg(F.count(F.lit(1))).scalar()
    per_key = log.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("log_rows"))
    return per_key.select(KEY, "log_rows", (F.col("log_rows") / total).cast("double").alias("share")).where(
        F.col("share") > F.lit(min_share)
    )


def ingest_reasons(log: DataFrame) -> DataFrame:
    """Each raw log row with ``reject_reason`` (NULL when it is accepted)."""
    op = F.col("operation_cd")
    reason = (
        F.when(op.isNull(), F.lit("missing_operation"))
        .when(~op.isin("I", "U", "D"), F.lit("bad_operation"))
        .when(F.col("updated_dttm").isNull(), F.lit("missing_capture_time"))
        .when(F.col(KEY).isNull(), F.lit("missing_key"))
    )
    return log.select(*LOG_COLS, reason.alias("reject_reason"))
