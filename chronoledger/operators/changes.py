"""Mutations of the order source table and the change-log rows they produce.

A mutation takes the current snapshot and returns ``(new_snapshot, changes)``, where
``changes`` are the log rows a row-level capture trigger would write: the new row for an
insert or update, the old row for a delete, each with its operation code and capture time.
:func:`diff_snapshots` yields the same log for a table changed where no trigger exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import LOG_COLS, ORDER_COLS

KEY = "order_id"
# Groups of keys whose digests are compared before any rows are.
DIGEST_BUCKETS = 1 << 16
# Statuses that end an order's life; updates skip them.
FINAL_STATUSES = ["delivered", "cancellation"]
NEW_STATUS = "created"


def _ts(at) -> Column:
    return at if isinstance(at, Column) else F.lit(at).cast("timestamp_ntz")


def next_key(table: DataFrame, key: str = KEY) -> DataFrame:
    """One row: the greatest non-null key plus one, or 1 when there is none."""
    return table.agg(F.coalesce(F.max(key) + 1, F.lit(1)).cast("long").alias(f"next_{key}"))


def change_records(rows: DataFrame, op: str, at) -> DataFrame:
    """Log rows for ``rows`` with operation ``op`` captured at ``at``."""
    return rows.select(*ORDER_COLS, F.lit(op).alias("operation_cd"), _ts(at).alias("updated_dttm"))


def dense_index(df: DataFrame, order: list[Column], name: str = "_idx") -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` without a single-task window.

    Rows are range-partitioned and sorted, then pinned by a checkpoint so that partition
    contents are stable; a row's index is its position inside its partition plus the row
    counts of all earlier partitions (a table with one row per partition).
    """
    ordered = df.orderBy(*order).checkpoint(eager=True)
    with_id = ordered.withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_mid"), 33)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = with_id.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    out = with_id.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_off") + pos).cast("long")).drop("_mid", "_part", "_off")


def insert_rows(table: DataFrame, new_rows, at, key: str = KEY, order: list[Column] | None = None):
    """Append rows under consecutive keys after the current greatest key.

    ``new_rows`` is a number of fresh orders (status ``created``) or a DataFrame of order
    rows whose keys are assigned in ``order``. Both timestamps are set to ``at``.
    Returns ``(new_table, insert_log)``.
    """
    ts = _ts(at)
    top = table.agg(F.coalesce(F.max(key), F.lit(0)).cast("long")).scalar()
    if isinstance(new_rows, int):
        # a distributed range offset by the current greatest key (a scalar subquery)
        added = table.sparkSession.range(1, max(new_rows, 0) + 1).select(
            (top + F.col("id")).cast("long").alias(key),
            F.lit(NEW_STATUS).alias("status_nm"),
            ts.alias("create_dttm"),
            ts.alias("update_dttm"),
        )
    else:
        numbered = dense_index(new_rows, order or [F.lit(1)])
        added = numbered.select(
            (top + F.col("_idx") + 1).cast("long").alias(key),
            F.col("status_nm"), ts.alias("create_dttm"), ts.alias("update_dttm"),
        )
    return table.select(*ORDER_COLS).unionByName(added), change_records(added, "I", ts)


def update_rows(table: DataFrame, updates: DataFrame, at, key: str = KEY, final_statuses: list[str] = FINAL_STATUSES):
    """Set new statuses on matching keys whose current status allows it.

    ``updates`` holds ``(order_id, status_nm)``, one row per key. A row is updated when
    its status is non-null and not exactly one of ``final_statuses``; setting the same
    status still counts. Returns ``(new_table, update_log)``.
    """
    ts = _ts(at)
    upd = updates.select(F.col(key).alias("_u_key"), F.col("status_nm").alias("_u_status"))
    joined = table.select(*ORDER_COLS).join(upd, F.col(key) == F.col("_u_key"), "left")
    allowed = F.col("status_nm").isNotNull() & ~F.col("status_nm").isin(*final_statuses)
    hit = F.col("_u_key").isNotNull() & F.coalesce(allowed, F.lit(False))
    marked = joined.withColumn("_hit", hit)
    new_table = marked.select(
        key,
        F.when(F.col("_hit"), F.col("_u_status")).otherwise(F.col("status_nm")).alias("status_nm"),
        "create_dttm",
        F.when(F.col("_hit"), ts).otherwise(F.col("update_dttm")).alias("update_dttm"),
        "_hit",
    )
    log = change_records(new_table.where(F.col("_hit")), "U", ts)
    return new_table.drop("_hit"), log


def delete_rows(table: DataFrame, keys: DataFrame, at, key: str = KEY):
    """Remove every row of the given keys, whatever its status.

    Returns ``(new_table, delete_log)``; the log holds the removed rows as they were.
    """
    k = keys.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    survivors = table.select(*ORDER_COLS).join(k, key, "left_anti")
    removed = table.select(*ORDER_COLS).join(k, key, "left_semi")
    return survivors, change_records(removed, "D", at)


def changed_buckets(before: DataFrame, after: DataFrame, key: str = KEY, buckets: int = DIGEST_BUCKETS):
    """Both tables without the rows of key buckets that are the same in the two.

    Each bucket's rows are summed up in two 64-bit digests that don't depend on row order, computed
    where the rows lie; only ``buckets`` digests are shuffled. The list of differing buckets has at
    most ``buckets`` rows, which bounds what is broadcast.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    # A NULL leaves a hash as it was, so that NULLs are marked on their own.
    row = [*ORDER_COLS, *[F.col(c).isNull() for c in ORDER_COLS]]

    def digests(table: DataFrame, side: str) -> DataFrame:
        return table.groupBy(bucket.alias("_bucket")).agg(
            F.struct(F.count("*"), F.bit_xor(F.xxhash64(*row)), F.bit_xor(F.xxhash64(F.lit(1), *row))).alias(side)
        )

    differing = F.broadcast(
        digests(before, "_before").join(digests(after, "_after"), "_bucket", "full")
        .where(~F.col("_before").eqNullSafe(F.col("_after"))).select("_bucket")
    )
    return tuple(
        table.withColumn("_bucket", bucket).join(differing, "_bucket", "left_semi").drop("_bucket") for table in (before, after)
    )


def diff_snapshots(before: DataFrame, after: DataFrame, at, key: str = KEY, buckets: int = DIGEST_BUCKETS) -> DataFrame:
    """Log rows that turn snapshot ``before`` into ``after`` (keys must be unique and non-null).

    Only net changes are visible: ``I`` for a new key, ``D`` (with the old row) for a
    vanished key, ``U`` when any other column differs, NULL equal to NULL. Only rows of key
    buckets whose digests differ are joined, so a small change shuffles little of a large table.
    Both snapshots are read twice: pass stored tables.
    """
    before, after = changed_buckets(before, after, key, buckets)
    values = [c for c in ORDER_COLS if c != key]
    b = before.select(F.col(key).alias("_k"), *[F.col(c).alias(f"b_{c}") for c in values], F.lit(True).alias("_inb"))
    a = after.select(F.col(key).alias("_k"), *[F.col(c).alias(f"a_{c}") for c in values], F.lit(True).alias("_ina"))
    j = b.join(a, "_k", "full")
    in_b, in_a = F.col("_inb").isNotNull(), F.col("_ina").isNotNull()
    same = None
    for c in values:
        eq = F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
        same = eq if same is None else same & eq
    op = F.when(in_a & ~in_b, "I").when(in_b & ~in_a, "D").when(~same, "U")
    j = j.withColumn("operation_cd", op).where(F.col("operation_cd").isNotNull())
    use_b = F.col("operation_cd") == "D"
    return j.select(
        F.col("_k").alias(key),
        *[F.when(use_b, F.col(f"b_{c}")).otherwise(F.col(f"a_{c}")).alias(c) for c in values],
        "operation_cd",
        _ts(at).alias("updated_dttm"),
    ).select(*LOG_COLS)


def change_counts(changes: DataFrame, codes: tuple[str, ...] = ("I", "U", "D")) -> DataFrame:
    """Rows per operation code (every code listed, zero included) and whether any exist."""
    counts = changes.agg(*[F.count_if(F.col("operation_cd") == c).alias(c) for c in codes])
    return counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("operation_cd"), F.col(c).cast("long").alias("row_count")) for c in codes])).alias("x")
    ).select("x.operation_cd", "x.row_count", (F.col("x.row_count") > 0).alias("any_rows"))
