"""Versioned (type-2) order history built from the change log.

History rows are change-log rows with validity: ``valid_from_dttm``, ``valid_to_dttm``
(``2999-12-31 23:59:59`` while open), ``deleted_flg`` ('1' for a delete) and
``deleted_dttm``. Two merge rules are offered:

* **close-append**: close the latest version of every key that a staged update or delete
  touches, then append every staged row as an open version. Loads that stage several
  changes of one key leave several open versions, and a delete starts at the deleted
  row's old ``update_dttm``.
* **chained**: per key, all known changes are ordered by effective time (capture time for
  deletes, ``update_dttm`` otherwise) and each version ends where the next begins. Any
  split of the log into loads gives the same history.

Every operator takes and returns DataFrames; rows are matched on the six log columns
with NULL equal to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.fingerprint import with_row_hash
from ..functions.timestamps import epoch_micros, open_ts
from ..schemas import HIST_COLS, LOG_COLS, ORDER_COLS
from .sequence import SortTerm, asc, order_struct, ordered_scan
from .sizing import at_most

KEY = "order_id"


def op_rank(op: Column | str = "operation_cd") -> Column:
    """Operations in the order they can happen at one instant: I, U, D, then anything else."""
    c = F.col(op) if isinstance(op, str) else op
    return F.when(c == "I", 1).when(c == "U", 2).when(c == "D", 3).otherwise(4)


def effective_time() -> Column:
    """When a change takes effect: capture time for a delete, the row's update time otherwise."""
    return F.when(F.col("operation_cd") == "D", F.col("updated_dttm")).otherwise(F.col("update_dttm"))


def capture_order() -> list[SortTerm]:
    """Order of a key's changes as captured: capture time, operation, then values (NULL first)."""
    return [
        asc("updated_dttm"),
        asc(op_rank()),
        asc("status_nm"),
        asc("create_dttm"),
        asc("update_dttm"),
    ]


def chain_order() -> list[SortTerm]:
    """Order of a key's changes in the chained history: effective time first."""
    return [asc(effective_time())] + capture_order()


def log_rows(df: DataFrame) -> DataFrame:
    """The six log columns."""
    return df.select(*LOG_COLS)


def distinct_changes(*frames: DataFrame) -> DataFrame:
    """Distinct rows over the six log columns of all inputs (NULL equal to NULL)."""
    rows = log_rows(frames[0])
    for other in frames[1:]:
        rows = rows.unionByName(log_rows(other))
    return rows.distinct()


def unseen_changes(log: DataFrame, hist: DataFrame) -> DataFrame:
    """Distinct log rows that equal no history row on all six columns.

    ``subtract`` is ``EXCEPT DISTINCT``: Spark plans it as a null-safe anti join hashed on
    all six columns, so a hot key is spread over the cluster.
    """
    return log_rows(log).subtract(log_rows(hist))


def unseen_batch_changes(batch: DataFrame, hist: DataFrame) -> DataFrame:
    """:func:`unseen_changes` for a batch that is small next to the history.

    When the batch passes a size check, the history rows equal to a batch row are found by
    probing the history against the broadcast batch (no shuffle of the history), and the
    difference is taken between the small sides. A large batch falls back to ``subtract``.
    """
    if not at_most(batch):
        return unseen_changes(batch, hist)
    rows = log_rows(batch).distinct()
    h, b = log_rows(hist).alias("_h"), F.broadcast(rows).alias("_b")
    seen = h.join(b, [F.col(f"_h.{c}").eqNullSafe(F.col(f"_b.{c}")) for c in LOG_COLS], "left_semi")
    return rows.subtract(seen)


def stage_changes(log: DataFrame, hist: DataFrame) -> DataFrame:
    """Staged rows: unseen distinct log rows, each with its fingerprint."""
    return with_row_hash(unseen_changes(log, hist))


def open_versions(stage: DataFrame) -> DataFrame:
    """One open version per staged row; a delete becomes a tombstone.

    Valid from the row's ``update_dttm`` to the open end, as the close-append merge inserts.
    """
    is_delete = F.col("operation_cd") == "D"
    cols = [F.col(c) for c in LOG_COLS]
    if "hash" in stage.columns:
        cols.append(F.col("hash"))
    return stage.select(
        *cols,
        F.col("update_dttm").alias("valid_from_dttm"),
        open_ts().alias("valid_to_dttm"),
        F.when(is_delete, F.lit("1")).otherwise(F.lit("0")).alias("deleted_flg"),
        F.when(is_delete, F.col("update_dttm")).alias("deleted_dttm"),
    )


def latest_versions(hist: DataFrame) -> DataFrame:
    """Rows at their key's greatest non-null ``valid_from_dttm``, ties and repeats kept.

    The per-key maximum is a partial aggregation; joining back on (key, valid_from) spreads
    a hot key's rows over many partitions by their start time.
    """
    latest = (
        hist.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.max("valid_from_dttm").alias("_latest_from"))
        .where(F.col("_latest_from").isNotNull())
    )
    return hist.join(
        latest,
        (hist[KEY] == latest[KEY]) & (hist["valid_from_dttm"] == latest["_latest_from"]),
        "left_semi",
    )


def close_versions(hist: DataFrame, stage: DataFrame) -> DataFrame:
    """Close the latest versions of keys that staged updates or deletes touch.

    Every history row is returned. Rows of a touched key at its greatest ``valid_from_dttm``
    (all ties, even if already closed) get ``valid_to_dttm`` = the greatest ``update_dttm``
    of the key's staged U and D rows.

    A load touches few keys: when the touched set passes a size check it is broadcast, the
    per-key maximum is taken over the touched keys' rows only, and the history is probed in
    place instead of being shuffled. A large touched set falls back to shuffle joins.
    """
    closers = (
        stage.where(F.col(KEY).isNotNull() & F.col("operation_cd").isin("U", "D"))
        .groupBy(KEY)
        .agg(F.max("update_dttm").alias("_new_to"))
    )
    small = at_most(stage)  # the touched keys are at most the staged rows
    touched = F.broadcast(closers) if small else closers
    latest = (
        hist.where(F.col(KEY).isNotNull())
        .join(touched.select(KEY), KEY, "left_semi")
        .groupBy(KEY)
        .agg(F.max("valid_from_dttm").alias("_latest_from"))
        .where(F.col("_latest_from").isNotNull())
    )
    targets = latest.join(touched, KEY).select(
        F.col(KEY).alias("_t_key"), "_latest_from", "_new_to", F.lit(True).alias("_hit")
    )
    if small:
        # at most one row per touched key, so the same check bounds it
        targets = F.broadcast(targets)
    joined = hist.join(
        targets,
        (hist[KEY] == targets["_t_key"]) & (hist["valid_from_dttm"] == targets["_latest_from"]),
        "left",
    )
    return joined.select(
        *[
            F.when(F.col("_hit"), F.col("_new_to")).otherwise(F.col("valid_to_dttm")).alias(c)
            if c == "valid_to_dttm"
            else F.col(c)
            for c in HIST_COLS
        ]
    )


def merge_close_append(hist: DataFrame, stage: DataFrame) -> DataFrame:
    """The close-append merge: close touched latest versions, then append the staged rows."""
    staged = stage if "hash" in stage.columns else with_row_hash(stage)
    return close_versions(hist, staged).unionByName(open_versions(staged).select(*HIST_COLS))


def load_close_append(log: DataFrame, hist: DataFrame) -> DataFrame:
    """One scheduled load: stage unseen log rows, merge them with the close-append rules."""
    return merge_close_append(hist, stage_changes(log, hist))


def split_rejected(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows the chained history can place, and rows it rejects (NULL key or effective time)."""
    ok = F.col(KEY).isNotNull() & effective_time().isNotNull()
    return rows.where(ok), rows.where(~F.coalesce(ok, F.lit(False)))


def chain_versions(changes: DataFrame, hot_rows: int | None = None, raw: DataFrame | None = None) -> DataFrame:
    """Chained versions of distinct, valid changes (see :func:`split_rejected`).

    Each change is valid from its effective time until the next change of its key takes
    effect, the last one until the open end. The next-change lookup runs as a skew-aware
    ordered scan, so a key with a large share of the log is split over many tasks.
    ``raw`` (the rows before de-duplication) lets the scan find hot keys from the key
    column alone. Changes that have a fingerprint already (``hash``) keep it.
    """
    eff = effective_time()
    known = [c for c in ("hash",) if c in changes.columns]
    scanned = ordered_scan(
        changes.select(*LOG_COLS, *known),
        keys=[KEY],
        order=chain_order(),
        split_value=epoch_micros(eff),
        following={"_next_eff": eff},
        hot_rows=hot_rows,
        key_counts_from=raw,
    )
    ends = F.coalesce(F.col("_next_eff"), open_ts()).alias("valid_to_dttm")
    return whole_versions(scanned.select(*LOG_COLS, *known, ends))


def whole_versions(versions: DataFrame) -> DataFrame:
    """Chained versions with all columns, from their changes and ends (``valid_to_dttm``) alone.

    Fingerprints are most of a version's bytes and do not compress, so large histories travel without
    them. Versions that have one already (``hash``) keep it.
    """
    eff, is_delete = effective_time(), F.col("operation_cd") == "D"
    hashed = versions if "hash" in versions.columns else with_row_hash(versions)
    return hashed.select(
        *LOG_COLS,
        "hash",
        eff.alias("valid_from_dttm"),
        "valid_to_dttm",
        F.when(is_delete, F.lit("1")).otherwise(F.lit("0")).alias("deleted_flg"),
        F.when(is_delete, eff).alias("deleted_dttm"),
    )


def chained_history(*sources: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """The chained history of all changes in the given logs and histories."""
    valid, _ = split_rejected(distinct_changes(*sources))
    return chain_versions(valid, hot_rows=hot_rows, raw=raw_keys(*sources))


def raw_keys(*sources: DataFrame) -> DataFrame:
    """The key column of all input rows, repeats kept (upper bounds for per-key counts)."""
    keys = sources[0].select(KEY)
    for other in sources[1:]:
        keys = keys.unionByName(other.select(KEY))
    return keys


def merge_chained(hist: DataFrame, stage: DataFrame, hot_rows: int | None = None, unseen: bool = False) -> DataFrame:
    """Merge staged rows into a chained history, rebuilding only the keys they touch.

    Untouched keys pass through unchanged; touched keys are re-chained from their history
    rows and the staged rows, so the result equals the chained history of everything seen.
    History rows that have no place in a chain (see :func:`split_rejected`) leave touched keys.
    ``unseen`` promises that no change occurs twice in the history and the staged rows together.
    """
    staged_ok, _ = split_rejected(log_rows(stage))
    touched = staged_ok.select(KEY).distinct()
    if at_most(stage):  # the touched keys are at most the staged rows
        touched = F.broadcast(touched)
    kept = hist.join(touched, KEY, "left_anti")
    touched_hist = hist.join(touched, KEY, "left_semi")
    changes = log_rows(touched_hist).unionByName(staged_ok) if unseen else distinct_changes(touched_hist, staged_ok)
    valid, _ = split_rejected(changes)
    rebuilt = chain_versions(valid, hot_rows=hot_rows, raw=raw_keys(touched_hist, staged_ok))
    return kept.select(*HIST_COLS).unionByName(rebuilt.select(*HIST_COLS))


def merge_history(hist: DataFrame, stage: DataFrame, mode: str = "chained", hot_rows: int | None = None) -> DataFrame:
    """Merge staged rows into the history with ``mode`` rules.

    ``mode="close_append"`` closes touched versions and appends; ``mode="chained"``
    re-chains the touched keys.
    """
    if mode == "close_append":
        return merge_close_append(hist, stage)
    if mode == "chained":
        return merge_chained(hist, stage, hot_rows=hot_rows)
    raise ValueError(f"unknown merge mode {mode!r}")


def load_increment(log: DataFrame, hist: DataFrame, mode: str = "chained", hot_rows: int | None = None) -> DataFrame:
    """One scheduled load: stage the unseen log rows and merge them with ``mode`` rules.

    Repeating a load on its own output changes nothing.
    """
    return merge_history(hist, stage_changes(log, hist), mode, hot_rows)


def last_change(changes: DataFrame, order: list[SortTerm] | None = None) -> DataFrame:
    """Each key's last distinct change by ``order`` (default: capture order).

    A per-key maximum over a struct of the order and the row is a partial aggregation,
    so it needs no per-key sort and a hot key costs one small record per task.
    """
    order = order or capture_order()
    rows = changes.where(F.col(KEY).isNotNull())
    packed = F.struct(order_struct(order).alias("o"), *[F.col(c).alias(c) for c in LOG_COLS])
    return rows.groupBy(KEY).agg(F.max(packed).alias("_last")).select(
        *[F.col(f"_last.{c}").alias(c) for c in LOG_COLS]
    )


def live_orders(last: DataFrame) -> DataFrame:
    """Order rows of keys whose last change is not a delete."""
    return last.where(F.col("operation_cd") != "D").select(*ORDER_COLS)


def current_orders(*sources: DataFrame) -> DataFrame:
    """Current state of every live order from logs and histories.

    The last row of a key in the chained order is the one with the greatest chain-order
    struct, so this is a per-key maximum, not a window.
    """
    valid, _ = split_rejected(distinct_changes(*sources))
    return live_orders(last_change(valid, chain_order()))


def snapshot_as_of(log: DataFrame, at) -> DataFrame:
    """The source table as it stood at capture instant ``at``, rebuilt from the log."""
    rows = distinct_changes(log).where(F.col("updated_dttm") <= F.lit(at).cast("timestamp_ntz"))
    return live_orders(last_change(rows, capture_order()))


def history_as_of(chained: DataFrame, at) -> DataFrame:
    """Orders live at instant ``at`` in a chained history: ``from <= at < to``, not deleted."""
    t = F.lit(at).cast("timestamp_ntz")
    return chained.where(
        (F.col("valid_from_dttm") <= t) & (t < F.col("valid_to_dttm")) & (F.col("operation_cd") != "D")
    ).select(*ORDER_COLS)
