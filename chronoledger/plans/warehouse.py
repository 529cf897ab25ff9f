"""One whole scheduled run over source table, change log, stage and history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..operators import changes as C
from ..operators import history as H
from ..schemas import ORDER_DATA, ORDER_DATA_CHANGES, ORDER_DATA_HIST, ORDER_DATA_STAGE
from ..sources import versioned
from ..sources.ledger import TableSet
from ..sources.tables import load

SOURCE, LOG, STAGE, HISTORY = "order_data", "order_data_changes", "order_data_stage", "order_data_hist"


def run_warehouse(
    spark: SparkSession,
    d: str,
    out_dir: str,
    at: dt.datetime,
    new_orders: int,
    updates: Callable[[DataFrame], DataFrame],
    deletes: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Change the order table, capture the changes, stage them and merge them into the history; returns it.

    In turn: ``new_orders`` orders are inserted at ``at``; one second later, orders get the statuses
    that ``updates`` returns for the table (order_id, status_nm), unless theirs is final; another second
    later, the orders that ``deletes`` returns are removed. Each change joins the log in the same
    step as it reaches the table. The stage table is then reloaded with the log rows that the history
    has not seen, and the history takes them over by the close-append rules.

    The tables under ``out_dir`` start as those in ``d``. Every step is finished before the next one
    starts. A run is known by ``at``: called again, it goes on where it was stopped, and does
    nothing if it was finished. Source table and history rewrite only the buckets that change.
    """
    tables, run = TableSet(spark, out_dir), at.isoformat()
    folder = {name: f"{tables.root}/{name}" for name in (SOURCE, LOG, STAGE, HISTORY)}

    def take_over() -> dict[str, str]:
        source, log, history = (load(spark, d, name) for name in (SOURCE, LOG, HISTORY))
        by_key = [(SOURCE, source, ORDER_DATA, source), (HISTORY, history, ORDER_DATA_HIST, H.raw_keys(log, history))]
        written = {
            name: versioned.publish_buckets(rows, folder[name], schema, H.KEY, versioned.bucket_width(keys, H.KEY))
            for name, rows, schema, keys in by_key
        }
        return written | {LOG: versioned.publish(log, folder[LOG], ORDER_DATA_CHANGES)}

    def part_of(name: str, schema, rows: DataFrame) -> tuple[DataFrame, list[int]]:
        """The buckets of a table that some rows belong to."""
        touched = versioned.touched_buckets(rows, folder[name], H.KEY, tables.version(name))
        return tables.read(name, schema, buckets=touched), touched

    def changed(keys: DataFrame, mutate: Callable[[DataFrame], tuple[DataFrame, DataFrame]]) -> dict[str, str]:
        """Apply a mutation to the buckets that hold the keys, and append what it captures to the log."""
        part, touched = part_of(SOURCE, ORDER_DATA, keys)
        left, captured = mutate(part)
        base = tables.version(SOURCE)
        return {
            SOURCE: versioned.publish_buckets(left, folder[SOURCE], ORDER_DATA, H.KEY, replaced=touched, base=base),
            LOG: versioned.append(captured, folder[LOG], ORDER_DATA_CHANGES, tables.version(LOG)),
        }

    def insert() -> dict[str, str]:
        _, captured = C.insert_rows(tables.read(SOURCE, ORDER_DATA), new_orders, at)
        captured = captured.checkpoint(eager=True)
        return changed(captured, lambda part: (part.unionByName(captured.select(*part.columns)), captured))

    def update() -> dict[str, str]:
        wanted = updates(tables.read(SOURCE, ORDER_DATA)).checkpoint(eager=True)
        return changed(wanted, lambda part: C.update_rows(part, wanted, at + dt.timedelta(seconds=1)))

    def delete() -> dict[str, str]:
        unwanted = deletes(tables.read(SOURCE, ORDER_DATA)).checkpoint(eager=True)
        return changed(unwanted, lambda part: C.delete_rows(part, unwanted, at + dt.timedelta(seconds=2)))

    def stage() -> dict[str, str]:
        unseen = H.stage_changes(tables.read(LOG, ORDER_DATA_CHANGES), tables.read(HISTORY, ORDER_DATA_HIST))
        return {STAGE: versioned.publish(unseen, folder[STAGE], ORDER_DATA_STAGE)}

    def merge() -> dict[str, str]:
        staged = tables.read(STAGE, ORDER_DATA_STAGE)
        part, touched = part_of(HISTORY, ORDER_DATA_HIST, staged)
        merged, base = H.merge_close_append(part, staged), tables.version(HISTORY)
        return {HISTORY: versioned.publish_buckets(merged, folder[HISTORY], ORDER_DATA_HIST, H.KEY, replaced=touched, base=base)}

    if tables.version(HISTORY) is None:
        tables.step(run, "take over", take_over)
    for name, change in (("insert", insert), ("update", update), ("delete", delete), ("stage", stage), ("merge", merge)):
        tables.step(run, name, change)
    return tables.read(HISTORY, ORDER_DATA_HIST)
