"""Upkeep of change log and history: archiving, undoing a faulty day, and checking references.

Jobs that change tables keep them under their output folder; they start as those of the tables
folder. Tables that belong together change in one step (see :mod:`chronoledger.sources.ledger`).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history as H
from ..operators.sizing import broadcast_if_small
from ..schemas import LOG_COLS, ORDER_DATA_CHANGES, ORDER_DATA_HIST, TABLES
from ..session import work_path
from ..sources import versioned
from ..sources.ledger import TableSet
from ..sources.tables import load

LOG, HISTORY, ARCHIVE, WITHDRAWN = "order_data_changes", "order_data_hist", "order_data_archive", "order_data_withdrawn"
ROLLBACK_DAY = dt.date(2023, 6, 1)
DAY = "capture_day"


def _table_set(spark: SparkSession, name: str, out_dir: str | None) -> TableSet:
    return TableSet(spark, out_dir or work_path(spark, name, fresh=True))


def change_log_archive(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Move log rows that the history holds into an archive, so that loads read a short log.

    A row is moved when some history row equals it on all six columns, with every repeat of it. The archive
    is kept by capture day (days since 1970 in ``capture_day``); later runs add files to its days. Log
    and archive change in one step, so no row is lost or held twice, and a second run moves nothing.
    Returns, per capture date of the log before the run, how many rows were ``archived`` and ``kept``.
    """
    tables = _table_set(spark, "change_log_archive", out_dir)
    log = tables.read(LOG, ORDER_DATA_CHANGES, load(spark, d, LOG))
    known = H.distinct_changes(load(spark, d, HISTORY)).withColumn("_loaded", F.lit(True))
    same = [log[c].eqNullSafe(known[c]) for c in LOG_COLS]
    marked = log.join(known, same, "left").select(*[log[c] for c in LOG_COLS], F.col("_loaded").isNotNull().alias("_loaded"))
    moved = marked.where("_loaded").select(*LOG_COLS, F.unix_date(F.to_date("updated_dttm")).cast("long").alias(DAY))
    if not moved.isEmpty():
        tables.commit({
            ARCHIVE: versioned.append(moved, f"{tables.root}/{ARCHIVE}", moved.schema, tables.version(ARCHIVE), key=DAY),
            LOG: versioned.publish(marked.where("not _loaded").select(*LOG_COLS), f"{tables.root}/{LOG}", ORDER_DATA_CHANGES),
        })
    return marked.groupBy(F.to_date("updated_dttm").alias("capture_date")).agg(
        F.count_if("_loaded").alias("archived"), F.count_if(~F.col("_loaded")).alias("kept")
    )


def history_load_rollback(spark: SparkSession, d: str, out_dir: str | None = None, day: dt.date = ROLLBACK_DAY) -> DataFrame:
    """Undo a faulty capture day: take its changes out of log and history and repair the orders they touched.

    Orders that lose history rows are chained anew from the rows left to them, which keep their
    fingerprints; all other rows stay as they are. Withdrawn rows, and history rows without an effective time
    that repaired orders lose, go to the table ``order_data_withdrawn``. Log, history and withdrawn rows
    change in one step. The next load cannot bring the day back, as the log lacks it too. A second run
    changes nothing. Only buckets of repaired orders are written anew.
    """
    tables = _table_set(spark, "history_load_rollback", out_dir)
    folder = {name: f"{tables.root}/{name}" for name in (LOG, HISTORY, WITHDRAWN)}
    if tables.version(HISTORY) is None:
        start, log = load(spark, d, HISTORY), load(spark, d, LOG)
        width = versioned.bucket_width(start.select(H.KEY), H.KEY)
        tables.commit({
            HISTORY: versioned.publish_buckets(start, folder[HISTORY], ORDER_DATA_HIST, H.KEY, width),
            LOG: versioned.publish(log, folder[LOG], ORDER_DATA_CHANGES),
        })
    log, history = tables.read(LOG, ORDER_DATA_CHANGES), tables.read(HISTORY, ORDER_DATA_HIST)
    # A range of times, not a function of them, so that scans can skip files.
    start, end = (F.lit(dt.datetime.combine(day + dt.timedelta(i), dt.time())).cast("timestamp_ntz") for i in (0, 1))
    faulty = (F.col("updated_dttm") >= start) & (F.col("updated_dttm") < end)
    bad_log, bad_history = log.where(faulty), history.where(faulty)
    if bad_log.isEmpty() and bad_history.isEmpty():
        return history.drop("hash")
    keys = bad_history.select(H.KEY).distinct().checkpoint(eager=True)
    touched = versioned.touched_buckets(keys, folder[HISTORY], H.KEY, tables.version(HISTORY))
    part = tables.read(HISTORY, ORDER_DATA_HIST, buckets=touched).where(~faulty)
    keys = broadcast_if_small(keys.where(F.col(H.KEY).isNotNull()))
    kept, left = part.join(keys, H.KEY, "left_anti"), part.join(keys, H.KEY, "left_semi")
    valid, timeless = H.split_rejected(left.groupBy(*LOG_COLS).agg(F.min("hash").alias("hash")))
    repaired = H.chain_versions(valid, raw=H.raw_keys(left)).select(kept.columns).unionByName(kept)
    aside = [rows.select(F.lit(name).alias("table"), *LOG_COLS) for name, rows in
             ((LOG, bad_log), (HISTORY, bad_history), (HISTORY, timeless))]
    aside = aside[0].unionByName(aside[1]).unionByName(aside[2])
    tables.commit({
        HISTORY: versioned.publish_buckets(
            repaired, folder[HISTORY], ORDER_DATA_HIST, H.KEY, replaced=touched, base=tables.version(HISTORY)
        ),
        LOG: versioned.publish(log.where(~faulty), folder[LOG], ORDER_DATA_CHANGES),
        WITHDRAWN: versioned.append(aside, folder[WITHDRAWN], aside.schema, tables.version(WITHDRAWN)),
    })
    return tables.read(HISTORY, ORDER_DATA_HIST).drop("hash")


def _references(tables: dict[str, DataFrame]) -> list[tuple[str, DataFrame, str, DataFrame]]:
    """Name, referring rows, referring column, and the values it may refer to."""
    party, contact, links = (tables[name] for name in ("counterparty", "counterparty_contact", "counterparty_x_uniq_counterparty"))
    changes = tables[LOG].select(*LOG_COLS).unionByName(tables[HISTORY].select(*LOG_COLS))
    operation: Column = F.col("operation_cd")
    customers = party.select("counterparty_rk")
    return [
        ("contact_customer", contact, "counterparty_rk", customers),
        ("link_customer", links, "counterparty_rk", customers),
        ("link_master", links, "uniq_counterparty_rk", customers),
        ("customer_type", party, "counterparty_type_cd", tables["dict_counterparty_type_cd"].select("counterparty_type_cd")),
        ("source_capture", tables["order_data"], "order_id", changes.select("order_id")),
        ("change_insert", tables[LOG].where(operation.isin("U", "D")), "order_id", changes.where(operation == "I").select("order_id")),
    ]


def warehouse_reference_check(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Check every reference between the tables, and set aside the rows that point nowhere.

    Orphan rows are written whole to ``<out>/orphans/<reference>``; the checked tables stay as they are.
    One row per reference: ``checked_rows``, ``null_rows`` (nothing to look up), ``orphan_rows`` and
    ``orphan_keys`` (their distinct values).
    """
    out = out_dir or work_path(spark, "warehouse_reference_check", fresh=True)
    counts = []
    for name, rows, column, targets in _references({table: load(spark, d, table) for table in TABLES}):
        known = targets.toDF(column).distinct()
        missing = rows.where(F.col(column).isNotNull()).join(known, column, "left_anti").select(rows.columns)
        orphans = spark.read.schema(rows.schema).parquet(versioned.publish(missing, f"{out}/orphans/{name}"))
        none, every = F.lit(0).cast("long"), F.count(F.lit(1))
        counts.append(rows.agg(every, F.count_if(F.col(column).isNull()), none, none).select(F.lit(name), "*"))
        counts.append(orphans.agg(none, none, every, F.count_distinct(column)).select(F.lit(name), "*"))
    columns = ["checked_rows", "null_rows", "orphan_rows", "orphan_keys"]
    lines = reduce(DataFrame.union, counts).toDF("reference", *columns)
    return lines.groupBy("reference").agg(*[F.sum(c).alias(c) for c in columns])
