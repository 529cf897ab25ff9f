"""Properties of the history merges on made-up logs with a hot key, late rows and key reuse."""

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from chronoledger.operators import history as H
from chronoledger.plans import orders as order_jobs
from chronoledger.schemas import HIST_COLS, LOG_COLS, OPEN_TS, ORDER_DATA_CHANGES, ORDER_DATA_HIST
from chronoledger.sources.tables import table_path

BASE = dt.datetime(2023, 5, 18)


def made_up_log(n=400, days=5, seed=11):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        key = 100042 if rnd.random() < 0.3 else rnd.randint(1, 30)
        cap = BASE + dt.timedelta(days=rnd.randint(0, days - 1), seconds=rnd.randint(0, 86399))
        op = rnd.choice("IUUUD")
        upd = cap if op != "D" else cap - dt.timedelta(hours=rnd.randint(0, 5))
        status = rnd.choice(["created", "formed", "sent", "delivered", "cancellation", None])
        rows.append((key, status, BASE, upd, op, cap))
    rows += rows[:10]  # replayed rows
    return rows


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(made_up_log(), ORDER_DATA_CHANGES)


def _sorted(df):
    return sorted(map(tuple, df.select(*HIST_COLS).collect()), key=str)


def test_chained_any_split_gives_same_history(spark, log):
    full = H.chained_history(log)
    hist = spark.createDataFrame([], ORDER_DATA_HIST)
    for part in range(3):
        batch = log.where(F.abs(F.hash(*LOG_COLS)) % 3 == part)
        hist = H.merge_chained(hist, H.stage_changes(batch, hist)).checkpoint()
    assert _sorted(hist) == _sorted(full)
    again = H.merge_chained(hist, H.stage_changes(log, hist))
    assert _sorted(again) == _sorted(full)


def test_chained_has_one_open_version_and_no_gaps(spark, log):
    spark.conf.set("spark.chronoledger.hotKeyRows", "20")
    try:
        rows = H.chained_history(log).collect()
    finally:
        spark.conf.unset("spark.chronoledger.hotKeyRows")
    by_key = {}
    for r in rows:
        by_key.setdefault(r.order_id, []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: (r.valid_from_dttm, r.valid_to_dttm))
        assert sum(r.valid_to_dttm == OPEN_TS for r in versions) == 1
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to_dttm == b.valid_from_dttm


def _duckdb_daily_replay(log_rows, hist_rows):
    """The close-append merge run day by day as UPDATE and INSERT statements."""
    con = duckdb.connect()
    con.execute(
        "CREATE TABLE log (order_id BIGINT, status_nm VARCHAR, create_dttm TIMESTAMP, update_dttm TIMESTAMP, "
        "operation_cd VARCHAR, updated_dttm TIMESTAMP)"
    )
    con.execute(
        "CREATE TABLE hist (order_id BIGINT, status_nm VARCHAR, create_dttm TIMESTAMP, update_dttm TIMESTAMP, "
        "operation_cd VARCHAR, updated_dttm TIMESTAMP, valid_from_dttm TIMESTAMP, valid_to_dttm TIMESTAMP, "
        "deleted_flg VARCHAR, deleted_dttm TIMESTAMP)"
    )
    con.executemany("INSERT INTO log VALUES (?, ?, ?, ?, ?, ?)", log_rows)
    con.executemany("INSERT INTO hist VALUES (?, ?, ?, ?, ?, ?, ?, ?, ?, ?)", hist_rows)
    six = "order_id, status_nm, create_dttm, update_dttm, operation_cd, updated_dttm"
    for (day,) in con.execute("SELECT DISTINCT CAST(updated_dttm AS DATE) FROM log ORDER BY 1").fetchall():
        con.execute(
            f"CREATE OR REPLACE TABLE stage AS SELECT {six} FROM log WHERE CAST(updated_dttm AS DATE) = ? "
            f"EXCEPT SELECT {six} FROM hist", [day]
        )
        con.execute(
            "UPDATE hist SET valid_to_dttm = (SELECT max(update_dttm) FROM stage s WHERE s.order_id = hist.order_id "
            "AND s.operation_cd IN ('U', 'D')) WHERE order_id IN (SELECT order_id FROM stage "
            "WHERE operation_cd IN ('U', 'D')) AND valid_from_dttm = (SELECT max(valid_from_dttm) FROM hist x "
            "WHERE x.order_id = hist.order_id)"
        )
        con.execute(
            f"INSERT INTO hist SELECT {six}, update_dttm, TIMESTAMP '2999-12-31 23:59:59', "
            "CASE WHEN operation_cd = 'D' THEN '1' ELSE '0' END, CASE WHEN operation_cd = 'D' THEN update_dttm END "
            "FROM stage"
        )
    return con.execute(f"SELECT {six}, valid_from_dttm, valid_to_dttm, deleted_flg, deleted_dttm FROM hist").fetchall()


def test_daily_replay_closed_form_matches_day_by_day(spark, log, tmp_path):
    folder = str(tmp_path / "tables")
    start = H.load_close_append(log.where(F.col("updated_dttm") < BASE + dt.timedelta(days=1)),
                             spark.createDataFrame([], ORDER_DATA_HIST))
    start.write.parquet(table_path(folder, "order_data_hist"))
    log.write.parquet(table_path(folder, "order_data_changes"))
    cols = [c for c in HIST_COLS if c != "hash"]
    closed = sorted(map(tuple, order_jobs.history_after_daily_loads(spark, folder).select(*cols).collect()), key=str)
    looped = sorted(
        map(tuple, order_jobs.replay_daily_loads(spark, folder, str(tmp_path / "out")).select(*cols).collect()), key=str
    )
    oracle = sorted(
        _duckdb_daily_replay([tuple(r) for r in log.collect()], [tuple(r) for r in start.select(*cols).collect()]),
        key=str,
    )
    assert closed == looped == oracle


def test_chained_load_rerun_with_more_log_equals_full_chain(spark, log, tmp_path):
    folder, out = str(tmp_path / "tables"), str(tmp_path / "out")
    first_days = log.where(F.col("updated_dttm") < BASE + dt.timedelta(days=2))
    start = H.load_close_append(log.where(F.col("updated_dttm") < BASE + dt.timedelta(days=1)),
                                spark.createDataFrame([], ORDER_DATA_HIST))
    start.write.parquet(table_path(folder, "order_data_hist"))
    first_days.write.parquet(table_path(folder, "order_data_changes"))
    order_jobs.order_history_load_chained(spark, folder, out)
    # the log grows: a second run merges only what the published chain has not seen
    log.write.mode("overwrite").parquet(table_path(folder, "order_data_changes"))
    got = order_jobs.order_history_load_chained(spark, folder, out)
    want = H.chained_history(log, start)
    assert _sorted(got) == _sorted(want)
    again = order_jobs.order_history_load_chained(spark, folder, out)
    assert _sorted(again) == _sorted(want)
