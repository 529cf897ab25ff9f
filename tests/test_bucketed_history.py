"""Histories kept in buckets: loads rewrite only what they touch, and stopped loads leave no trace."""

import datetime as dt
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chronoledger.plans import orders
from chronoledger.schemas import HIST_COLS, LOG_COLS, OPEN_TS, ORDER_DATA_CHANGES, ORDER_DATA_HIST
from chronoledger.sources import versioned
from chronoledger.sources.tables import load


def rows_of(df, cols=HIST_COLS):
    return Counter(tuple(bytes(v) if isinstance(v, bytearray) else v for v in row) for row in df.select(*cols).collect())


def day(n, hour=0):
    return dt.datetime(2023, 6, n, hour)


def put(spark, folder, log, hist=None):
    """A tables folder with a log and a history made up for the test."""
    spark.createDataFrame(log, ORDER_DATA_CHANGES).write.mode("overwrite").parquet(f"{folder}/order_data_changes.parquet")
    if hist is not None:
        hist.write.parquet(f"{folder}/order_data_hist.parquet")


def expected_history(log, hist):
    """The rule, row by row: orders with new rows are chained anew, all others stay as they are."""
    effective = lambda r: r["updated_dttm"] if r["operation_cd"] == "D" else r["update_dttm"]
    key = lambda r: tuple(r[c] for c in LOG_COLS)
    seen = {key(r) for r in hist}
    new = {key(r): r for r in log if key(r) not in seen and r["order_id"] is not None and effective(r) is not None}
    touched = {r["order_id"] for r in new.values()}
    out = Counter(tuple(r[c] for c in LOG_COLS + HIST_COLS[7:]) for r in hist if r["order_id"] not in touched)
    low = lambda v: (v is not None, v)
    orders_rows = defaultdict(dict)
    for r in [*hist, *new.values()]:
        if r["order_id"] in touched and effective(r) is not None:
            orders_rows[r["order_id"]][key(r)] = r
    for own in orders_rows.values():
        chain = sorted(own.values(), key=lambda r: (effective(r), low(r["updated_dttm"]), "IUD".index(r["operation_cd"]),
                                                    low(r["status_nm"]), low(r["create_dttm"]), low(r["update_dttm"])))
        for r, following in zip(chain, [*chain[1:], None]):
            deleted = r["operation_cd"] == "D"
            end = effective(following) if following else OPEN_TS
            out[(*key(r), effective(r), end, "1" if deleted else "0", effective(r) if deleted else None)] += 1
    return out


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_partition_rewrite_follows_the_rule(spark, small_dir, scratch, tables):
    source = str(Path(small_dir).parent / tables)
    if not Path(source).exists():
        pytest.skip("no such tables")
    found = rows_of(orders.order_history_partition_rewrite(spark, source, scratch), LOG_COLS + HIST_COLS[7:])
    log, hist = (load(spark, source, name).collect() for name in ("order_data_changes", "order_data_hist"))
    assert found == expected_history(log, hist)


def test_untouched_buckets_keep_their_files(spark, small_dir, scratch):
    log = load(spark, small_dir, "order_data_changes")
    tables, out = f"{scratch}/tables", f"{scratch}/out"
    first = log.where("updated_dttm < '2023-07-01'").collect()
    put(spark, tables, first, load(spark, small_dir, "order_data_hist"))
    before = orders.order_history_partition_rewrite(spark, tables, out)
    table = f"{out}/order_data_hist"
    files, old = versioned.bucket_files(spark, table), rows_of(before)
    assert len(files) > 10

    orders.order_history_partition_rewrite(spark, tables, out)
    assert versioned.bucket_files(spark, table) == files

    known = [r.order_id for r in before.where("order_id is not null").select("order_id").distinct().orderBy("order_id").limit(3).collect()]
    new = [(k, "sent", day(1), day(20, 5), "U", day(20, 5)) for k in known] + [(None, "sent", day(1), day(2), "U", day(2))]
    put(spark, tables, [*first, *new])
    after = orders.order_history_partition_rewrite(spark, tables, out)
    now = versioned.bucket_files(spark, table)
    changed = {number for number in files if files[number] != now[number]}
    assert len(changed) <= 3 and set(now) == set(files)
    assert rows_of(before) == old  # the version before stays readable
    others = ~F.col("order_id").isin(known) | F.col("order_id").isNull()
    assert rows_of(after.where(others)) == rows_of(before.where(others))
    assert after.where("updated_dttm = '2023-06-20 05:00:00'").count() == 3
    assert versioned.read_latest(spark, f"{out}/rejected", ORDER_DATA_CHANGES).where("updated_dttm = '2023-06-02'").count() == 1


def test_a_stopped_load_leaves_the_old_state(spark, small_dir, scratch):
    table = f"{scratch}/order_data_hist"
    before = rows_of(orders.order_history_partition_rewrite(spark, small_dir, scratch))
    hist = versioned.read_latest(spark, table, ORDER_DATA_HIST)
    # What a load leaves that stops after writing its files: a version without a commit file.
    hist.limit(5).write.parquet(f"{table}/version-000009/_bucket=0")
    assert rows_of(versioned.read_latest(spark, table, ORDER_DATA_HIST)) == before
    assert rows_of(orders.order_history_partition_rewrite(spark, small_dir, scratch)) == before


def test_rows_outside_the_replaced_buckets_are_refused(spark, scratch):
    rows = spark.range(100).selectExpr("id as order_id")
    versioned.publish_buckets(rows, scratch, rows.schema, "order_id", width=10)
    with pytest.raises(ValueError):
        versioned.publish_buckets(rows, scratch, rows.schema, "order_id", replaced=[1])
    assert versioned.read_latest(spark, scratch, rows.schema).count() == 100
    versioned.publish_buckets(rows.where("order_id = 12"), scratch, rows.schema, "order_id", replaced=[1, 2])
    left = sorted(r.order_id for r in versioned.read_latest(spark, scratch, rows.schema).collect())
    assert left == [*range(10), 12, *range(30, 100)]
    assert versioned.read_latest(spark, scratch, rows.schema, [1, 77]).collect() == [(12,)]


def test_loads_by_days_equal_one_load(spark, small_dir, scratch):
    log = load(spark, small_dir, "order_data_changes").collect()
    for name, job in (("chained", orders.order_history_load_chained), ("rewrite", orders.order_history_partition_rewrite)):
        tables = f"{scratch}/{name}-tables"
        hist = spark.createDataFrame([], ORDER_DATA_HIST)
        for i, end in enumerate((dt.datetime(2023, 7, 15), dt.datetime(2024, 1, 1))):
            put(spark, tables, [r for r in log if r.updated_dttm < end], hist if i == 0 else None)
            split = job(spark, tables, f"{scratch}/{name}-split")
        assert rows_of(split) == rows_of(job(spark, tables, f"{scratch}/{name}-once"))
