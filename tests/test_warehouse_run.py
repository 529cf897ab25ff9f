"""The whole scheduled run: same tables wherever it was stopped; log files are taken in once."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chronoledger.operators import changes as C
from chronoledger.operators import history as H
from chronoledger.plans import orders
from chronoledger.plans.warehouse import HISTORY, LOG, SOURCE, STAGE, run_warehouse
from chronoledger.schemas import HIST_COLS, LOG_COLS, ORDER_DATA, ORDER_DATA_CHANGES, ORDER_DATA_HIST, ORDER_DATA_STAGE
from chronoledger.sources.ledger import TableSet
from chronoledger.sources.tables import load

AT = dt.datetime(2023, 8, 18)
SCHEMAS = {SOURCE: ORDER_DATA, LOG: ORDER_DATA_CHANGES, STAGE: ORDER_DATA_STAGE, HISTORY: ORDER_DATA_HIST}


def updates(table):
    return table.where("order_id % 10 = 0").select("order_id", F.lit("delay").alias("status_nm")).distinct()


def deletes(table):
    return table.where("order_id % 10 = 1").select("order_id").distinct()


def rows_of(df):
    return Counter(tuple(bytes(v) if isinstance(v, bytearray) else v for v in row) for row in df.collect())


def run(spark, tables_dir, out, at=AT):
    run_warehouse(spark, tables_dir, out, at, 5, updates, deletes)
    tables = TableSet(spark, out)
    return {name: rows_of(tables.read(name, schema)) for name, schema in SCHEMAS.items()}


@pytest.fixture(scope="module")
def whole(spark, small_dir, tmp_path_factory):
    return run(spark, small_dir, str(tmp_path_factory.mktemp("whole")))


def test_run_equals_its_steps(spark, small_dir, whole):
    source, log, hist = (load(spark, small_dir, name) for name in (SOURCE, LOG, HISTORY))
    first, inserted = C.insert_rows(source, 5, AT)
    second, updated = C.update_rows(first, updates(first), AT + dt.timedelta(seconds=1))
    third, deleted = C.delete_rows(second, deletes(second), AT + dt.timedelta(seconds=2))
    everything = log.unionByName(inserted).unionByName(updated).unionByName(deleted)
    assert whole[SOURCE] == rows_of(third)
    assert whole[LOG] == rows_of(everything)
    assert whole[STAGE] == rows_of(H.stage_changes(everything, hist))
    assert whole[HISTORY] == rows_of(H.load_increment(everything, hist, "close_append").select(*HIST_COLS))


class Stopped(Exception):
    pass


@pytest.mark.parametrize("steps", [1, 3, 5])
def test_a_stopped_run_goes_on_at_its_step(spark, small_dir, scratch, whole, monkeypatch, steps):
    commit, done = TableSet.commit, []

    def stop(self, *args):
        # The step has written its tables, but does not count yet.
        if len(done) == steps:
            raise Stopped
        done.append(args)
        commit(self, *args)

    monkeypatch.setattr(TableSet, "commit", stop)
    with pytest.raises(Stopped):
        run(spark, small_dir, scratch)
    monkeypatch.setattr(TableSet, "commit", commit)
    assert run(spark, small_dir, scratch) == whole
    # A finished run changes nothing.
    before = TableSet(spark, scratch)._number
    assert run(spark, small_dir, scratch) == whole and TableSet(spark, scratch)._number == before


def test_two_writers_do_not_overwrite_each_other(spark, scratch):
    one, other = TableSet(spark, scratch), TableSet(spark, scratch)
    one.commit({"t": f"{scratch}/t/version-000001"})
    with pytest.raises(RuntimeError):
        other.commit({"t": f"{scratch}/t/version-000002"})
    assert TableSet(spark, scratch).version("t") == f"{scratch}/t/version-000001"


def test_log_files_are_taken_in_once(spark, small_dir, scratch):
    folder, out = f"{scratch}/tables", f"{scratch}/out"
    log = load(spark, small_dir, LOG)
    path = f"{folder}/order_data_changes.parquet"
    stored = lambda name: TableSet(spark, out).read(name, spark.read.parquet(path).schema).select(*LOG_COLS)
    log.limit(300).coalesce(2).write.parquet(path)
    first = orders.change_log_ingest(spark, folder, out)
    assert first.count() == 300
    orders.change_log_ingest(spark, folder, out)
    assert stored(LOG).count() + stored("quarantine").count() == 300
    # A row without a key or an operation, made up for the test.
    odd = [(None, "sent", AT, AT, "U", AT), (1, "sent", AT, AT, None, AT), (2, "sent", AT, AT, "U", AT)]
    spark.createDataFrame(odd, ORDER_DATA_CHANGES).coalesce(1).write.mode("append").parquet(path)
    reasons = Counter(r.reject_reason for r in orders.change_log_ingest(spark, folder, out).collect())
    assert sum(reasons.values()) == 303
    assert stored(LOG).count() == reasons[None] and stored("quarantine").count() == 303 - reasons[None]
    assert stored(LOG).where(F.col("updated_dttm") == AT).count() == 1
