"""Streaming jobs: results equal the batch results, survive a restart and ignore replays."""

import pytest
from pyspark.sql import functions as F

from chronoledger.operators import history as H
from chronoledger.operators import lifecycle as LC
from chronoledger.schemas import HIST_COLS, ORDER_DATA, ORDER_DATA_HIST
from chronoledger.sources import versioned
from chronoledger.sources.tables import load
from chronoledger.streaming import jobs as S


def _sorted(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=str)


@pytest.fixture(scope="module")
def parts(spark, small_dir, tmp_path_factory):
    """The small log written as several files, split by capture week."""
    log = load(spark, small_dir, "order_data_changes")
    folder = str(tmp_path_factory.mktemp("log_parts"))
    weeks = sorted(r[0] for r in log.select(F.weekofyear("updated_dttm")).distinct().collect())
    paths = []
    for i, chunk in enumerate([weeks[: len(weeks) // 2], weeks[len(weeks) // 2:]]):
        p = f"{folder}/part{i}"
        log.where(F.weekofyear("updated_dttm").isin(chunk)).coalesce(2).write.parquet(p)
        paths.append(p)
    return log, paths


def test_history_stream_restart_and_replay(spark, small_dir, parts, tmp_path):
    log, paths = parts
    hist = load(spark, small_dir, "order_data_hist")
    src = str(tmp_path / "incoming")
    out, ck = str(tmp_path / "hist"), str(tmp_path / "ck")
    # first run sees the first half of the files, one file per micro-batch
    for f in spark.read.parquet(paths[0]).inputFiles():
        spark.read.parquet(f).write.mode("append").parquet(src)
    S.stream_history(S.read_log_stream(spark, src, 1), out, ck, initial=hist).awaitTermination()
    first = versioned.latest_version(spark, out)
    # restart after more files arrived, with a replay of already processed rows
    spark.read.parquet(paths[1]).write.mode("append").parquet(src)
    spark.read.parquet(paths[0]).limit(50).write.mode("append").parquet(src)
    S.stream_history(S.read_log_stream(spark, src, 1), out, ck, initial=hist).awaitTermination()
    assert versioned.latest_version(spark, out) != first
    got = versioned.read_latest(spark, out, ORDER_DATA_HIST)
    want = H.chained_history(log, hist)
    assert _sorted(got, HIST_COLS) == _sorted(want, HIST_COLS)
    # a third run with nothing new publishes nothing
    last = versioned.latest_version(spark, out)
    S.stream_history(S.read_log_stream(spark, src, 1), out, ck, initial=hist).awaitTermination()
    assert versioned.latest_version(spark, out) == last


def test_current_orders_stream_matches_batch(spark, parts, tmp_path):
    log, paths = parts
    src = str(tmp_path / "incoming")
    table, ck = str(tmp_path / "current"), str(tmp_path / "ck")
    # late half first: rows that sort before what is already stored must not win
    spark.read.parquet(paths[1]).write.parquet(src)
    S.stream_current_orders(S.read_log_stream(spark, src, 1), table, ck).awaitTermination()
    spark.read.parquet(paths[0]).write.mode("append").parquet(src)
    spark.read.parquet(paths[1]).limit(40).write.mode("append").parquet(src)  # a replay
    S.stream_current_orders(S.read_log_stream(spark, src, 1), table, ck).awaitTermination()
    got = versioned.read_latest(spark, table, ORDER_DATA)
    want = H.live_orders(H.last_change(H.distinct_changes(log)))
    assert _sorted(got, got.columns) == _sorted(want, got.columns)


def test_change_rate_stream_counts_late_rows(spark, parts, tmp_path):
    log, paths = parts
    src = str(tmp_path / "incoming")
    spark.read.parquet(paths[1]).write.parquet(src)
    out, ck = str(tmp_path / "rate"), str(tmp_path / "ck")

    def run():
        counts = S.change_rate_counts(S.read_log_stream(spark, src, 1))
        q = (counts.writeStream.outputMode("update").foreachBatch(S.rate_handler(out))
             .option("checkpointLocation", ck).trigger(availableNow=True).start())
        q.awaitTermination()

    run()
    spark.read.parquet(paths[0]).write.mode("append").parquet(src)  # earlier windows arrive late
    run()
    got = versioned.read_latest(spark, out, S.RATE)
    want = LC.change_rate(log)
    assert _sorted(got, ["window_start", "operation_cd", "changes"]) == _sorted(
        want, ["window_start", "operation_cd", "changes"])


def test_history_is_dealt_to_buckets_without_fingerprints(spark, small_dir, tmp_path, monkeypatch):
    """Fingerprints do not compress: they are computed where versions are written, not shuffled."""
    log, hist = load(spark, small_dir, "order_data_changes"), load(spark, small_dir, "order_data_hist")
    write, dealt = versioned._write_by_key, []
    monkeypatch.setattr(versioned, "_write_by_key", lambda df, *rest: dealt.append(df.columns) or write(df, *rest))
    S.history_batch_handler(str(tmp_path / "hist"), hist)(log, 0)
    assert len(dealt) == 2 and not any("hash" in columns for columns in dealt)
    found = versioned.read_latest(spark, str(tmp_path / "hist"), ORDER_DATA_HIST)
    assert _sorted(found, HIST_COLS) == _sorted(H.chained_history(log, hist), HIST_COLS)
