"""Constraint sinks, approximate aggregates and plan shapes."""

import pytest
from pyspark.sql import functions as F

from chronoledger.operators import history as H
from chronoledger.operators import lifecycle as LC
from chronoledger.plans import contacts as contact_jobs
from chronoledger.plans import orders as order_jobs
from chronoledger.sources.constraints import ConstraintViolation, write_checked
from chronoledger.sources.tables import load


def test_sink_refuses_violations(spark, small_dir, tmp_path):
    log = load(spark, small_dir, "order_data_changes")
    checks = order_jobs.change_log_constraint_check(spark, small_dir)
    if any(r.violations for r in checks.collect()):
        with pytest.raises(ConstraintViolation):
            write_checked(log, checks, str(tmp_path / "log"))
    clean = log.where(F.col("order_id").isNotNull()).dropDuplicates(["order_id", "operation_cd", "updated_dttm"])
    from chronoledger.operators.quality import change_log_violations

    write_checked(clean, change_log_violations(clean), str(tmp_path / "clean"))
    assert spark.read.parquet(str(tmp_path / "clean")).count() == clean.count()
    contact_checks = {r.check_name: r.violations for r in contact_jobs.contact_key_check(spark, small_dir).collect()}
    assert set(contact_checks) == {"contact_desc_not_null", "contact_desc_unique"}


def test_approx_distinct_orders_within_five_percent(spark, small_dir):
    log = load(spark, small_dir, "order_data_changes")
    got = {r.day: r.approx_orders for r in order_jobs.approx_distinct_orders_per_day(spark, small_dir).collect()}
    exact = {
        r.day: r.n
        for r in log.where(F.col("order_id").isNotNull()).groupBy(F.to_date("updated_dttm").alias("day"))
        .agg(F.count_distinct("order_id").alias("n")).collect()
    }
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_duration_quantiles_pick_observed_values_near_their_rank(spark, small_dir):
    chained = H.chained_history(load(spark, small_dir, "order_data_changes"))
    durations = {}
    for r in LC.closed_durations(chained).collect():
        durations.setdefault(r.status_nm, []).append(r.seconds)
    for r in LC.status_duration_quantiles(chained).collect():
        values = sorted(durations[r.status_nm])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = q * n - 0.01 * n - 1, q * n + 0.01 * n + 1
            allowed = {values[i - 1] for i in range(1, n + 1) if lo <= i <= hi}
            assert got in allowed


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [order_jobs.history_chained_from_log, order_jobs.current_orders, order_jobs.history_overlaps,
     order_jobs.history_after_daily_loads, contact_jobs.build_phone_mart, contact_jobs.duplicate_phone_counts],
)
def test_plans_have_no_cartesian_product_or_python(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_checked_jobs_write_nothing_when_counts_are_not_zero(spark, small_dir, tmp_path):
    import os

    checks = order_jobs.change_log_constraint_check(spark, small_dir, out_dir=str(tmp_path / "log"))
    refused = any(r.violations for r in checks.collect())
    assert os.path.exists(tmp_path / "log" / "order_data_changes") != refused
    checks = contact_jobs.contact_key_check(spark, small_dir, out_dir=str(tmp_path / "contacts"))
    refused = any(r.violations for r in checks.collect())
    assert os.path.exists(tmp_path / "contacts" / "counterparty_contact") != refused


def test_insert_rows_numbers_new_rows_after_the_greatest_key(spark):
    from chronoledger.operators import changes as C
    from chronoledger.schemas import ORDER_DATA

    # a made-up source table with a NULL key and a repeated key
    table = spark.createDataFrame([(3, "sent", None, None), (7, "created", None, None), (7, "created", None, None),
                                   (None, "formed", None, None)], ORDER_DATA)
    new = spark.createDataFrame([(f"s{i:03d}",) for i in range(250)], "status_nm string").repartition(7)
    out, log = C.insert_rows(table, new, "2023-08-18 00:00:00", order=[F.col("status_nm")])
    added = sorted((r.order_id, r.status_nm) for r in log.collect())
    assert added == [(8 + i, f"s{i:03d}") for i in range(250)]
    assert out.count() == 254 and {r.operation_cd for r in log.collect()} == {"I"}
    empty = spark.createDataFrame([], ORDER_DATA)
    _, first = C.insert_rows(empty, 2, "2023-08-18 00:00:00")
    assert sorted(r.order_id for r in first.collect()) == [1, 2]
