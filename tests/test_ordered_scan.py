"""The skew-aware ordered scan equals one window per key, with and without hot keys."""

import random

import pytest
from pyspark.sql import functions as F

from chronoledger.operators.contacts import count_ends_within
from chronoledger.operators.sequence import _split_ties, asc, desc, ordered_scan, plain_ordered_scan


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 40)  # key 1 holds about 40% of rows
        if rnd.random() < 0.02:
            key = None
        v = rnd.randint(0, 500) if rnd.random() > 0.03 else None
        rows.append((key, v, rnd.randint(0, 3), i, rnd.randint(-5, 5)))
    return rows


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(_rows(), "k long, v long, w int, id long, x long")


@pytest.mark.parametrize("hot_rows", [50, 400, 10**9])
def test_matches_plain_window(frame, hot_rows):
    order = [asc("v"), desc(F.col("w"), nulls_first=False), asc("id")]
    args = dict(
        running={"rn": F.lit(1), "cum": F.col("x")},
        following={"nxt": F.col("id"), "nxt_v": F.col("v")},
        preceding_max={"pm": F.col("x")},
    )
    got = ordered_scan(frame, ["k"], order, split_value=F.coalesce(F.col("v"), F.lit(-1)), hot_rows=hot_rows, **args)
    want = plain_ordered_scan(frame, ["k"], order, **args)
    cols = ["k", "v", "w", "id", "x", "rn", "cum", "nxt", "nxt_v", "pm"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == sorted(
        map(tuple, want.select(*cols).collect()), key=str
    )


def test_interval_counts_match_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        number = rnd.choice(["+1", "+2", "+3", None]) if rnd.random() > 0.5 else "+1"  # "+1" is hot
        lo = rnd.randint(0, 60) if rnd.random() > 0.05 else None
        hi = (lo + rnd.randint(-5, 30)) if lo is not None and rnd.random() > 0.05 else None
        rows.append((i, number, lo, hi))
    df = spark.createDataFrame(rows, "id long, num string, lo int, hi int").select(
        "id", "num",
        F.date_add(F.lit("2023-01-01").cast("date"), F.col("lo")).alias("lo"),
        F.date_add(F.lit("2023-01-01").cast("date"), F.col("hi")).alias("hi"),
    )
    spark.conf.set("spark.chronoledger.hotKeyRows", "40")
    try:
        counts = {(r.num, r.lo, r.hi): r.n for r in count_ends_within(df, "num", "lo", "hi").collect()}
    finally:
        spark.conf.unset("spark.chronoledger.hotKeyRows")
    data = df.collect()
    for r in data:
        brute = sum(1 for o in data if r.num is not None and o.num == r.num and o.hi is not None
                    and r.lo is not None and r.hi is not None and r.lo <= o.hi <= r.hi)
        assert counts.get((r.num, r.lo, r.hi), 0) == brute


def test_version_gaps_and_overlaps_match_brute_force(spark):
    import datetime as dt

    from chronoledger.operators.quality import overlapping_versions, version_gaps

    rnd = random.Random(5)
    base = dt.datetime(2023, 5, 18)
    rows = []
    for _ in range(500):
        key = 1 if rnd.random() < 0.5 else rnd.randint(2, 12)  # key 1 is hot
        start = rnd.randint(0, 2000)
        end = start + rnd.choice([0, 0, rnd.randint(1, 60)])
        rows.append((key, base + dt.timedelta(minutes=start), base + dt.timedelta(minutes=end)))
    df = spark.createDataFrame(rows, "order_id long, valid_from_dttm timestamp_ntz, valid_to_dttm timestamp_ntz")
    spark.conf.set("spark.chronoledger.hotKeyRows", "60")
    try:
        gaps = {r.order_id: (r.gaps, r.gap_seconds) for r in version_gaps(df).collect()}
        over = {r.order_id: r.overlapping_rows for r in overlapping_versions(df).collect()}
    finally:
        spark.conf.unset("spark.chronoledger.hotKeyRows")
    for key in {r[0] for r in rows}:
        mine = sorted((f, t) for k, f, t in rows if k == key)
        want_gaps, reach = [], mine[0][1]
        for f, t in mine[1:]:
            if f > reach:
                want_gaps.append((f - reach).total_seconds())
            reach = max(reach, t)
        if want_gaps:
            assert gaps[key] == (len(want_gaps), sum(want_gaps))
        else:
            assert key not in gaps
        live = [(f, t) for f, t in mine if f < t]
        n = sum(1 for i, (f, t) in enumerate(live)
                if any(j != i and f < t2 and f2 < t for j, (f2, t2) in enumerate(live)))
        assert over.get(key, 0) == n


def test_a_hot_key_is_cut_inside_a_long_run_of_ties(spark):
    # Ids of one key that lie close together, far from zero and from those of another key.
    rows = spark.range(3000).selectExpr("id % 2 as k", "cast(7 as double) as _split", "cast(1000000000 + id as double) as _tie")
    rows = rows.unionAll(spark.createDataFrame([(3, 7.0, 5.0)], "k long, _split double, _tie double"))
    hot = rows.groupBy("k").count().where("count > 1")
    split = {r.k: (r.n, r.lo, r.hi) for r in _split_ties(rows, ["k"], hot).groupBy("k").agg(
        F.count_distinct("_split").alias("n"), F.min("_split").alias("lo"), F.max("_split").alias("hi")).collect()}
    assert split[3] == (1, 7, 7)
    assert all(split[k][0] == 1500 and split[k][1] == 7 and split[k][2] < 8 for k in (0, 1))


def test_numbers_of_tied_rows_in_a_hot_key(spark):
    rows = spark.range(2000).selectExpr("1 as k", "id div 900 as v", "5000000000 + id * 3 as id")
    found = ordered_scan(rows, ["k"], [asc("v"), asc("id")], F.col("v"), running={"n": F.lit(1)}, hot_rows=50, tie_value=F.col("id"))
    assert [r.n for r in found.orderBy("id").collect()] == list(range(1, 2001))
