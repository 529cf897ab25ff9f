"""Erasure, mart periods and the reach report against plain Python, on the small tables and rows made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chronoledger.operators import contacts as K
from chronoledger.operators.components import connected_components
from chronoledger.operators.erasure import erased_keys
from chronoledger.operators.periods import merged_periods
from chronoledger.plans import contacts as jobs
from chronoledger.schemas import COUNTERPARTY_LINKS, TABLES
from chronoledger.sources.ledger import TableSet
from chronoledger.sources.tables import load

RUN_DATE = dt.date(2023, 5, 5)


def reached(edges, starts):
    """Everything that edges join to the starts, by breadth-first search."""
    beside = defaultdict(set)
    for a, b in edges:
        beside[a].add(b)
        beside[b].add(a)
    found, ahead = set(starts), list(starts)
    while ahead:
        for other in beside[ahead.pop()] - found:
            found.add(other)
            ahead.append(other)
    return found


def test_components_of_chains_stars_and_random_graphs(spark):
    r = random.Random(1)
    names = r.sample(range(10**6), 900)
    edges = list(zip(names[:299], names[1:300]))  # a chain in no order
    edges += [(names[300], n) for n in names[301:500]]
    edges += [(r.choice(names[500:]), r.choice(names[500:])) for _ in range(250)]
    edges += [(5, 5), (names[0], names[1])]
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert set(found) == {n for edge in edges for n in edge}
    for node in r.sample(sorted(found), 60) + [names[150], 5]:
        assert found[node] == min(reached(edges, [node]))
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_erased_keys_follow_master_links_only(spark):
    links = [(1, 2, "MDMP"), (3, 2, "MDMP"), (3, 4, "MDMP"), (5, 4, "mdmp"), (6, None, "MDMP"), (7, 7, "MDMP"), (1, 2, "MDMP"), (8, 9, "WAYN")]
    keys = lambda *asked: {row[0] for row in erased_keys(
        spark.createDataFrame(links, COUNTERPARTY_LINKS), spark.createDataFrame([(k,) for k in asked], "k long")).collect()}
    assert keys(4) == {1, 2, 3, 4}
    assert keys(6, 7, 8, None, 8) == {6, 7, 8}
    assert keys(99) == {99} and keys() == set()


def test_erasure_of_all_tables(spark, small_dir, scratch):
    requested = load(spark, small_dir, "counterparty").select("counterparty_rk").where("counterparty_rk % 7 = 0")
    left = jobs.erase_customers(spark, small_dir, requested, scratch)
    links = load(spark, small_dir, "counterparty_x_uniq_counterparty").collect()
    edges = [(l[0], l[1]) for l in links if l.src_cd == "MDMP" and l[1] is not None]
    gone = reached(edges, {row[0] for row in requested.collect()})
    assert len(gone) > requested.distinct().count()
    contacts = load(spark, small_dir, "counterparty_contact").collect()
    assert Counter(left.collect()) == Counter(c for c in contacts if c.counterparty_rk not in gone)
    tables = TableSet(spark, scratch)
    rest = {name: tables.read(name, TABLES[name]) for name in ("counterparty", "counterparty_x_uniq_counterparty")}
    assert Counter(rest["counterparty_x_uniq_counterparty"].collect()) == Counter(l for l in links if not gone & {l[0], l[1]})
    assert Counter(rest["counterparty"].collect()) == Counter(
        p for p in load(spark, small_dir, "counterparty").collect() if p.counterparty_rk not in gone)
    mart = tables.read("phone_mart", jobs.PHONE_MART)
    assert mart.count() > 0 and not gone & {row[0] for row in mart.select("mdm_customer_rk").collect()}
    # A second run removes nothing more, and only its own versions count from then on.
    again = jobs.erase_customers(spark, small_dir, requested, scratch)
    assert Counter(again.collect()) == Counter(left.collect())
    after = TableSet(spark, scratch)
    assert len(after.superseded(["counterparty_contact"])) == 1
    assert after.version("counterparty_contact") != tables.version("counterparty_contact")


@pytest.mark.parametrize("hot_rows", [None, 5])
def test_merged_periods(spark, hot_rows):
    r = random.Random(2)
    start = dt.date(2020, 1, 1)
    rows = [(r.choice([1, 1, 2, 3]), start + dt.timedelta(a), start + dt.timedelta(a + r.choice([0, 1, 5, 30])))
            for a in (r.randrange(600) for _ in range(120))]
    if hot_rows:
        spark.conf.set("spark.chronoledger.hotKeyRows", str(hot_rows))
    try:
        table = spark.createDataFrame(rows, "k int, a date, b date")
        found = sorted(map(tuple, merged_periods(table, ["k"], "a", "b").select("k", "a", "b").collect()))
    finally:
        spark.conf.unset("spark.chronoledger.hotKeyRows")
    expected = []
    for key in (1, 2, 3):
        days = sorted({a + dt.timedelta(i) for k, a, b in rows if k == key for i in range((b - a).days + 1)})
        for day in days:
            if expected and expected[-1][0] == key and expected[-1][2] == day - dt.timedelta(1):
                expected[-1][2] = day
            else:
                expected.append([key, day, day])
    assert found == [tuple(e) for e in expected]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_periods_give_the_mart_of_any_day(spark, small_dir, tables):
    source = str(Path(small_dir).parent / tables)
    if not Path(source).exists():
        pytest.skip("no such tables")
    periods = jobs.phone_mart_periods(spark, source).checkpoint()
    assert periods.groupBy("mdm_customer_rk", "contact_id", "mart_from").count().where("count > 1").count() == 0
    party, types, contact, links = (load(spark, source, name) for name in jobs._INPUTS)
    mapped = K.mapped_contacts(contact, links)
    for day in (RUN_DATE, dt.date(2023, 5, 4), dt.date(2021, 2, 28), dt.date(2015, 1, 1), dt.date(2999, 12, 31)):
        current = K.current_parties(party, types, day).select(F.col("counterparty_rk").alias("mdm_customer_rk"))
        expected = mapped.join(current.distinct(), "mdm_customer_rk", "left_semi").select("mdm_customer_rk", "contact_id")
        found = periods.where(F.lit(day).between(F.col("mart_from"), F.col("mart_to"))).select("mdm_customer_rk", "contact_id")
        assert Counter(found.collect()) == Counter(expected.collect())
    spans = defaultdict(list)
    for row in periods.collect():
        spans[row.mdm_customer_rk, row.contact_id].append((row.mart_from, row.mart_to))
    for own in spans.values():
        own.sort()
        assert all((b[0] - a[1]).days > 1 for a, b in zip(own, own[1:]))


def test_reach_report_reads_the_mart_by_its_name(spark, small_dir, scratch):
    report = jobs.contact_reach_report(spark, small_dir, scratch, table_name="reach_test_mart")
    rows = {row.phone_type_cd: row[1:] for row in report.collect()}
    mart = spark.table("reach_test_mart").collect()
    expected = defaultdict(lambda: (set(), set(), set()))
    for m in mart:
        everyone, valid, main = expected[m.phone_type_cd]
        everyone.add(m.mdm_customer_rk)
        if m.business_start_dt and m.business_end_dt and m.business_start_dt <= RUN_DATE <= m.business_end_dt:
            valid.add(m.mdm_customer_rk)
        if m.main_phone_flg:
            main.add(m.mdm_customer_rk)
    assert rows == {kind: tuple(map(len, own)) for kind, own in expected.items()}
    assert sum(r[2] for r in rows.values()) == len({m.mdm_customer_rk for m in mart})
    # After a rebuild the same name gives the new rows.
    jobs.replace_phone_mart(spark, small_dir, scratch, dt.date(2010, 1, 1), table_name="reach_test_mart")
    assert Counter(spark.table("reach_test_mart").collect()) == Counter(
        jobs.build_phone_mart(spark, small_dir, dt.date(2010, 1, 1)).collect()) != Counter(mart)
    spark.sql("DROP VIEW reach_test_mart")
