"""Contact mapping, duplicate flags and rankings against plain Python over whole tables."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chronoledger.operators import contacts as K
from chronoledger.plans import contacts as jobs
from chronoledger.plans import orders
from chronoledger.sources.tables import load

from .conftest import DATA_DIR

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(f"{DATA_DIR}/{f}")]
SOURCES = ["mdmp", "wayn", "rtll", "rtls", "cftb"]
TYPES = ["notificphone", "atmphone", "mobilepersonalphone", "mobileworknumber", "homephone"]


def mapped_rows(contacts, links):
    masters = defaultdict(list)
    for link in links:
        if link.src_cd == "MDMP":
            masters[link.counterparty_rk].append(link.uniq_counterparty_rk)
    for c in contacts:
        for master in masters.get(c.counterparty_rk, [None]):
            yield c, c.counterparty_rk if master is None else master


def duplicate_counts(mapped):
    ends = defaultdict(list)
    for c, _ in mapped:
        if c.contact_desc is not None and c.effective_to_date is not None:
            ends[c.contact_desc].append(c.effective_to_date)
    found = {}
    for c, _ in mapped:
        bounded = c.effective_from_date is not None and c.effective_to_date is not None
        n = sum(c.effective_from_date <= e <= c.effective_to_date for e in ends[c.contact_desc]) if bounded else 0
        found[c.contact_id] = n if n > 1 else None
    return found


def ranks(mapped, counts, unique_first):
    def place(values, code):
        code = (code or "").lower()
        return values.index(code) if code in values else len(values)

    def order(c):
        day = c.effective_from_date
        return (
            unique_first and counts[c.contact_id] is not None,
            c.trust_system_flg is not True,
            "good" not in (c.contact_quality_code or "").lower(),
            place(SOURCES, c.src_cd),
            place(TYPES, c.contact_type_cd),
            day is None,
            -day.toordinal() if day else 0,
            c.contact_id,
        )

    groups = defaultdict(list)
    for c, master in mapped:
        groups[master].append(c)
    return sorted((c.contact_id, m, i) for m, own in groups.items() for i, c in enumerate(sorted(own, key=order), 1))


@pytest.fixture(params=FOLDERS, scope="module")
def folder(request):
    return f"{DATA_DIR}/{request.param}"


@pytest.fixture(scope="module")
def mapped(spark, folder):
    tables = (load(spark, folder, t).collect() for t in ("counterparty_contact", "counterparty_x_uniq_counterparty"))
    return list(mapped_rows(*tables))


def test_master_keys(spark, folder, mapped):
    got = sorted(tuple(r) for r in jobs.resolve_master_keys(spark, folder).collect())
    assert got == sorted((c.contact_id, c.counterparty_rk, m) for c, m in mapped)


@pytest.mark.parametrize("hot_rows", [None, "30"])
def test_duplicates_and_ranks(spark, folder, mapped, hot_rows):
    counts = duplicate_counts(mapped)
    if hot_rows:
        spark.conf.set("spark.chronoledger.hotKeyRows", hot_rows)
    try:
        got = {r.contact_id: (r.cnt_dubl_phone, r.duplication_flg) for r in jobs.duplicate_phone_counts(spark, folder).collect()}
        assert got == {k: (n, n is not None) for k, n in counts.items()}
        for job, unique_first in ((jobs.rank_main_dup, True), (jobs.rank_main_phone, False)):
            assert sorted(tuple(r) for r in job(spark, folder).collect()) == ranks(mapped, counts, unique_first)
    finally:
        spark.conf.unset("spark.chronoledger.hotKeyRows")


def test_ranks_of_a_split_customer_ignore_the_size_of_ids(spark):
    ids = F.when(F.col("id") % 3 == 0, -F.col("id") * 10**14).otherwise(F.col("id") * F.col("id") * 10**12 + F.col("id"))
    rows = spark.range(900).select(
        ids.alias("contact_id"),
        F.lit(1).cast("long").alias("mdm_customer_rk"),
        F.lit(None).cast("long").alias("cnt_dubl_phone"),
        (F.col("id") % 2 == 0).alias("trust_system_flg"),
        F.lit("good").alias("contact_quality_code"),
        F.lit("mdmp").alias("src_cd"),
        F.lit("homephone").alias("contact_type_cd"),
        F.expr("date_add(date'2020-01-01', cast(id % 5 as int))").alias("effective_from_date"),
        F.lit(1).cast("long").alias(K.COPIES),
    )
    plain = sorted(tuple(r) for r in K.rank_contacts(rows).select("contact_id", "rn").collect())
    spark.conf.set("spark.chronoledger.hotKeyRows", "30")
    try:
        assert sorted(tuple(r) for r in K.rank_contacts(rows).select("contact_id", "rn").collect()) == plain
    finally:
        spark.conf.unset("spark.chronoledger.hotKeyRows")


def test_calendar(spark, folder):
    days = orders.date_dimension(spark, folder).collect()
    for day in days:
        date = day.date_actual
        _, week, weekday = date.isocalendar()
        assert (day.week, day.day_of_week, day.is_weekday, day.is_holiday) == (week, weekday, weekday < 6, weekday > 5)
        assert day.fiscal_year == date.year + (date.month > 3)
        assert day.date_key == int(date.strftime("%Y%m%d"))
    dates = sorted(day.date_actual for day in days)
    assert len(dates) == (dates[-1] - dates[0]).days + 1


def test_reruns_change_nothing(spark, folder, scratch):
    from chronoledger.sources import versioned

    def state():
        return [versioned.latest_version(spark, f"{scratch}/{t}") for t in ("order_data_hist", "rejected")]

    orders.order_history_load_chained(spark, folder, scratch)
    before = state()
    orders.order_history_load_chained(spark, folder, scratch)
    orders.order_history_load_chained(spark, folder, scratch)
    assert state() == before


def test_main_phones_and_parties(spark, folder, mapped):
    import datetime as dt

    day, individual = dt.date(2023, 5, 5), "физическое лицо"

    def valid(row):
        return None not in (row.effective_from_date, row.effective_to_date) and row.effective_from_date <= day <= row.effective_to_date

    types = [t for t in load(spark, folder, "dict_counterparty_type_cd").collect() if valid(t) and t.counterparty_type_desc == individual]
    parties = [
        p.counterparty_rk
        for p in load(spark, folder, "counterparty").collect()
        for t in types
        if valid(p) and p.src_cd == "MDMP" and p.counterparty_type_cd == t.counterparty_type_cd
    ]
    assert sorted(r.counterparty_rk for r in jobs.current_parties(spark, folder).collect()) == sorted(parties)
    first = {m: c for c, m, i in ranks(mapped, duplicate_counts(mapped), False) if i == 1}
    got = sorted((r.mdm_customer_rk, r.contact_id) for r in jobs.customer_main_phone(spark, folder).collect())
    assert got == sorted((p, first[p]) for p in parties if p in first)


def test_codes_and_shared_numbers(spark, folder, mapped):
    contacts = {c.contact_id: c for c, _ in mapped}.values()

    def rank(values, code):
        return values.index(code.lower()) + 1 if code and code.lower() in values else None

    got = {r.contact_id: (r.src_priority, r.type_priority) for r in jobs.contact_priority_codes(spark, folder).collect()}
    assert got == {c.contact_id: (rank(SOURCES, c.src_cd), rank(TYPES, c.contact_type_cd)) for c in contacts}
    unlisted = defaultdict(int)
    holders = defaultdict(lambda: (set(), set()))
    for c in contacts:
        for column, values in (("src_cd", SOURCES), ("contact_type_cd", TYPES)):
            if rank(values, c[column]) is None:
                unlisted[column, c[column]] += 1
    for c, master in mapped:
        holders[c.contact_desc][0].add(master)
        holders[c.contact_desc][1].add(c.contact_id)
    assert {(r.column_name, r.code): r.contacts for r in jobs.unlisted_contact_codes(spark, folder).collect()} == unlisted
    shared = {n: (len(m), len(c)) for n, (m, c) in holders.items() if n is not None and len(m) > 1}
    assert {r.phone_num: (r.customers, r.contacts) for r in jobs.shared_phone_numbers(spark, folder).collect()} == shared
