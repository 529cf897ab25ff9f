"""Small cases worked out by hand: order history in both merge modes, the phone mart in
three dialects, calendar edges and one fingerprint."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from chronoledger.functions.fingerprint import fingerprint_input, with_row_hash
from chronoledger.operators import contacts as K
from chronoledger.operators import history as H
from chronoledger.operators.calendar import date_dimension
from chronoledger.schemas import (
    COUNTERPARTY,
    COUNTERPARTY_CONTACT,
    COUNTERPARTY_LINKS,
    COUNTERPARTY_TYPE_DICT,
    HIST_COLS,
    OPEN_TS,
    ORDER_DATA_CHANGES,
    ORDER_DATA_HIST,
)


def t(hms):
    h, m, s = (int(x) for x in hms.split(":"))
    return dt.datetime(2023, 5, 18, h, m, s)


# made-up orders: (batch, order_id, status, create, update, op, captured,
#   close-append validity, chained validity)
TRACE = [
    (1, 1, "created", "10:00:00", "10:00:00", "I", "10:00:00", ("10:00:00", "10:10:01"), ("10:00:00", "10:10:01")),
    (1, 2, "created", "10:00:00", "10:00:00", "I", "10:00:00", ("10:00:00", None), ("10:00:00", "10:00:01")),
    (1, 3, "created", "10:00:00", "10:00:00", "I", "10:00:00", ("10:00:00", "10:00:00"), ("10:00:00", "10:10:02")),
    (1, 2, "formed", "10:00:00", "10:00:01", "U", "10:00:01", ("10:00:01", "10:20:01"), ("10:00:01", "10:20:01")),
    (2, 1, "sent", "10:00:00", "10:10:01", "U", "10:10:01", ("10:10:01", None), ("10:10:01", None)),
    (2, 3, "created", "10:00:00", "10:00:00", "D", "10:10:02", ("10:00:00", None), ("10:10:02", "10:20:00")),
    (3, 3, "created", "10:20:00", "10:20:00", "I", "10:20:00", ("10:20:00", None), ("10:20:00", None)),
    (3, 2, "delivered", "10:00:00", "10:20:01", "U", "10:20:01", ("10:20:01", None), ("10:20:01", None)),
]


def _batch(spark, n):
    rows = [(r[1], r[2], t(r[3]), t(r[4]), r[5], t(r[6])) for r in TRACE if r[0] == n]
    return spark.createDataFrame(rows, ORDER_DATA_CHANGES)


def _expected(mode_index):
    out = set()
    for r in TRACE:
        lo, hi = r[mode_index]
        out.add((r[1], r[2], r[5], t(lo), t(hi) if hi else OPEN_TS))
    return out


def _got(df):
    return {
        (r.order_id, r.status_nm, r.operation_cd, r.valid_from_dttm, r.valid_to_dttm)
        for r in df.collect()
    }


def test_close_append_merge_batch_by_batch(spark):
    hist = spark.createDataFrame([], ORDER_DATA_HIST)
    for n in (1, 2, 3):
        hist = H.load_close_append(_batch(spark, n), hist).checkpoint()
    assert hist.count() == len(TRACE)
    assert _got(hist) == _expected(7)
    deletes = hist.where(F.col("deleted_flg") == "1").collect()
    assert len(deletes) == 1 and deletes[0].deleted_dttm == deletes[0].valid_from_dttm


def test_chained_merge_batch_by_batch(spark):
    hist = spark.createDataFrame([], ORDER_DATA_HIST)
    for n in (1, 2, 3):
        hist = H.merge_chained(hist, H.stage_changes(_batch(spark, n), hist)).checkpoint()
    assert _got(hist) == _expected(8)
    full = H.chained_history(_batch(spark, 1).unionByName(_batch(spark, 2)).unionByName(_batch(spark, 3)))
    assert sorted(map(tuple, full.select(*HIST_COLS).collect())) == sorted(map(tuple, hist.select(*HIST_COLS).collect()))


def test_close_append_rerun_without_restaging_inserts_twice_and_load_rerun_changes_nothing(spark):
    log = _batch(spark, 1)
    hist = H.load_close_append(log, spark.createDataFrame([], ORDER_DATA_HIST))
    again = H.load_close_append(log, hist)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, hist.collect()))
    stage = H.stage_changes(log, spark.createDataFrame([], ORDER_DATA_HIST))
    twice = H.merge_close_append(H.merge_close_append(spark.createDataFrame([], ORDER_DATA_HIST), stage), stage)
    assert twice.count() == 2 * stage.count()


def test_close_append_several_closers_pick_greatest_update_and_rewrite_all_ties(spark):
    hist_rows = [
        (7, "created", t("09:00:00"), t("09:00:00"), "I", t("09:00:00")),
        (7, "formed", t("09:00:00"), t("09:00:00"), "U", t("09:00:05")),
    ]
    hist = H.open_versions(with_row_hash(spark.createDataFrame(hist_rows, ORDER_DATA_CHANGES)))
    hist = hist.withColumn("valid_to_dttm", F.when(F.col("status_nm") == "formed", F.lit(t("09:30:00"))).otherwise(
        F.col("valid_to_dttm")))
    log = spark.createDataFrame(
        [(7, "sent", t("09:00:00"), t("10:00:00"), "U", t("10:00:00")),
         (7, "delay", t("09:00:00"), t("10:05:00"), "U", t("10:05:00"))],
        ORDER_DATA_CHANGES,
    )
    merged = H.load_close_append(log, hist.select(*HIST_COLS))
    closed = merged.where(F.col("valid_from_dttm") == t("09:00:00")).collect()
    assert len(closed) == 2 and {r.valid_to_dttm for r in closed} == {t("10:05:00")}


def test_chained_rejects_null_keys_and_null_times(spark):
    rows = [
        (None, "created", t("09:00:00"), t("09:00:00"), "I", t("09:00:00")),
        (8, "created", t("09:00:00"), None, "I", t("09:00:00")),
        (8, "sent", t("09:00:00"), None, "D", t("09:10:00")),
    ]
    log = spark.createDataFrame(rows, ORDER_DATA_CHANGES)
    valid, rejected = H.split_rejected(H.distinct_changes(log))
    assert valid.count() == 1 and rejected.count() == 2
    assert H.chained_history(log).count() == 1


def test_fingerprint_example(spark):
    row = [(1, "created", t("10:00:00"), t("10:00:00"), "I", t("10:00:00"))]
    df = spark.createDataFrame(row, ORDER_DATA_CHANGES)
    types = {f.name: f.dataType for f in df.schema.fields}
    text = df.select(fingerprint_input(types).alias("x")).first().x
    assert text == "1created16844040001684404000I1684404000"
    digest = with_row_hash(df).first().hash
    assert bytes(digest).hex() == "52db02efad3770530b5b9b6008dcf8c44819b5c8bee1f2e112f4503930a7e3b7"
    assert bytes(digest) == hashlib.sha256(text.encode()).digest()


def test_fingerprint_nulls_and_fractions(spark):
    row = [(None, None, dt.datetime(2023, 5, 18, 10, 0, 0, 120000), None, "U", dt.datetime(2023, 5, 18, 10, 0, 0, 1))]
    df = spark.createDataFrame(row, ORDER_DATA_CHANGES)
    types = {f.name: f.dataType for f in df.schema.fields}
    text = df.select(fingerprint_input(types).alias("x")).first().x
    assert text == "#$%^&#$%^&1684404000.12#$%^&U1684404000.000001"


# --- phone mart -----------------------------------------------------------------------
# Customers, links and phone numbers below are made up for the test.

D = dt.date
OPEN_D = D(2999, 12, 31)
PARTY = [
    (10, 1, "MDMP", D(2020, 1, 1), OPEN_D),
    (11, 1, "RTLL", D(2020, 1, 1), OPEN_D),
    (20, 1, "MDMP", D(2020, 1, 1), D(2023, 5, 5)),
    (30, 2, "MDMP", D(2020, 1, 1), OPEN_D),
    (40, 1, "MDMP", D(2020, 1, 1), D(2023, 5, 4)),
]
TYPES = [(1, "физическое лицо", D(1990, 1, 1), OPEN_D), (2, "company", D(1990, 1, 1), OPEN_D)]
LINKS = [(11, 10, "MDMP"), (20, 10, "WAYN")]
CONTACTS = [
    (1, 10, "+700", "NotificPhone", "good", True, "MDMP", D(2021, 1, 1), OPEN_D),
    (2, 11, "+701", "ATMPhone", "good", False, "RTLL", D(2022, 1, 1), OPEN_D),
    (3, 30, "+700", "HomePhone", "bad", False, "CFTB", D(2020, 1, 1), D(2022, 6, 30)),
    (4, 20, "+702", "homephone", "good", False, "wayn", D(2020, 1, 1), D(2021, 12, 31)),
    (5, 20, "+702", "atmphone", "good", False, "XXXX", D(2019, 1, 1), OPEN_D),
    (6, 20, "+703", "homephone", "good", False, "MDMP", D(2018, 1, 1), OPEN_D),
    (7, 40, "+704", "homephone", "good", True, "mdmp", D(2020, 1, 1), OPEN_D),
]
# row key (customer, number, start) -> contact name
NAMES = {(c[1] if c[1] != 11 else 10, c[2], c[7]): f"c{c[0]}" for c in CONTACTS}

EXPECTED = {
    "normalized": {
        "duplication_flg": {"c1", "c5"}, "notification_flg": {"c1"}, "atm_flg": {"c2", "c5"},
        "trust_system_flg": {"c1"}, "main_dup_flg": {"c2", "c6"}, "main_phone_flg": {"c1", "c6"},
    },
    "postgres": {
        "duplication_flg": {"c1", "c5"}, "notification_flg": {"c1"}, "atm_flg": {"c2"},
        "trust_system_flg": set(), "main_dup_flg": {"c2", "c4"}, "main_phone_flg": {"c1", "c4"},
    },
    "sqlite": {
        "duplication_flg": {"c1", "c5"}, "notification_flg": {"c1"}, "atm_flg": {"c2", "c5"},
        "trust_system_flg": {"c1"}, "main_dup_flg": {"c2", "c6"}, "main_phone_flg": {"c1", "c5"},
    },
}


@pytest.fixture(scope="module")
def mart_inputs(spark):
    return (
        spark.createDataFrame(PARTY, COUNTERPARTY),
        spark.createDataFrame(TYPES, COUNTERPARTY_TYPE_DICT),
        spark.createDataFrame(CONTACTS, COUNTERPARTY_CONTACT),
        spark.createDataFrame(LINKS, COUNTERPARTY_LINKS),
    )


@pytest.mark.parametrize("dialect", ["normalized", "postgres", "sqlite"])
def test_phone_mart_dialects(spark, mart_inputs, dialect):
    party, types, contact, links = mart_inputs
    mart = K.phone_mart(party, types, contact, links, D(2023, 5, 5), K.DIALECTS[dialect]).collect()
    names = [NAMES[(r.mdm_customer_rk, r.phone_num, r.business_start_dt)] for r in mart]
    assert sorted(names) == ["c1", "c2", "c4", "c5", "c6"]
    for flag, expected in EXPECTED[dialect].items():
        got = {n for n, r in zip(names, mart) if r[flag]}
        assert got == expected, flag


def test_main_phone_and_repeated_links(spark, mart_inputs):
    party, types, contact, links = mart_inputs
    doubled = links.unionByName(spark.createDataFrame([(11, 10, "MDMP")], COUNTERPARTY_LINKS))
    mart = K.phone_mart(party, types, contact, doubled, D(2023, 5, 5)).collect()
    c2 = [r for r in mart if r.phone_num == "+701"]
    # two identical mappings end inside each other's interval, so both copies are duplicates
    assert len(c2) == 2 and all(r.duplication_flg for r in c2)
    for customer in (10, 20):
        rows = [r for r in mart if r.mdm_customer_rk == customer]
        assert sum(r.main_dup_flg for r in rows) == 1 and sum(r.main_phone_flg for r in rows) == 1
    main = K.main_phone(party, types, contact, links, D(2023, 5, 5)).collect()
    assert sorted((r.mdm_customer_rk, r.contact_id) for r in main) == [(10, 1), (20, 6)]


def test_calendar_dimension(spark):
    dim = date_dimension(spark)
    assert dim.count() == 36890
    assert dim.where("is_holiday").count() == 10540
    rows = {r.date_key: r for r in dim.where(F.col("date_key").isin(
        20000101, 20000229, 20230331, 20230401, 20241230, 21001231)).collect()}
    expected = {
        20000101: (1, 52, 6, True, 2000),
        20000229: (1, 9, 2, False, 2000),
        20230331: (1, 13, 5, False, 2023),
        20230401: (2, 13, 6, True, 2024),
        20241230: (4, 1, 1, False, 2025),
        21001231: (4, 52, 5, False, 2101),
    }
    for key, (quarter, week, dow, holiday, fy) in expected.items():
        r = rows[key]
        assert (r.quarter, r.week, r.day_of_week, r.is_holiday, r.fiscal_year) == (quarter, week, dow, holiday, fy)
        assert r.is_weekday == (not holiday)


def test_close_append_late_update_closes_a_version_that_began_after_it(spark):
    # made-up orders: key 9 has versions from 10:00 and 10:30; an update captured late
    # carries update_dttm 10:10, so it closes the 10:30 version before that version began
    log1 = spark.createDataFrame(
        [(9, "created", t("10:00:00"), t("10:00:00"), "I", t("10:00:00")),
         (9, "sent", t("10:00:00"), t("10:30:00"), "U", t("10:30:00"))], ORDER_DATA_CHANGES)
    hist = H.load_close_append(log1, spark.createDataFrame([], ORDER_DATA_HIST)).checkpoint()
    late = spark.createDataFrame([(9, "formed", t("10:00:00"), t("10:10:00"), "U", t("10:10:00"))], ORDER_DATA_CHANGES)
    merged = {(r.status_nm, r.valid_from_dttm): r.valid_to_dttm for r in H.load_close_append(late, hist).collect()}
    assert merged[("sent", t("10:30:00"))] == t("10:10:00")
    assert merged[("formed", t("10:10:00"))] == OPEN_TS
    chained = {(r.status_nm, r.valid_from_dttm): r.valid_to_dttm
               for r in H.chained_history(log1.unionByName(late)).collect()}
    assert chained == {("created", t("10:00:00")): t("10:10:00"), ("formed", t("10:10:00")): t("10:30:00"),
                       ("sent", t("10:30:00")): OPEN_TS}


def test_close_append_keeps_null_keys_open_and_chained_rejects_them(spark):
    log = spark.createDataFrame(
        [(None, "created", t("10:00:00"), t("10:00:00"), "I", t("10:00:00")),
         (None, "sent", t("10:00:00"), t("10:05:00"), "U", t("10:05:00"))], ORDER_DATA_CHANGES)
    hist = H.load_close_append(log, spark.createDataFrame([], ORDER_DATA_HIST))
    assert sorted(r.valid_to_dttm for r in hist.collect()) == [OPEN_TS, OPEN_TS]
    assert H.merge_history(spark.createDataFrame([], ORDER_DATA_HIST), H.stage_changes(log, hist), "chained").count() == 0


def test_fiscal_year_start_month_is_a_parameter(spark):
    dim = {r.date_key: r.fiscal_year for r in date_dimension(spark, dt.date(2023, 6, 30), dt.date(2023, 7, 1),
                                                              fiscal_start_month=7).collect()}
    assert dim == {20230630: 2023, 20230701: 2024}
