"""Mart change feed round trip, main-flag counts, and load idempotence on the small tables."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from chronoledger.operators import contacts as K
from chronoledger.operators import history as H
from chronoledger.schemas import HIST_COLS
from chronoledger.sources.tables import load

IDENT = ["mdm_customer_rk", "phone_type_cd", "business_start_dt", "business_end_dt", "phone_num"]
FLAGS = ["notification_flg", "atm_flg", "trust_system_flg", "duplication_flg", "main_dup_flg", "main_phone_flg"]


def _inputs(spark, d):
    return [load(spark, d, t) for t in
            ("counterparty", "dict_counterparty_type_cd", "counterparty_contact", "counterparty_x_uniq_counterparty")]


def test_change_feed_turns_one_mart_into_the_other(spark, small_dir):
    party, types, contact, links = _inputs(spark, small_dir)
    flagged = K.flagged_contacts(contact, links)
    before = K.mart_rows(flagged, K.current_parties(party, types, dt.date(2023, 5, 4)))
    after = K.mart_rows(flagged, K.current_parties(party, types, dt.date(2023, 5, 5)))
    feed = K.mart_changes(before, after).collect()
    rows = Counter(tuple(r[c] for c in IDENT + FLAGS) for r in before.collect())
    for r in feed:
        ident = tuple(r[c] for c in IDENT)
        if r.change in ("removed", "reflagged"):
            old = ident + tuple(r[f"{f}_before"] for f in FLAGS)
            assert rows[old] > 0
            rows[old] -= 1
        if r.change in ("added", "reflagged"):
            rows[ident + tuple(r[f"{f}_after"] for f in FLAGS)] += 1
    want = Counter(tuple(r[c] for c in IDENT + FLAGS) for r in after.collect())
    assert +rows == want


def test_each_customer_has_one_main_flag_of_each_kind(spark, small_dir):
    party, types, contact, links = _inputs(spark, small_dir)
    parties = K.current_parties(party, types, dt.date(2023, 5, 5))
    single = parties.groupBy("counterparty_rk").count().where("count = 1").select(
        F.col("counterparty_rk").alias("mdm_customer_rk"))
    mart = K.phone_mart(party, types, contact, links, dt.date(2023, 5, 5)).join(single, "mdm_customer_rk", "left_semi")
    per_customer = mart.groupBy("mdm_customer_rk").agg(
        F.sum(F.col("main_dup_flg").cast("int")).alias("d"), F.sum(F.col("main_phone_flg").cast("int")).alias("p"))
    assert per_customer.where("d <> 1 or p <> 1").count() == 0


def test_loads_are_idempotent_in_both_modes(spark, small_dir):
    log = load(spark, small_dir, "order_data_changes")
    hist = load(spark, small_dir, "order_data_hist")
    for mode in ("close_append", "chained"):
        start = hist if mode == "close_append" else H.chained_history(hist)
        once = H.load_increment(log, start, mode).checkpoint()
        twice = H.load_increment(log, once, mode)
        assert sorted(map(tuple, once.select(*HIST_COLS).collect()), key=str) == sorted(
            map(tuple, twice.select(*HIST_COLS).collect()), key=str)


def test_change_feed_between_runs_equals_the_generic_diff(spark, small_dir):
    party, types, contact, links = _inputs(spark, small_dir)
    flagged = K.flagged_contacts(contact, links)
    for before, after in ((dt.date(2023, 5, 4), dt.date(2023, 5, 5)), (dt.date(2023, 5, 6), dt.date(2022, 1, 1))):
        pb, pa = K.current_parties(party, types, before), K.current_parties(party, types, after)
        fast = K.mart_changes_between_runs(flagged, pb, pa)
        slow = K.mart_changes(K.mart_rows(flagged, pb), K.mart_rows(flagged, pa))
        cols = slow.columns
        assert fast.columns == cols
        assert Counter(map(tuple, fast.collect())) == Counter(map(tuple, slow.select(*cols).collect()))
        assert fast.count() > 0
