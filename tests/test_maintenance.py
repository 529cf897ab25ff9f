"""Archive, rollback, reference checks, phone book, outcomes and daily replay against plain Python."""

import datetime as dt
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from chronoledger.plans import contacts, maintenance, orders
from chronoledger.schemas import HIST_COLS, LOG_COLS, OPEN_TS, ORDER_DATA_CHANGES, ORDER_DATA_HIST, TABLES
from chronoledger.sources import versioned
from chronoledger.sources.ledger import TableSet
from chronoledger.sources.tables import load

VALIDITY = HIST_COLS[7:]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, small_dir):
    folder = str(Path(small_dir).parent / request.param)
    if not Path(folder).exists():
        pytest.skip("no such tables")
    return folder


@pytest.fixture(scope="module")
def rows(spark, source):
    return {name: load(spark, source, name).collect() for name in TABLES}


def change(row):
    return tuple(row[c] for c in LOG_COLS)


def effective(row):
    return row["updated_dttm"] if row["operation_cd"] == "D" else row["update_dttm"]


def test_archive_takes_loaded_rows_once(spark, source, rows, scratch):
    report = {r[0]: r[1:] for r in maintenance.change_log_archive(spark, source, scratch).collect()}
    known = {change(r) for r in rows["order_data_hist"]}
    expected = defaultdict(lambda: [0, 0])
    for row in rows["order_data_changes"]:
        expected[row.updated_dttm.date()][change(row) not in known] += 1
    assert report == {day: tuple(counts) for day, counts in expected.items()}
    tables = TableSet(spark, scratch)
    left, moved = (tables.read(name, ORDER_DATA_CHANGES).collect() for name in (maintenance.LOG, maintenance.ARCHIVE))
    assert Counter(map(change, left)) + Counter(map(change, moved)) == Counter(map(change, rows["order_data_changes"]))
    assert not {change(r) for r in left} & known
    again = maintenance.change_log_archive(spark, source, scratch).collect()
    assert sum(r.archived for r in again) == 0 and sum(r.kept for r in again) == len(left)
    assert TableSet(spark, scratch)._number == tables._number


def test_rollback_of_a_day(spark, source, rows, scratch):
    day = dt.date(2023, 6, 1)
    found = maintenance.history_load_rollback(spark, source, scratch, day)
    bad = lambda r: r["updated_dttm"].date() == day
    history = rows["order_data_hist"]
    keys = {r.order_id for r in history if bad(r)} - {None}
    assert keys
    left = [r for r in history if not bad(r)]
    expected = Counter(tuple(r[c] for c in LOG_COLS + VALIDITY) for r in left if r.order_id not in keys)
    low = lambda v: (v is not None, v)
    chains = defaultdict(dict)
    for r in left:
        if r.order_id in keys and effective(r) is not None:
            chains[r.order_id][change(r)] = r
    for own in chains.values():
        chain = sorted(own.values(), key=lambda r: (effective(r), r["updated_dttm"], "IUD".index(r["operation_cd"]),
                                                    low(r["status_nm"]), low(r["create_dttm"]), low(r["update_dttm"])))
        for r, after in zip(chain, [*chain[1:], None]):
            gone = r["operation_cd"] == "D"
            end = effective(after) if after else OPEN_TS
            expected[(*change(r), effective(r), end, "1" if gone else "0", effective(r) if gone else None)] += 1
    assert Counter(map(tuple, found.select(*LOG_COLS, *VALIDITY).collect())) == expected
    tables = TableSet(spark, scratch)
    log = tables.read(maintenance.LOG, ORDER_DATA_CHANGES).collect()
    assert Counter(map(change, log)) == Counter(change(r) for r in rows["order_data_changes"] if not bad(r))
    prints = {(change(r), bytes(r.hash)) for r in history}
    stored = tables.read(maintenance.HISTORY, ORDER_DATA_HIST).collect()
    assert {(change(r), bytes(r.hash)) for r in stored} <= prints
    assert Counter(map(tuple, maintenance.history_load_rollback(spark, source, scratch, day).collect())) == Counter(map(tuple, found.collect()))
    assert TableSet(spark, scratch)._number == tables._number


def test_references(spark, source, rows, scratch):
    report = {r.reference: r[1:] for r in maintenance.warehouse_reference_check(spark, source, scratch).collect()}
    customers = {r.counterparty_rk for r in rows["counterparty"]}
    changes = rows["order_data_changes"] + rows["order_data_hist"]
    links = rows["counterparty_x_uniq_counterparty"]
    cases = {
        "contact_customer": ([r.counterparty_rk for r in rows["counterparty_contact"]], customers),
        "link_customer": ([r.counterparty_rk for r in links], customers),
        "link_master": ([r.uniq_counterparty_rk for r in links], customers),
        "customer_type": ([r.counterparty_type_cd for r in rows["counterparty"]], {r[0] for r in rows["dict_counterparty_type_cd"]}),
        "source_capture": ([r.order_id for r in rows["order_data"]], {r.order_id for r in changes}),
        "change_insert": ([r.order_id for r in rows["order_data_changes"] if r.operation_cd in "UD"],
                          {r.order_id for r in changes if r.operation_cd == "I"}),
    }
    for name, (values, known) in cases.items():
        orphans = [v for v in values if v is not None and v not in known]
        assert report.pop(name) == (len(values), values.count(None), len(orphans), len(set(orphans)))
        assert spark.read.parquet(versioned.latest_version(spark, f"{scratch}/orphans/{name}")).count() == len(orphans)
    assert not report


def test_phone_book(spark, source, rows, scratch):
    masters = defaultdict(set)
    for link in rows["counterparty_x_uniq_counterparty"]:
        if link.src_cd == "MDMP":
            masters[link[0]].add(link[0] if link[1] is None else link[1])
    periods, rejected = defaultdict(list), 0
    for c in rows["counterparty_contact"]:
        number = (c.contact_desc or "").replace(" ", "")
        first, last = c.effective_from_date, c.effective_to_date
        if re.fullmatch(r"\+[0-9]{8,15}", number) and first and last and first <= last:
            for master in masters.get(c.counterparty_rk, {c.counterparty_rk}):
                periods[master, number].append((first, last, c.contact_id, bool(c.trust_system_flg)))
        else:
            rejected += 1
    expected = []
    for key, own in periods.items():
        runs = []
        for first, last, contact, trusted in sorted(own):
            if runs and (first - runs[-1][1]).days <= 1:
                runs[-1][1] = max(runs[-1][1], last)
            else:
                runs.append([first, last, set(), False])
            runs[-1][2].add(contact)
            runs[-1][3] |= trusted
        expected += [(*key, first, last, len(own_contacts), trusted) for first, last, own_contacts, trusted in runs]
    book = contacts.customer_phone_book(spark, source, scratch)
    assert Counter(map(tuple, book.collect())) == Counter(expected)
    kept_aside = spark.read.parquet(versioned.latest_version(spark, f"{scratch}/rejected"))
    assert kept_aside.count() == rejected and kept_aside.where("reject_reason is null").count() == 0


def test_outcomes(spark, source, rows):
    seen = defaultdict(set)
    for r in rows["order_data_changes"] + rows["order_data_hist"]:
        if r.order_id is not None and r.create_dttm is not None:
            seen[r.order_id, r.create_dttm] |= {r.status_nm} & {"delivered", "cancellation"} | {r.operation_cd} & {"D"}
    expected = defaultdict(Counter)
    for (_, created), ends in seen.items():
        expected[created.year + (created.month >= 4), created.month].update(["n", *(ends or ["open"])])
    found = {(r[0], r[1]): r[2:] for r in orders.order_outcome_report(spark, source).collect()}
    assert found == {k: tuple(c[x] for x in ("n", "delivered", "cancellation", "D", "open")) for k, c in expected.items()}


def test_history_after_any_daily_load(spark, small_dir, scratch):
    last = orders.history_reference_daily_replay(spark, small_dir, f"{scratch}/replay")
    rows_of = lambda df: Counter(tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in df.collect())
    assert rows_of(last) == rows_of(orders.history_after_daily_loads(spark, small_dir))
    # A day's history is the one that loads of the log up to that day leave.
    day = dt.date(2023, 7, 20)
    load(spark, small_dir, "order_data_hist").write.parquet(f"{scratch}/short/order_data_hist.parquet")
    log = load(spark, small_dir, "order_data_changes").where("updated_dttm < '2023-07-21'")
    log.write.parquet(f"{scratch}/short/order_data_changes.parquet")
    found = rows_of(orders.history_after_load(spark, f"{scratch}/replay", day))
    assert found == rows_of(orders.history_after_daily_loads(spark, f"{scratch}/short")) != rows_of(last)
