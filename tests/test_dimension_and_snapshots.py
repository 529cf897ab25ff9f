"""The customer dimension and snapshot differences against plain Python, on rows made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from chronoledger.operators.changes import changed_buckets, diff_snapshots
from chronoledger.operators.dimension import customer_dimension
from chronoledger.plans import contacts as jobs
from chronoledger.schemas import ORDER_COLS, TABLES

from .conftest import DATA_DIR

DAY = dt.timedelta(1)


def holding(rows, day):
    """The value of the row that started last of those valid on the day."""
    valid = [r for r in rows if r[0] and r[1] and r[0] <= day <= r[1]]
    return min(valid, key=lambda r: (-r[0].toordinal(), -r[1].toordinal(), r[2] is None, r[2] or 0), default=None)


def expected_dimension(party, names):
    """Day by day between all days on which anything begins or ends."""
    by_code, by_customer = defaultdict(list), defaultdict(list)
    for code, desc, first, last in names:
        # Names are compared by code point, as Python does; numbers keep their order.
        by_code[code].append((first, last, desc))
    for key, code, src, first, last in party:
        if src == "MDMP":
            by_customer[key].append((first, last, code))
    found = []
    for key, rows in by_customer.items():
        every = [r for r in rows if r[0] and r[1]]
        for _, _, code in rows:
            every += [r for r in by_code[code] if r[0] and r[1]]
        edges = sorted({r[0] for r in every} | {r[1] + DAY for r in every})
        for day, after in zip(edges, edges[1:]):
            own = holding(rows, day)
            if own is None:
                continue
            name = None
            valid = [r for r in by_code[own[2]] if own[2] is not None and r[0] and r[1] and r[0] <= day <= r[1]]
            if valid:
                name = min(valid, key=lambda r: (-r[0].toordinal(), -r[1].toordinal(), r[2] is None, r[2] or ""))[2]
            last = found[-1] if found else None
            if last and last[0] == key and last[2] + DAY == day and last[3:] == [own[2], name]:
                last[2] = after - DAY
            else:
                found.append([key, day, after - DAY, own[2], name])
    return sorted(map(tuple, found), key=lambda r: r[:2])


def dimension_rows(df):
    columns = ["counterparty_rk", "valid_from", "valid_to", "counterparty_type_cd", "counterparty_type_desc"]
    return sorted(map(tuple, df.select(columns).collect()), key=lambda r: r[:2])


def test_dimension_of_random_versions(spark):
    r = random.Random(4)
    start = dt.date(2020, 1, 1)

    def period():
        first = start + r.randrange(40) * DAY
        last = r.choice([dt.date(2999, 12, 31), first + r.randrange(-2, 25) * DAY, first + r.randrange(25) * DAY])
        return r.choice([None, *[first] * 15]), r.choice([None, *[last] * 15])

    party = [(r.randrange(60), r.choice([1, 2, 3, 9, None]), r.choice(["MDMP"] * 6 + ["mdmp", None]), *period()) for _ in range(400)]
    names = [(r.choice([1, 2, 3]), r.choice(["a", "a", "b", "b ", None]), *period()) for _ in range(25)]
    tables = [spark.createDataFrame(rows * 2, TABLES[name]) for rows, name in
              ((party, "counterparty"), (names, "dict_counterparty_type_cd"))]
    found = dimension_rows(customer_dimension(*tables))
    assert found == expected_dimension(party, names) and len(found) > 100
    assert customer_dimension(tables[0].limit(0), tables[1]).count() == 0
    assert {row[4] for row in dimension_rows(customer_dimension(tables[0], tables[1].limit(0)))} == {None}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dimension_of_the_tables(spark, folder):
    tables = f"{DATA_DIR}/{folder}"
    party, names = (
        [tuple(row) for row in spark.read.parquet(f"{tables}/{name}.parquet").select(*columns, "effective_from_date", "effective_to_date").collect()]
        for name, columns in (("counterparty", ["counterparty_rk", "counterparty_type_cd", "src_cd"]),
                              ("dict_counterparty_type_cd", ["counterparty_type_cd", "counterparty_type_desc"]))
    )
    assert dimension_rows(jobs.customer_dimension(spark, tables)) == expected_dimension(party, names)


def test_small_changes_leave_most_buckets_out(spark):
    at = dt.datetime(2023, 1, 1)
    before = {k: (k, "sent", at, None) for k in range(3000)}
    after = before | {5: (5, None, at, None), 6: (6, "sent", None, at), 9999: (9999, "created", at, at)}
    del after[7]
    schema = TABLES["order_data"]
    tables = [spark.createDataFrame(list(rows.values()), schema) for rows in (before, after)]
    left = [table.select(ORDER_COLS).collect() for table in changed_buckets(*tables, buckets=1024)]
    assert all(3 <= len(rows) < 40 for rows in left)
    for buckets in (1, 1024):
        found = {(row.order_id, row.operation_cd) for row in diff_snapshots(*tables, at, buckets=buckets).collect()}
        assert found == {(5, "U"), (6, "U"), (7, "D"), (9999, "I")}
    assert diff_snapshots(tables[0], tables[0], at).count() == 0
