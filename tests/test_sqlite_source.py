"""Queries on SQLite files in place: equal rows, and only those asked for leave the files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import datasource as ds

from aidledger.model import SCHEMAS
from aidledger.sources.sqlite_source import FilePart, SqliteReader, register_sqlite

from tests.test_sqlite import _write

# Made-up payments; statuses differ in case and outer spaces, one row is repeated.
ROWS = [
    (i, i % 7, None if i % 11 == 0 else f"2009-{1 + i % 12:02}-25", ["Utbetald", "utbetald", "Utbetald ", None, "5"][i % 5])
    for i in range(400)
]
ROWS.append(ROWS[5])


@pytest.fixture()
def folder(scratch):
    for i in range(4):
        _write(f"{scratch}/{i}.sqlite", ROWS[i::4])
    _write(f"{scratch}/none.sqlite", [])
    return scratch


def payments(spark, folder, splits, schema=SCHEMAS["payments"]):
    register_sqlite(spark)
    return spark.read.format("sqlite").schema(schema).option("table", "payments").option("splits", splits).load(folder)


FILTERS = {
    "status = 'Utbetald' AND pay_date BETWEEN '2009-03-01' AND '2009-09-30'": lambda r: r[3] == "Utbetald"
    and r[2] is not None
    and "2009-03" <= r[2] < "2009-10",
    "pay_date IS NULL OR plan_id = 3": lambda r: r[2] is None or r[1] == 3,
    "status IS NULL AND payment_id > 50": lambda r: r[3] is None and r[0] > 50,
    "plan_id IN (1, 2) AND status LIKE 'Ut%'": lambda r: r[1] in (1, 2) and (r[3] or "").startswith("Ut"),
    "status = '5' AND upper(status) = '5'": lambda r: r[3] == "5",
}


@pytest.mark.parametrize("splits", [1, 3])
@pytest.mark.parametrize("where", FILTERS)
def test_filtered_rows_equal_those_written(spark, folder, where, splits):
    found = payments(spark, folder, splits).where(where).collect()
    got = [(r.payment_id, r.plan_id, r.pay_date and r.pay_date.isoformat(), r.status) for r in found]
    assert sorted(got, key=repr) == sorted(filter(FILTERS[where], ROWS), key=repr)


def test_only_the_rows_and_columns_asked_for_are_read(folder):
    reader = SqliteReader(SCHEMAS["payments"], {"path": folder, "table": "payments"})
    asked = [
        ds.EqualTo(("status",), "Utbetald"),
        ds.GreaterThanOrEqual(("pay_date",), dt.date(2009, 6, 1)),
        ds.StringStartsWith(("status",), "U"),
    ]
    assert list(reader.pushFilters(asked)) == asked[2:]
    read = [row for part in reader.partitions() for batch in reader.read(part) for row in batch.to_pylist()]
    assert len(read) == sum(r[3] == "Utbetald" and (r[2] or "") >= "2009-06-01" for r in ROWS)
    narrow = SqliteReader(SCHEMAS["payments"][:1], {"path": folder, "table": "payments"})
    assert next(narrow.read(FilePart(f"{folder}/1.sqlite"))).schema.names == ["payment_id"]


def test_counting_rows_needs_no_column(spark, folder):
    assert payments(spark, folder, 2, "payment_id long").count() == len(ROWS)
