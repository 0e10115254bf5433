"""Parallel SQLite ingest equals the rows written to the files."""

from __future__ import annotations

import datetime as dt
import sqlite3

import pyarrow as pa

from aidledger.model import SCHEMAS
from aidledger.sources import sqlite
from aidledger.sources.sqlite import read_sqlite, sqlite_splits


def _write(path: str, rows, without_rowid: bool = False) -> None:
    con = sqlite3.connect(path)
    suffix = ", PRIMARY KEY (payment_id, plan_id)) WITHOUT ROWID" if without_rowid else ")"
    con.execute(f'CREATE TABLE "payments" (payment_id INTEGER, plan_id INTEGER, pay_date TEXT, status TEXT{suffix}')
    con.executemany('INSERT INTO "payments" VALUES (?, ?, ?, ?)', rows)
    con.commit()
    con.close()


def test_files_load_in_parallel_and_equal_their_rows(spark, scratch):
    # Made-up payments; statuses carry outer and no-break spaces and a repeat.
    files = []
    expected = []
    for f in range(5):
        rows = [
            (f * 1000 + i, i % 7, None if i % 11 == 0 else f"2009-0{1 + i % 9}-25", ["Utbetald", "Planerad ", " x ", None][i % 4])
            for i in range(300)
        ]
        rows.append(rows[0])
        path = f"{scratch}/p{f}.sqlite"
        _write(path, rows)
        files.append(path)
        expected += rows
    df = read_sqlite(spark, files, "payments", SCHEMAS["payments"], rows_per_split=50, tasks=6)
    assert df.rdd.getNumPartitions() == 6
    got = [(r.payment_id, r.plan_id, r.pay_date.isoformat() if r.pay_date else None, r.status) for r in df.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_folder_and_table_without_rowid(spark, scratch):
    rows = [(i, i, "2010-01-25", "Utbetald") for i in range(40)]
    _write(f"{scratch}/a.sqlite", rows[:20], without_rowid=True)
    _write(f"{scratch}/b.sqlite", rows[20:])
    df = read_sqlite(spark, scratch, "payments", SCHEMAS["payments"], rows_per_split=7)
    got = sorted((r.payment_id, r.plan_id, r.pay_date, r.status) for r in df.collect())
    assert got == [(i, i, dt.date(2010, 1, 25), "Utbetald") for i in range(40)]


def test_splits_follow_rows_and_not_rowid_values(spark, scratch):
    con = sqlite3.connect(f"{scratch}/wide.sqlite")
    con.execute("CREATE TABLE payments (payment_id INTEGER PRIMARY KEY, plan_id INTEGER, pay_date TEXT, status)")
    # Made-up rows with ids far apart; one status is stored as bytes.
    con.executemany("INSERT INTO payments VALUES (?, ?, ?, ?)", [(1, 1, None, "a"), (10**11, 2, None, "å".encode())])
    con.commit()
    con.close()
    files = spark.createDataFrame([(f"{scratch}/wide.sqlite",)], "path string")
    assert sqlite_splits(spark, files, "payments").count() == 1
    assert sqlite_splits(spark, files, "payments", rows_per_split=1).count() == 2
    rows = read_sqlite(spark, files, "payments", SCHEMAS["payments"], rows_per_split=1).collect()
    assert sorted((r.payment_id, r.status) for r in rows) == [(1, "a"), (10**11, "å")]


def test_only_mixed_columns_are_converted_value_by_value(monkeypatch):
    # Made-up values, as SQLite may hold them in one column.
    mixed = sqlite._to_array(("a", 3, None, "å".encode()), pa.string())
    assert mixed.to_pylist() == ["a", "3", None, "å"]
    monkeypatch.delattr(sqlite, "_to_raw")
    assert sqlite._to_array(("a", None, "å".encode()), pa.string()).to_pylist() == ["a", None, "å"]
    assert sqlite._to_array((1, None), pa.int64()).to_pylist() == [1, None]
