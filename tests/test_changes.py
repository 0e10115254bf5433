"""Batches of payment changes merged into a store, against totals computed afresh; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from aidledger.model import create_tables
from aidledger.plans import changes

from tests.ledger_rows import ROWS, rows

D = dt.date
RESENT = rows(payments=ROWS["payments"] + [ROWS["payments"][1]])
BATCH = [
    (2, 100, D(2009, 2, 25), "Planerad", False),  # stored twice
    (3, 102, D(2010, 1, 25), "Utbetald", False),  # moves from case 14 to 15
    (6, None, None, None, True),
    (7, 103, None, "Planerad", False),  # only its date changes
    (8, 104, D(2009, 1, 25), "Utbetald", False),  # has no paid period
    (55, 100, D(2011, 1, 25), "Utbetald", False),  # new, without a paid period
    (77, None, None, None, True),  # not stored
]


def batch(spark, table_rows):
    return spark.createDataFrame(table_rows, changes.CHANGES_SCHEMA)


def collected(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def files(folder):
    return sorted(os.path.join(base, name) for base, _, names in os.walk(folder) for name in names)


def test_merged_totals_equal_those_of_a_new_store(spark, scratch):
    t = create_tables(spark, RESENT)
    changes.create_store(t, f"{scratch}/store")
    assert collected(changes.stored_payments(spark, f"{scratch}/store")) == collected(t.payments)
    before = {r.case_id: r for r in changes.stored_totals(spark, f"{scratch}/store").collect()}
    assert set(before) == {14, 15, 16, 17, 18} and before[17].total == before[18].total == 0

    touched = {r.case_id: r for r in changes.apply_changes(t, f"{scratch}/store", batch(spark, BATCH)).collect()}
    merged = changes.stored_payments(spark, f"{scratch}/store")
    gone = {r[0] for r in BATCH}
    kept = [r for r in RESENT["payments"] if r[0] not in gone]
    new = [r[:4] for r in BATCH if not r[4]] + [BATCH[0][:4]]
    assert collected(merged) == sorted(kept + new, key=repr)

    changes.create_store(t.replace(payments=merged), f"{scratch}/afresh")
    after = changes.stored_totals(spark, f"{scratch}/store")
    assert collected(after) == collected(changes.stored_totals(spark, f"{scratch}/afresh"))
    assert set(touched) == {14, 15, 16}
    for r in after.collect():
        if r.case_id in touched:
            found = touched[r.case_id]
            assert (found.total, found.paid, found.planned) == (r.total, r.paid, r.planned)
            assert found.total_before == before[r.case_id].total
        else:
            assert r == before[r.case_id]


def test_the_same_batch_again_writes_nothing(spark, scratch):
    t = create_tables(spark, RESENT)
    changes.create_store(t, f"{scratch}/store")
    changes.apply_changes(t, f"{scratch}/store", batch(spark, BATCH))
    stored = files(f"{scratch}/store")
    again = changes.apply_changes(t, f"{scratch}/store", batch(spark, BATCH)).collect()
    assert files(f"{scratch}/store") == stored
    assert all((r.total, r.paid, r.planned) == (r.total_before, r.paid_before, r.planned_before) for r in again)
    assert changes.apply_changes(t, f"{scratch}/store", batch(spark, [])).count() == 0


def test_totals_of_a_batch_that_broke_off_do_not_count(spark, scratch):
    t = create_tables(spark, RESENT)
    changes.create_store(t, f"{scratch}/store")
    before = collected(changes.stored_totals(spark, f"{scratch}/store"))
    # What is left when the batch breaks off before its payments are written.
    lost = spark.createDataFrame([(14, 1, 1, 1, 1)], "case_id long, total long, paid long, planned long, batch long")
    lost.write.mode("append").partitionBy("batch").parquet(f"{scratch}/store/total_changes")
    assert collected(changes.stored_totals(spark, f"{scratch}/store")) == before
    changes.apply_changes(t, f"{scratch}/store", batch(spark, BATCH))
    changes.create_store(t.replace(payments=changes.stored_payments(spark, f"{scratch}/store")), f"{scratch}/afresh")
    after = [collected(changes.stored_totals(spark, f"{scratch}/{name}")) for name in ("store", "afresh")]
    assert after[0] == after[1] != before
