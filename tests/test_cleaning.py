"""The clean ledger and the rows set aside, on the hand-made ledger with odd rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from aidledger.model import TABLES, Ledger, create_tables
from aidledger.plans.cleaning import clean_tables

from tests.ledger_rows import ROWS, rows

ODD = rows(
    rates=ROWS["rates"] + [("N2009", None, 5)],
    grant_periods=ROWS["grant_periods"] + [(6, 14, 200910, None), (7, 14, 200910, 200909), (8, 77, 200910, None)],
    grant_period_rates=ROWS["grant_period_rates"] + [(1, "G2009"), (1, "G2009"), (6, "G2009"), (6, "G2009"), (None, "G2009")],
    payments=ROWS["payments"] + [(9, 105, dt.date(2009, 1, 25), "Utbetald"), (12, None, None, None)],
)


def test_rows_are_set_aside_for_their_first_reason(spark, scratch):
    counts = {r.table_name: tuple(r)[1:] for r in clean_tables(create_tables(spark, ODD), f"{scratch}/clean").collect()}
    # rows in, copies, invalid, orphans, kept
    assert counts == {
        "support_forms": (3, 0, 0, 0, 3),
        "rate_types": (2, 0, 0, 0, 2),
        "rates": (5, 0, 0, 2, 3),  # one of an unknown kind, one of none
        "cases": (5, 0, 0, 1, 4),
        "grant_periods": (8, 0, 3, 1, 4),  # one open period of an unknown case counts as invalid
        "grant_period_rates": (12, 3, 0, 4, 5),
        "payment_plans": (6, 0, 0, 1, 5),
        "payments": (11, 1, 0, 2, 8),
        "payment_periods": (9, 0, 0, 1, 8),
        "payment_period_rates": (11, 0, 0, 2, 9),
    }
    aside = spark.read.parquet(f"{scratch}/clean/set_aside")
    links = aside.where("table_name = 'grant_period_rates'").select("reason", "times", "grant_period_id", "rate_id").collect()
    assert sorted(map(tuple, links), key=repr) == [
        ("copy", 1, 6, "G2009"),
        ("copy", 2, 1, "G2009"),
        ("orphan", 1, 3, "X2009"),
        ("orphan", 1, 5, "G2009"),
        ("orphan", 1, 6, "G2009"),
        ("orphan", 1, None, "G2009"),
    ]


def test_kept_tables_are_clean_and_every_row_is_accounted_for(spark, scratch):
    clean_tables(create_tables(spark, ODD), f"{scratch}/clean")
    kept = Ledger.parquet(spark, f"{scratch}/clean")
    aside = spark.read.parquet(f"{scratch}/clean/set_aside")
    for name in TABLES:
        rows_aside = aside.where(f"table_name = '{name}'").selectExpr("coalesce(sum(times), 0)").first()[0]
        assert kept[name].count() + rows_aside == len(ODD[name])
    again = clean_tables(kept, f"{scratch}/again").collect()
    assert len(again) == 10 and all(r.copies == r.invalid == r.orphans == 0 and r.rows_in == r.kept for r in again)


def test_empty_tables(spark, scratch):
    counts = clean_tables(create_tables(spark, {}), f"{scratch}/clean").collect()
    assert [tuple(r)[1:] for r in counts] == [(0, 0, 0, 0, 0)] * 10
