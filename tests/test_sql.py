"""Callers' SQL over the ledger: its rows, its parameters, and callers' own views left as they were."""

from __future__ import annotations

from aidledger.model import create_tables
from aidledger.sources import sql

from tests.ledger_rows import rows

BY_CASE = """SELECT case_id, COUNT(*) AS periods FROM grant_periods JOIN grant_period_rates USING (grant_period_id)
WHERE rate_id LIKE :rates GROUP BY case_id"""


def test_rows_parameters_and_views_of_the_caller(spark):
    spark.sql("SELECT 'mine' AS x").createOrReplaceTempView("payments")
    spark.sql("SELECT 'other' AS x").createOrReplaceTempView("something")
    try:
        found = sql.sql_result(spark, create_tables(spark, rows()), BY_CASE, {"rates": "%2009"})
        assert spark.table("payments").first().x == "mine"
        assert {v.name for v in spark.catalog.listTables() if v.isTemporary} == {"payments", "something"}
        # The result does not depend on the views once it is made.
        assert sorted(map(tuple, found.collect())) == [(14, 2), (15, 2), (16, 1), (18, 1)]
    finally:
        spark.catalog.dropTempView("payments")
        spark.catalog.dropTempView("something")


def test_line_functions_need_no_views(spark, scratch):
    t = create_tables(spark, rows())
    for name in t:
        t[name].write.parquet(f"{scratch}/{name}.parquet")
    spark.sql("SELECT 1 AS case_id").createOrReplaceTempView("cases")
    try:
        found = sql.sql_ledger_functions(spark, scratch)
        assert sorted(map(tuple, found.collect())) == [(14, 38000, 10000), (15, 2600, 650), (16, 12000, 2400)]
        every = "SELECT COUNT(*) AS n FROM grant_lines_of(NULL) JOIN cases ON cases.case_id = 1"
        assert sql.sql_ledger_functions(spark, scratch, every).first().n == 6
    finally:
        spark.catalog.dropTempView("cases")
