"""Running SQL text over the ledger tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from aidledger.model import TABLES, Ledger


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One ledger table read from ``<root>/<name>.parquet`` with its declared schema."""
    return Ledger.parquet(spark, root)[name]


@contextmanager
def ledger_views(spark: SparkSession, t: Ledger) -> Iterator[None]:
    """The ten tables as temporary views under their names, for as long as SQL text is analysed.

    Afterwards a caller's own views of these names are back, and no others are left.
    """
    own = {v.name: spark.table(v.name) for v in spark.catalog.listTables() if v.isTemporary and v.name in TABLES}
    for name in TABLES:
        t[name].createOrReplaceTempView(name)
    try:
        yield
    finally:
        for name in TABLES:
            if name in own:
                own[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)


def sql_result(spark: SparkSession, t: Ledger, sql: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run SQL text over the ten ledger tables; ``args`` binds named parameters (``:name``)."""
    with ledger_views(spark, t):
        return spark.sql(sql, args=dict(args) if args else None)


# Functions that return the priced lines of one rate year, or of all with null.
LINE_FUNCTIONS = {
    "grant_lines_of": """
(rate_year STRING) RETURNS TABLE (case_id BIGINT, support_name STRING, grant_period_id BIGINT, period_start BIGINT,
  period_end BIGINT, rate_id STRING, line_amount BIGINT)
RETURN SELECT c.case_id, f.support_name, g.grant_period_id, g.period_start, g.period_end, r.rate_id,
  (g.period_end - g.period_start + 1) * r.unit_amount
FROM {grant_periods} g JOIN {grant_period_rates} l ON l.grant_period_id = g.grant_period_id JOIN {rates} r ON r.rate_id = l.rate_id
JOIN {cases} c ON c.case_id = g.case_id JOIN {support_forms} f ON f.support_code = c.support_code
WHERE grant_lines_of.rate_year IS NULL OR endswith(r.rate_id, grant_lines_of.rate_year)""",
    "payment_lines_of": """
(rate_year STRING) RETURNS TABLE (case_id BIGINT, payment_id BIGINT, pay_date DATE, status STRING, payment_period_id BIGINT,
  period_start BIGINT, period_end BIGINT, rate_id STRING, line_amount BIGINT)
RETURN SELECT c.case_id, p.payment_id, p.pay_date, p.status, d.payment_period_id, d.period_start, d.period_end, r.rate_id,
  (d.period_end - d.period_start + 1) * r.unit_amount
FROM {payments} p JOIN {payment_plans} n ON n.plan_id = p.plan_id JOIN {cases} c ON c.case_id = n.case_id
JOIN {payment_periods} d ON d.payment_id = p.payment_id
JOIN {payment_period_rates} l ON l.payment_period_id = d.payment_period_id JOIN {rates} r ON r.rate_id = l.rate_id
WHERE payment_lines_of.rate_year IS NULL OR endswith(r.rate_id, payment_lines_of.rate_year)""",
}


def register_line_functions(spark: SparkSession, root: str) -> None:
    """Let the session's SQL call ``grant_lines_of(rate_year)`` and ``payment_lines_of(rate_year)`` as tables.

    They read the ledger at ``root`` and need no views, so a caller's views of any name stay as they are.
    """
    tables = {name: f"parquet.`{root.rstrip('/')}/{name}.parquet`" for name in TABLES}
    for name, text in LINE_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{text.format(**tables)}")


GRANTED_AND_PAID_SQL = """
SELECT g.case_id, g.granted, p.paid
FROM (SELECT case_id, SUM(line_amount) AS granted FROM grant_lines_of('2009') GROUP BY case_id) g
LEFT JOIN (SELECT case_id, SUM(line_amount) AS paid FROM payment_lines_of('2009') WHERE status = 'Utbetald' GROUP BY case_id) p
  ON p.case_id = g.case_id
"""


def sql_ledger_functions(spark: SparkSession, root: str, sql: str = GRANTED_AND_PAID_SQL) -> DataFrame:
    """Run caller-supplied SQL that uses priced lines as functions; by default, what each case was granted and paid for 2009."""
    register_line_functions(spark, root)
    return spark.sql(sql)


# The default statement: the granted-periods report written as plain SQL over
# the table names.  ``:rate_ids`` is a pattern that keeps every rate by default.
DEFAULT_SQL = """
SELECT gp.period_start, gp.period_end, sf.support_name,
       SUM((gp.period_end - gp.period_start + 1) * r.unit_amount) AS amount
FROM grant_periods gp
JOIN grant_period_rates gr ON gr.grant_period_id = gp.grant_period_id
JOIN rates r ON r.rate_id = gr.rate_id
JOIN cases c ON c.case_id = gp.case_id
JOIN support_forms sf ON sf.support_code = c.support_code
WHERE r.rate_id LIKE :rate_ids
GROUP BY gp.period_start, gp.period_end, sf.support_name
"""


def run_sql(spark: SparkSession, root: str, sql: str = DEFAULT_SQL, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run caller-supplied SQL over the tables under ``root``."""
    if sql is DEFAULT_SQL and args is None:
        args = {"rate_ids": "%"}
    return sql_result(spark, Ledger.parquet(spark, root), sql, args)
