"""The four reports as jobs over a folder of ledger tables.

Each job reads the tables with declared schemas, runs the report, writes it as
a Parquet table and returns the table read back in report order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidledger.model import Ledger
from aidledger.operators import reports as R
from aidledger.operators.summaries import with_grand_total
from aidledger.sources.tables import write_table

# Grant and payment lines in SQL: the same joins and measure as the operators,
# used as the common prefix of the SQL statements below.
GRANT_LINES_SQL = """
grant_lines AS (
  SELECT gp.grant_period_id, gp.case_id, sf.support_name, gp.period_start, gp.period_end,
         r.rate_id, r.rate_type_code, r.unit_amount,
         (gp.period_end - gp.period_start + 1) * r.unit_amount AS line_amount
  FROM grant_periods gp
  JOIN grant_period_rates gr ON gr.grant_period_id = gp.grant_period_id
  JOIN rates r ON r.rate_id = gr.rate_id
  JOIN cases c ON c.case_id = gp.case_id
  JOIN support_forms sf ON sf.support_code = c.support_code
)"""

PAYMENT_LINES_SQL = """
payment_lines AS (
  SELECT pl.case_id, p.payment_id, p.pay_date, p.status, pp.payment_period_id,
         pp.period_start, pp.period_end, r.rate_id, r.rate_type_code, r.unit_amount,
         (pp.period_end - pp.period_start + 1) * r.unit_amount AS line_amount
  FROM payments p
  JOIN payment_plans pl ON pl.plan_id = p.plan_id
  JOIN cases c ON c.case_id = pl.case_id
  JOIN payment_periods pp ON pp.payment_id = p.payment_id
  JOIN payment_period_rates pr ON pr.payment_period_id = pp.payment_period_id
  JOIN rates r ON r.rate_id = pr.rate_id
)"""

REPORT_GRANTED_BY_CASE_SQL = f"""
WITH {GRANT_LINES_SQL},
per_case AS (
  SELECT case_id, support_name, CAST(SUM(line_amount) AS BIGINT) AS amount
  FROM grant_lines
  WHERE ends_with(rate_id, '2009')
    AND rate_type_code IN (SELECT rate_type_code FROM rate_types)
  GROUP BY case_id, support_name
)
SELECT case_id, support_name, amount,
       CAST((SELECT COALESCE(SUM(amount), 0) FROM per_case) AS BIGINT) AS grand_total
FROM per_case
ORDER BY case_id
"""

REPORT_GRANTED_PERIODS_SQL = f"""
WITH {GRANT_LINES_SQL}
SELECT period_start, period_end, support_name, CAST(SUM(line_amount) AS BIGINT) AS amount
FROM grant_lines
GROUP BY period_start, period_end, support_name
ORDER BY support_name NULLS FIRST, period_start NULLS FIRST, period_end NULLS FIRST
"""

_DAY_ROWS_SQL = """
status_sums AS (
  SELECT case_id, pay_date, status, SUM(line_amount) AS amount
  FROM payment_lines GROUP BY case_id, pay_date, status
),
day_rows AS (
  SELECT case_id, pay_date, status,
         CAST(SUM(amount) OVER (PARTITION BY case_id, pay_date) AS BIGINT) AS amount
  FROM status_sums
)"""

_SPLIT_ROWS_SQL = """
day_rows AS (
  SELECT case_id, pay_date, status, CAST(SUM(line_amount) AS BIGINT) AS amount
  FROM payment_lines GROUP BY case_id, pay_date, status
)"""

_NEST_CASES_SQL = """
SELECT case_id,
       CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS total,
       CAST(COALESCE(SUM(amount) FILTER (WHERE status = 'Utbetald'), 0) AS BIGINT) AS paid,
       CAST(COALESCE(SUM(amount) FILTER (WHERE status = 'Planerad'), 0) AS BIGINT) AS planned,
       list({'pay_date': pay_date, 'status': status, 'amount': amount}
            ORDER BY pay_date NULLS FIRST, status NULLS FIRST, amount NULLS FIRST) AS payments
FROM day_rows
GROUP BY case_id
ORDER BY case_id
"""

REPORT_PAYMENTS_BY_CASE_SQL = f"WITH {PAYMENT_LINES_SQL},{_DAY_ROWS_SQL}{_NEST_CASES_SQL}"

REPORT_PAYMENTS_BY_CASE_SPLIT_SQL = f"WITH {PAYMENT_LINES_SQL},{_SPLIT_ROWS_SQL}{_NEST_CASES_SQL}"

DISTINCT_PAYMENT_ROWS_SQL = f"""
WITH {PAYMENT_LINES_SQL},{_DAY_ROWS_SQL}
SELECT case_id, pay_date, status, amount FROM day_rows
"""


def _paid_items_sql(status: str, keep_null_dates: bool) -> str:
    date_filter = "" if keep_null_dates else "AND pay_date IS NOT NULL"
    return f"""
paid_items AS (
  SELECT pay_date, rt.rate_type_name, CAST(SUM(line_amount) AS BIGINT) AS amount
  FROM payment_lines l JOIN rate_types rt ON rt.rate_type_code = l.rate_type_code
  WHERE status = '{status}' {date_filter}
  GROUP BY pay_date, rt.rate_type_name
)"""


SUM_BY_DATE_AND_TYPE_SQL = f"""
WITH {PAYMENT_LINES_SQL},{_paid_items_sql('Utbetald', True)}
SELECT pay_date, rate_type_name, amount FROM paid_items
"""


def _nest_items_sql(status: str) -> str:
    return f"""
WITH {PAYMENT_LINES_SQL},{_paid_items_sql(status, False)}
SELECT pay_date, CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS total,
       list({{'rate_type_name': rate_type_name, 'amount': amount}}
            ORDER BY rate_type_name NULLS FIRST, amount NULLS FIRST) AS items
FROM paid_items
GROUP BY pay_date
ORDER BY pay_date
"""


REPORT_PAID_BY_DATE_SQL = _nest_items_sql("Utbetald")
PLANNED_BY_DATE_SQL = _nest_items_sql("Planerad")


def written_granted_by_case(spark: SparkSession, root: str, year: int = 2009) -> DataFrame:
    """Per-case granted sums at one year's rates, written once as a table and read back.

    Jobs that use the sums both as rows and for their total read this table
    twice instead of running the grant joins twice.
    """
    return write_table(R.granted_by_case(Ledger.parquet(spark, root), year), "granted_by_case")


def report_granted_by_case(
    spark: SparkSession, root: str, year: int = 2009, output: str | None = None
) -> DataFrame:
    """Amount granted per case at one year's rates, with the grand total on every row.

    The per-case sums are written once and read back, so the grand total is
    summed over that table rather than by running the grant joins again.
    """
    per_case = written_granted_by_case(spark, root, year)
    report = with_grand_total(per_case, "amount", "grand_total")
    return write_table(report, "report_granted_by_case", output, order=["case_id"])


def report_payments_by_case(
    spark: SparkSession,
    root: str,
    case_ids: Sequence[int] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Each case's payment days and sums, a day counted once per status."""
    report = R.payments_by_case(Ledger.parquet(spark, root), case_ids, split_by_status=False)
    return write_table(report, "report_payments_by_case", output, order=["case_id"])


def report_payments_by_case_split(
    spark: SparkSession,
    root: str,
    case_ids: Sequence[int] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Each case's payment days and sums, each date and status summed on its own."""
    report = R.payments_by_case(Ledger.parquet(spark, root), case_ids, split_by_status=True)
    return write_table(report, "report_payments_by_case_split", output, order=["case_id"])


def report_paid_by_date(
    spark: SparkSession, root: str, status: str = "Utbetald", output: str | None = None
) -> DataFrame:
    """Amount paid per date with its breakdown by kind of amount."""
    report = R.paid_by_date(Ledger.parquet(spark, root), status)
    return write_table(report, "report_paid_by_date", output, order=["pay_date"])


def planned_by_date(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Amount planned per date with its breakdown by kind of amount."""
    report = R.paid_by_date(Ledger.parquet(spark, root), "Planerad")
    return write_table(report, "planned_by_date", output, order=["pay_date"])


def report_granted_periods(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Amount granted per period bounds and support description."""
    report = R.granted_periods(Ledger.parquet(spark, root))
    order = [
        F.col("support_name").asc_nulls_first(),
        F.col("period_start").asc_nulls_first(),
        F.col("period_end").asc_nulls_first(),
    ]
    return write_table(report, "report_granted_periods", output, order=order)


def grant_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every priced grant line."""
    from aidledger.operators.lines import grant_lines as lines

    return lines(Ledger.parquet(spark, root))


def payment_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every priced payment line."""
    from aidledger.operators.lines import payment_lines as lines

    cols = ["case_id", "payment_id", "pay_date", "status", "payment_period_id", "rate_id",
            "rate_type_code", "line_amount"]
    return lines(Ledger.parquet(spark, root)).select(*cols)


def sum_by_date_and_type(spark: SparkSession, root: str) -> DataFrame:
    """Paid amount per pay date and kind-of-amount name, null dates kept."""
    return R.paid_items(Ledger.parquet(spark, root), keep_null_dates=True)


def distinct_payment_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct payment day rows, each with the whole day's sum for its case."""
    return R.payment_day_rows(Ledger.parquet(spark, root))


GRANT_LINES_QUERY_SQL = f"WITH {GRANT_LINES_SQL} SELECT * FROM grant_lines"
PAYMENT_LINES_QUERY_SQL = f"""WITH {PAYMENT_LINES_SQL}
SELECT case_id, payment_id, pay_date, status, payment_period_id, rate_id, rate_type_code, line_amount
FROM payment_lines"""
