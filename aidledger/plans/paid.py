"""Analyses of payments: per rate, month, form, plan and case, and flattened reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidledger.functions.periods import month_start, period_length
from aidledger.model import Ledger
from aidledger.operators import lines as L
from aidledger.operators import reports as R
from aidledger.operators import summaries as S
from aidledger.operators.reshape import append_case_footers, flatten_details
from aidledger.plans.reports import PAYMENT_LINES_SQL, _DAY_ROWS_SQL, _paid_items_sql
from aidledger.sources.tables import write_table


def _paid_lines(
    t: Ledger, rates: DataFrame | None = None, with_form: bool = False, check_cases: bool = True
) -> DataFrame:
    """Payment lines with status exactly 'Utbetald'; the filter reaches the payments scan."""
    payments = L.filter_status(t.payments, L.PAID)
    return L.payment_lines(t, rates=rates, payments=payments, with_form=with_form, check_cases=check_cases)


def paid_by_rate(spark: SparkSession, root: str) -> DataFrame:
    """Amount paid, weeks paid and lines per rate id.

    One rate holds about a tenth of all lines; the sums are partial aggregates,
    so that rate reaches the shuffle as one row per task.
    """
    lines = _paid_lines(Ledger.parquet(spark, root))
    return lines.groupBy("rate_id").agg(
        F.sum("line_amount").alias("amount"),
        F.sum(period_length()).alias("weeks"),
        F.count(F.lit(1)).alias("lines"),
    )


PAID_BY_RATE_SQL = f"""
WITH {PAYMENT_LINES_SQL}
SELECT rate_id, CAST(SUM(line_amount) AS BIGINT) AS amount,
       CAST(SUM(period_end - period_start + 1) AS BIGINT) AS weeks, COUNT(*) AS lines
FROM payment_lines WHERE status = 'Utbetald' GROUP BY rate_id
"""


def paid_by_month_and_type(spark: SparkSession, root: str) -> DataFrame:
    """Amount paid and number of payments per calendar month and kind of amount."""
    t = Ledger.parquet(spark, root)
    payments = L.filter_status(t.payments, L.PAID).where(F.col("pay_date").isNotNull())
    lines = L.payment_sums(t, rates=L.typed_rate_names(t), payments=payments, by=["rate_type_name"])
    return lines.groupBy(month_start("pay_date").alias("month"), "rate_type_name").agg(
        F.sum("line_amount").alias("amount"), F.count_distinct("payment_id").alias("payments")
    )


PAID_BY_MONTH_AND_TYPE_SQL = f"""
WITH {PAYMENT_LINES_SQL}
SELECT CAST(date_trunc('month', pay_date) AS DATE) AS month, rt.rate_type_name,
       CAST(SUM(line_amount) AS BIGINT) AS amount, COUNT(DISTINCT payment_id) AS payments
FROM payment_lines l JOIN rate_types rt ON rt.rate_type_code = l.rate_type_code
WHERE status = 'Utbetald' AND pay_date IS NOT NULL
GROUP BY 1, 2
"""


def paid_by_form_and_year(spark: SparkSession, root: str) -> DataFrame:
    """Amount paid and number of cases per support description and pay year.

    The support form is looked up on the plan side, before plans meet payments.
    """
    t = Ledger.parquet(spark, root)
    payments = L.filter_status(t.payments, L.PAID).where(F.col("pay_date").isNotNull())
    lines = L.payment_sums(t, payments=payments, with_form=True)
    return lines.groupBy("support_name", F.year("pay_date").alias("pay_year")).agg(
        F.sum("line_amount").alias("amount"), F.count_distinct("case_id").alias("cases")
    )


PAID_BY_FORM_AND_YEAR_SQL = f"""
WITH {PAYMENT_LINES_SQL}
SELECT sf.support_name, CAST(year(pay_date) AS INTEGER) AS pay_year,
       CAST(SUM(line_amount) AS BIGINT) AS amount, COUNT(DISTINCT l.case_id) AS cases
FROM payment_lines l JOIN cases c ON c.case_id = l.case_id
JOIN support_forms sf ON sf.support_code = c.support_code
WHERE status = 'Utbetald' AND pay_date IS NOT NULL
GROUP BY 1, 2
"""


def paid_vs_planned_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar month: amounts paid, planned and in any other status."""
    lines = L.payment_sums(Ledger.parquet(spark, root)).where(F.col("pay_date").isNotNull())
    status = F.col("status")
    other = status.isNull() | ~status.isin(L.PAID, L.PLANNED)
    return lines.groupBy(month_start("pay_date").alias("month")).agg(
        S.bucket_sum("line_amount", L.PAID).alias("paid"),
        S.bucket_sum("line_amount", L.PLANNED).alias("planned"),
        S.zero_if_null(F.sum(F.when(other, F.col("line_amount")))).alias("other"),
    )


PAID_VS_PLANNED_BY_MONTH_SQL = f"""
WITH {PAYMENT_LINES_SQL}
SELECT CAST(date_trunc('month', pay_date) AS DATE) AS month,
       CAST(COALESCE(SUM(line_amount) FILTER (WHERE status = 'Utbetald'), 0) AS BIGINT) AS paid,
       CAST(COALESCE(SUM(line_amount) FILTER (WHERE status = 'Planerad'), 0) AS BIGINT) AS planned,
       CAST(COALESCE(SUM(line_amount) FILTER (WHERE status IS NULL OR status NOT IN ('Utbetald', 'Planerad')), 0)
            AS BIGINT) AS other
FROM payment_lines WHERE pay_date IS NOT NULL GROUP BY 1
"""


def payment_plan_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per payment plan: payments, first and last pay date and amount paid.

    Payments are summarised per plan, and paid amounts per payment, before
    either meets the plan table; the case is not required.
    """
    t = Ledger.parquet(spark, root)
    counts = t.payments.groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.min("pay_date").alias("first_date"),
        F.max("pay_date").alias("last_date"),
    )
    periods = L.priced_payment_periods(t).select("payment_id", L.period_amount().alias("line_amount"))
    paid_payments = L.filter_status(t.payments, L.PAID).select("payment_id", "plan_id")
    paid = (
        paid_payments.join(periods, "payment_id", "inner")
        .groupBy("plan_id")
        .agg(F.sum("line_amount").alias("paid"))
    )
    summary = t.payment_plans.join(counts, "plan_id", "left").join(paid, "plan_id", "left")
    return summary.select(
        "plan_id",
        "case_id",
        S.zero_if_null(F.col("payments")).alias("payments"),
        "first_date",
        "last_date",
        S.zero_if_null(F.col("paid")).alias("paid"),
    )


PAYMENT_PLAN_SUMMARY_SQL = """
WITH c AS (
  SELECT plan_id, COUNT(*) AS payments, MIN(pay_date) AS first_date, MAX(pay_date) AS last_date
  FROM payments GROUP BY plan_id
),
p AS (
  SELECT y.plan_id, SUM((pp.period_end - pp.period_start + 1) * r.unit_amount) AS paid
  FROM payments y JOIN payment_periods pp ON pp.payment_id = y.payment_id
  JOIN payment_period_rates pr ON pr.payment_period_id = pp.payment_period_id
  JOIN rates r ON r.rate_id = pr.rate_id
  WHERE y.status = 'Utbetald' GROUP BY y.plan_id
)
SELECT pl.plan_id, pl.case_id, COALESCE(c.payments, 0) AS payments, c.first_date, c.last_date,
       CAST(COALESCE(p.paid, 0) AS BIGINT) AS paid
FROM payment_plans pl LEFT JOIN c ON c.plan_id = pl.plan_id LEFT JOIN p ON p.plan_id = pl.plan_id
"""


def top_cases_by_paid(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` cases with the largest amount paid, ranked from 1.

    The limit is the feature: a per-partition top-k is merged into the final
    ``k`` rows, and only those ``k`` rows are numbered.
    """
    t = Ledger.parquet(spark, root)
    lines = _paid_lines(t, check_cases=False).where(F.col("line_amount").isNotNull())
    paid = L.require_case(lines.groupBy("case_id").agg(F.sum("line_amount").alias("paid")), t)
    order = [F.col("paid").desc(), F.col("case_id").asc()]
    top = paid.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "case_id", "paid")


TOP_CASES_BY_PAID_SQL = f"""
WITH {PAYMENT_LINES_SQL},
p AS (SELECT case_id, CAST(SUM(line_amount) AS BIGINT) AS paid FROM payment_lines
      WHERE status = 'Utbetald' AND line_amount IS NOT NULL GROUP BY case_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY paid DESC, case_id) AS INTEGER) AS rank, case_id, paid
FROM p ORDER BY paid DESC, case_id LIMIT 100
"""


def approx_distinct_cases_by_date(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct cases with a payment on each date (HyperLogLog++)."""
    t = Ledger.parquet(spark, root)
    paid = t.payments.where(F.col("pay_date").isNotNull()).join(L.valid_plans(t), "plan_id", "inner")
    return paid.groupBy("pay_date").agg(
        F.approx_count_distinct("case_id", rsd).cast("double").alias("cases")
    )


APPROX_DISTINCT_CASES_BY_DATE_SQL = """
SELECT y.pay_date, CAST(COUNT(DISTINCT pl.case_id) AS DOUBLE) AS cases
FROM payments y JOIN payment_plans pl ON pl.plan_id = y.plan_id JOIN cases c ON c.case_id = pl.case_id
WHERE y.pay_date IS NOT NULL GROUP BY y.pay_date
"""


def approx_line_amount_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Exact line count and estimated median and 90th percentile of paid line amounts per kind."""
    t = Ledger.parquet(spark, root)
    lines = _paid_lines(t, rates=L.typed_rate_names(t)).where(F.col("line_amount").isNotNull())
    q = F.percentile_approx("line_amount", [0.5, 0.9], accuracy)
    stats = lines.groupBy("rate_type_name").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
    return stats.select(
        "rate_type_name",
        "lines",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
    )


APPROX_LINE_AMOUNT_QUANTILES_SQL = f"""
WITH {PAYMENT_LINES_SQL}
SELECT rt.rate_type_name, COUNT(*) AS lines,
       CAST(quantile_disc(line_amount, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_disc(line_amount, 0.9) AS DOUBLE) AS p90
FROM payment_lines l JOIN rate_types rt ON rt.rate_type_code = l.rate_type_code
WHERE status = 'Utbetald' AND line_amount IS NOT NULL
GROUP BY rt.rate_type_name
"""


def case_day_double_count(spark: SparkSession, root: str) -> DataFrame:
    """Case days with two or more statuses, which the payments report counts once per status."""
    t = Ledger.parquet(spark, root)
    day_sums = L.require_case(S.status_day_sums(L.payment_sums(t, check_cases=False)), t)
    days = day_sums.groupBy("case_id", "pay_date").agg(
        F.count(F.lit(1)).alias("statuses"), F.sum("amount").alias("day_total")
    )
    return days.where(F.col("statuses") >= 2).withColumn(
        "counted_total", F.col("statuses") * F.col("day_total")
    )


CASE_DAY_DOUBLE_COUNT_SQL = f"""
WITH {PAYMENT_LINES_SQL},
d AS (SELECT case_id, pay_date, COUNT(DISTINCT coalesce(status, chr(0) || 'null')) AS statuses,
             CAST(SUM(line_amount) AS BIGINT) AS day_total
      FROM payment_lines GROUP BY case_id, pay_date)
SELECT case_id, pay_date, statuses, day_total, CAST(statuses * day_total AS BIGINT) AS counted_total
FROM d WHERE statuses >= 2
"""


def payment_rows_with_case_day_total(spark: SparkSession, root: str) -> DataFrame:
    """Every payment line beside the whole day's total of its case (null dates as one day).

    The lines are written once, and both the rows and the totals read them.
    """
    lines = L.payment_lines(Ledger.parquet(spark, root))
    cols = ["case_id", "pay_date", "status", "payment_id", "payment_period_id", "rate_id", "line_amount"]
    beside = S.beside_group_total(
        write_table(lines.select(*cols), "payment_rows"), ["case_id", "pay_date"], "line_amount", "day_total", null_safe=["pay_date"]
    )
    return beside.select(*cols, "day_total")


PAYMENT_ROWS_WITH_CASE_DAY_TOTAL_SQL = f"""
WITH {PAYMENT_LINES_SQL}
SELECT case_id, pay_date, status, payment_id, payment_period_id, rate_id, line_amount,
       CAST(SUM(line_amount) OVER (PARTITION BY case_id, pay_date) AS BIGINT) AS day_total
FROM payment_lines
"""


def payment_rows_with_case_total(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct payment day row beside its case's total over all its day rows.

    A case's day rows are bounded by its dates and statuses, so the case window
    holds few rows even for the heavy case.
    """
    rows = R.payment_day_rows(Ledger.parquet(spark, root))
    case = Window.partitionBy("case_id")
    return rows.withColumn("case_total", S.zero_if_null(F.sum("amount").over(case)))


PAYMENT_ROWS_WITH_CASE_TOTAL_SQL = f"""
WITH {PAYMENT_LINES_SQL},{_DAY_ROWS_SQL}
SELECT case_id, pay_date, status, amount,
       CAST(COALESCE(SUM(amount) OVER (PARTITION BY case_id), 0) AS BIGINT) AS case_total
FROM day_rows
"""


def case_payment_details_flat(spark: SparkSession, root: str) -> DataFrame:
    """The payments report's day lists, one row per day with its place in the case's list."""
    report = R.nest_case_payments(R.payment_day_rows(Ledger.parquet(spark, root)))
    return flatten_details(report, "payments", ["case_id"]).select(
        "case_id", F.col("position").cast("int").alias("position"), "pay_date", "status", "amount"
    )


CASE_PAYMENT_DETAILS_FLAT_SQL = f"""
WITH {PAYMENT_LINES_SQL},{_DAY_ROWS_SQL}
SELECT case_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY case_id ORDER BY pay_date NULLS FIRST, status NULLS FIRST,
                               amount NULLS FIRST) AS INTEGER) AS position,
       pay_date, status, amount
FROM day_rows
"""


def paid_items_flat(spark: SparkSession, root: str) -> DataFrame:
    """The paid-by-date report's items, one row each with its place and the date's total."""
    report = R.paid_by_date(Ledger.parquet(spark, root))
    flat = flatten_details(report.withColumnRenamed("total", "date_total"), "items", ["pay_date", "date_total"])
    return flat.select(
        "pay_date", F.col("position").cast("int").alias("position"), "rate_type_name", "amount", "date_total"
    )


PAID_ITEMS_FLAT_SQL = f"""
WITH {PAYMENT_LINES_SQL},{_paid_items_sql('Utbetald', False)}
SELECT pay_date,
       CAST(ROW_NUMBER() OVER (PARTITION BY pay_date ORDER BY rate_type_name, amount NULLS FIRST) AS INTEGER)
         AS position,
       rate_type_name, amount,
       CAST(COALESCE(SUM(amount) OVER (PARTITION BY pay_date), 0) AS BIGINT) AS date_total
FROM paid_items
"""


def case_statement_rows(spark: SparkSession, root: str, case_ids: Sequence[int] = (14, 15, 16)) -> DataFrame:
    """Printable statement rows: each payment day of the cases, then total, paid and planned."""
    report = R.payments_by_case(Ledger.parquet(spark, root), case_ids=case_ids)
    rows = append_case_footers(report)
    return rows.select(
        "case_id", F.col("position").cast("int").alias("position"), "row_kind", "pay_date", "status", "amount"
    )


CASE_STATEMENT_ROWS_SQL = f"""
WITH {PAYMENT_LINES_SQL},{_DAY_ROWS_SQL},
cases_shown AS (SELECT * FROM day_rows WHERE case_id IN (14, 15, 16)),
items AS (
  SELECT case_id, ROW_NUMBER() OVER (PARTITION BY case_id ORDER BY pay_date NULLS FIRST,
         status NULLS FIRST, amount NULLS FIRST) AS position,
         'payment' AS row_kind, pay_date, status, amount FROM cases_shown
),
n AS (SELECT case_id, COUNT(*) AS k,
             CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS total,
             CAST(COALESCE(SUM(amount) FILTER (WHERE status = 'Utbetald'), 0) AS BIGINT) AS paid,
             CAST(COALESCE(SUM(amount) FILTER (WHERE status = 'Planerad'), 0) AS BIGINT) AS planned
      FROM cases_shown GROUP BY case_id)
SELECT case_id, CAST(position AS INTEGER) AS position, row_kind, pay_date, status, amount FROM items
UNION ALL SELECT case_id, CAST(k + 1 AS INTEGER), 'total', NULL, NULL, total FROM n
UNION ALL SELECT case_id, CAST(k + 2 AS INTEGER), 'paid', NULL, NULL, paid FROM n
UNION ALL SELECT case_id, CAST(k + 3 AS INTEGER), 'planned', NULL, NULL, planned FROM n
"""


def case_payment_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per case: its pay dates, the first and last, and the longest gap between consecutive ones.

    Any status counts; payments without a date are left out.  The payments
    are first reduced to distinct (case, pay date) pairs with a partial
    aggregate, so the window that finds each gap holds one row per calendar
    date of a case, however many payments the case has.  ``longest_gap_days``
    is null for a case paid on a single date.
    """
    t = Ledger.parquet(spark, root)
    dated = t.payments.where(F.col("pay_date").isNotNull()).join(t.payment_plans, "plan_id", "inner")
    days = L.require_case(dated.select("case_id", "pay_date").distinct(), t)
    previous = F.lag("pay_date").over(Window.partitionBy("case_id").orderBy("pay_date"))
    gaps = days.withColumn("gap", F.datediff("pay_date", previous))
    return gaps.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("pay_dates"),
        F.min("pay_date").alias("first_date"),
        F.max("pay_date").alias("last_date"),
        F.max("gap").cast("int").alias("longest_gap_days"),
    )


CASE_PAYMENT_GAPS_SQL = """
WITH d AS (
  SELECT DISTINCT pl.case_id, p.pay_date
  FROM payments p JOIN payment_plans pl ON pl.plan_id = p.plan_id
  WHERE p.pay_date IS NOT NULL AND pl.case_id IN (SELECT case_id FROM cases)
),
g AS (
  SELECT case_id, pay_date,
         datediff('day', LAG(pay_date) OVER (PARTITION BY case_id ORDER BY pay_date), pay_date) AS gap
  FROM d
)
SELECT case_id, COUNT(*) AS pay_dates, MIN(pay_date) AS first_date, MAX(pay_date) AS last_date,
       CAST(MAX(gap) AS INTEGER) AS longest_gap_days
FROM g GROUP BY case_id
"""


def planned_forecast_by_month_and_type(spark: SparkSession, root: str, as_of: str = "2010-07-01") -> DataFrame:
    """Planned amounts per coming calendar month and kind of amount, from the day ``as_of`` on."""
    t = Ledger.parquet(spark, root)
    day = F.to_date(F.lit(as_of))
    coming = L.filter_status(t.payments, L.PLANNED).where(F.col("pay_date") >= day)
    sums = L.payment_sums(t, rates=L.typed_rate_names(t), payments=coming, by=["rate_type_name"])
    month = month_start("pay_date")
    ahead = (F.year(month) - F.year(day)) * 12 + F.month(month) - F.month(day)
    return sums.groupBy(month.alias("month"), ahead.alias("months_ahead"), "rate_type_name").agg(
        F.sum("line_amount").alias("amount")
    )


PLANNED_FORECAST_BY_MONTH_AND_TYPE_SQL = f"""
WITH {PAYMENT_LINES_SQL}
SELECT CAST(date_trunc('month', pay_date) AS DATE) AS month,
       CAST((year(pay_date) - 2010) * 12 + month(pay_date) - 7 AS INTEGER) AS months_ahead,
       rt.rate_type_name, CAST(SUM(line_amount) AS BIGINT) AS amount
FROM payment_lines l JOIN rate_types rt ON rt.rate_type_code = l.rate_type_code
WHERE status = 'Planerad' AND pay_date >= DATE '2010-07-01' GROUP BY 1, 2, 3
"""


def case_statements(t: Ledger) -> DataFrame:
    """Per case, pay year and kind of amount: paid before the year, in it, and up to its end.

    The window of a case and kind holds one row per year.
    """
    payments = L.filter_status(t.payments, L.PAID).where(F.col("pay_date").isNotNull())
    rates = L.typed_rate_names(t)
    sums = L.payment_sums(t, rates=rates, payments=payments, by=["rate_type_name"], check_cases=False)
    years = sums.groupBy("case_id", F.year("pay_date").alias("year"), "rate_type_name").agg(
        S.zero_if_null(F.sum("line_amount")).alias("paid")
    )
    earlier = Window.partitionBy("case_id", "rate_type_name").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    opening = S.zero_if_null(F.sum("paid").over(earlier))
    statements = L.require_case(years, t).withColumn("opening", opening)
    closing = (F.col("opening") + F.col("paid")).alias("closing")
    return statements.select("case_id", "year", "rate_type_name", "opening", "paid", closing)


def annual_case_statements(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Yearly statements of every case, written with one folder per year and read back.

    Rows are gathered by year before writing, and large years are split over tasks.
    """
    statements = case_statements(Ledger.parquet(spark, root))
    back = write_table(statements.hint("rebalance", "year"), "annual_case_statements", output, partition_by=["year"])
    return back.select(*statements.columns)


ANNUAL_CASE_STATEMENTS_SQL = f"""
WITH {PAYMENT_LINES_SQL},
years AS (
  SELECT case_id, CAST(year(pay_date) AS INTEGER) AS year, rt.rate_type_name, COALESCE(SUM(line_amount), 0) AS paid
  FROM payment_lines l JOIN rate_types rt ON rt.rate_type_code = l.rate_type_code
  WHERE status = 'Utbetald' AND pay_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT y.case_id, y.year, y.rate_type_name, CAST(COALESCE(SUM(e.paid), 0) AS BIGINT) AS opening,
       CAST(y.paid AS BIGINT) AS paid, CAST(COALESCE(SUM(e.paid), 0) + y.paid AS BIGINT) AS closing
FROM years y LEFT JOIN years e ON e.case_id = y.case_id AND e.rate_type_name = y.rate_type_name AND e.year < y.year
GROUP BY y.case_id, y.year, y.rate_type_name, y.paid
"""
