"""Analyses of granted amounts: per case, per year, per kind and per form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidledger.functions.periods import ends_with_year, period_length, rate_year
from aidledger.model import Ledger
from aidledger.operators import lines as L
from aidledger.operators import summaries as S
from aidledger.operators.reports import granted_by_case
from aidledger.operators.reshape import append_total_row, number_rows
from aidledger.plans.reports import GRANT_LINES_SQL, PAYMENT_LINES_SQL, written_granted_by_case


def _year_rates(t: Ledger) -> DataFrame:
    """Rates with a known kind whose id ends in a four-digit year, with ``rate_year``."""
    rates = L.typed_rates(t, require_type=True).withColumn("rate_year", rate_year("rate_id"))
    return rates.where(F.col("rate_year").isNotNull())


def granted_by_case_all_rates(spark: SparkSession, root: str) -> DataFrame:
    """Amount granted and number of grant lines per case, over every rate."""
    t = Ledger.parquet(spark, root)
    per_case = L.priced_grant_periods(t).groupBy("case_id").agg(
        F.sum("line_amount").alias("amount"), F.count(F.lit(1)).alias("lines")
    )
    return L.with_case_form(per_case, t).select("case_id", "support_name", "amount", "lines")


GRANTED_BY_CASE_ALL_RATES_SQL = f"""
WITH {GRANT_LINES_SQL}
SELECT case_id, support_name, CAST(SUM(line_amount) AS BIGINT) AS amount, COUNT(*) AS lines
FROM grant_lines GROUP BY case_id, support_name
"""


def granted_by_case_and_year(spark: SparkSession, root: str) -> DataFrame:
    """Amount granted per case and rate year, every year in one pass."""
    t = Ledger.parquet(spark, root)
    per_case = L.priced_grant_periods(t, _year_rates(t)).groupBy("case_id", "rate_year").agg(
        F.sum("line_amount").alias("amount")
    )
    return L.with_case_form(per_case, t).select("case_id", "rate_year", "support_name", "amount")


_RATE_YEAR_SQL = """
year_lines AS (
  SELECT *, CAST(right(rate_id, 4) AS INTEGER) AS rate_year
  FROM grant_lines
  WHERE regexp_full_match(right(rate_id, 4), '[0-9]{4}') AND length(rate_id) >= 4
    AND rate_type_code IN (SELECT rate_type_code FROM rate_types)
)"""

GRANTED_BY_CASE_AND_YEAR_SQL = f"""
WITH {GRANT_LINES_SQL},{_RATE_YEAR_SQL}
SELECT case_id, rate_year, support_name, CAST(SUM(line_amount) AS BIGINT) AS amount
FROM year_lines GROUP BY case_id, rate_year, support_name
"""


def granted_by_form_and_year(spark: SparkSession, root: str) -> DataFrame:
    """Amount granted and number of cases per support description and rate year."""
    t = Ledger.parquet(spark, root)
    lines = L.grant_lines(t, _year_rates(t))
    return lines.groupBy("support_name", "rate_year").agg(
        F.sum("line_amount").alias("amount"), F.count_distinct("case_id").alias("cases")
    )


GRANTED_BY_FORM_AND_YEAR_SQL = f"""
WITH {GRANT_LINES_SQL},{_RATE_YEAR_SQL}
SELECT support_name, rate_year, CAST(SUM(line_amount) AS BIGINT) AS amount,
       COUNT(DISTINCT case_id) AS cases
FROM year_lines GROUP BY support_name, rate_year
"""


def granted_by_rate_type(spark: SparkSession, root: str) -> DataFrame:
    """Amount and weeks granted per kind-of-amount name and support description."""
    t = Ledger.parquet(spark, root)
    lines = L.grant_lines(t, L.typed_rate_names(t))
    return lines.groupBy("rate_type_name", "support_name").agg(
        F.sum("line_amount").alias("amount"), F.sum(period_length()).alias("weeks")
    )


GRANTED_BY_RATE_TYPE_SQL = f"""
WITH {GRANT_LINES_SQL}
SELECT rt.rate_type_name, support_name, CAST(SUM(line_amount) AS BIGINT) AS amount,
       CAST(SUM(period_end - period_start + 1) AS BIGINT) AS weeks
FROM grant_lines l JOIN rate_types rt ON rt.rate_type_code = l.rate_type_code
GROUP BY rt.rate_type_name, support_name
"""


def granted_grand_total(spark: SparkSession, root: str, year: int = 2009) -> DataFrame:
    """One row: the amount granted at one year's rates, 0 when nothing matches."""
    return S.grand_total(granted_by_case(Ledger.parquet(spark, root), year), "amount", "grand_total")


GRANTED_GRAND_TOTAL_SQL = f"""
WITH {GRANT_LINES_SQL}
SELECT CAST(COALESCE(SUM(line_amount), 0) AS BIGINT) AS grand_total
FROM grant_lines
WHERE ends_with(rate_id, '2009') AND rate_type_code IN (SELECT rate_type_code FROM rate_types)
"""


def granted_with_total_row(spark: SparkSession, root: str, year: int = 2009) -> DataFrame:
    """Granted-by-case rows tagged ``case``, then one ``total`` row.

    The per-case sums are written once, and both the rows and the total read them.
    """
    per_case = written_granted_by_case(spark, root, year)
    return append_total_row(per_case).select("row_kind", "case_id", "support_name", "amount")


GRANTED_WITH_TOTAL_ROW_SQL = f"""
WITH {GRANT_LINES_SQL},
per_case AS (
  SELECT case_id, support_name, CAST(SUM(line_amount) AS BIGINT) AS amount
  FROM grant_lines
  WHERE ends_with(rate_id, '2009') AND rate_type_code IN (SELECT rate_type_code FROM rate_types)
  GROUP BY case_id, support_name
)
SELECT 'case' AS row_kind, case_id, support_name, amount FROM per_case
UNION ALL
SELECT 'total', NULL, NULL, CAST(COALESCE(SUM(amount), 0) AS BIGINT) FROM per_case
"""


def granted_periods_ranked(spark: SparkSession, root: str) -> DataFrame:
    """The granted-periods report numbered from 1 in report order."""
    lines = L.grant_lines(Ledger.parquet(spark, root))
    periods = S.sum_by_period(lines)
    order = [
        F.col("support_name").asc_nulls_first(),
        F.col("period_start").asc_nulls_first(),
        F.col("period_end").asc_nulls_first(),
    ]
    ranked = number_rows(periods, order, "position")
    return ranked.select("position", "period_start", "period_end", "support_name", "amount")


GRANTED_PERIODS_RANKED_SQL = f"""
WITH {GRANT_LINES_SQL},
periods AS (
  SELECT period_start, period_end, support_name, CAST(SUM(line_amount) AS BIGINT) AS amount
  FROM grant_lines GROUP BY period_start, period_end, support_name
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY support_name NULLS FIRST, period_start NULLS FIRST,
                               period_end NULLS FIRST) AS BIGINT) AS position,
       period_start, period_end, support_name, amount
FROM periods
"""


def granted_weeks_by_case(spark: SparkSession, root: str) -> DataFrame:
    """Per case: granted periods, granted weeks and periods with reversed bounds."""
    t = Ledger.parquet(spark, root)
    per_case = t.grant_periods.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("periods"),
        F.sum(period_length()).alias("weeks"),
        F.count_if(F.col("period_end") < F.col("period_start")).alias("reversed"),
    )
    return L.require_case(per_case, t)


GRANTED_WEEKS_BY_CASE_SQL = """
SELECT gp.case_id, COUNT(*) AS periods,
       CAST(SUM(period_end - period_start + 1) AS BIGINT) AS weeks,
       COUNT(*) FILTER (WHERE period_end < period_start) AS reversed
FROM grant_periods gp JOIN cases c ON c.case_id = gp.case_id
GROUP BY gp.case_id
"""


def granted_vs_paid_by_case(spark: SparkSession, root: str) -> DataFrame:
    """Per case, granted over all rates against paid, and the balance.

    Both sides are summed per case before they meet each other or the case
    table, so every join on the case key sees one row per case on each side.
    """
    t = Ledger.parquet(spark, root)
    granted = L.priced_grant_periods(t).groupBy("case_id").agg(F.sum("line_amount").alias("granted"))
    granted = L.with_case_form(granted, t).drop("support_name")
    paid_lines = L.payment_lines(t, payments=L.filter_status(t.payments, L.PAID), check_cases=False)
    paid = L.require_case(paid_lines.groupBy("case_id").agg(F.sum("line_amount").alias("paid")), t)
    both = granted.join(paid, "case_id", "full_outer")
    return both.select(
        "case_id",
        S.zero_if_null(F.col("granted")).alias("granted"),
        S.zero_if_null(F.col("paid")).alias("paid"),
    ).withColumn("balance", F.col("granted") - F.col("paid"))


GRANTED_VS_PAID_BY_CASE_SQL = f"""
WITH {GRANT_LINES_SQL},{PAYMENT_LINES_SQL},
g AS (SELECT case_id, SUM(line_amount) AS granted FROM grant_lines GROUP BY case_id),
p AS (SELECT case_id, SUM(line_amount) AS paid FROM payment_lines WHERE status = 'Utbetald' GROUP BY case_id)
SELECT COALESCE(g.case_id, p.case_id) AS case_id,
       CAST(COALESCE(granted, 0) AS BIGINT) AS granted,
       CAST(COALESCE(paid, 0) AS BIGINT) AS paid,
       CAST(COALESCE(granted, 0) - COALESCE(paid, 0) AS BIGINT) AS balance
FROM g FULL OUTER JOIN p ON g.case_id = p.case_id
"""


def rates_of_year(spark: SparkSession, root: str, year: int = 2009) -> DataFrame:
    """Rates whose id ends with the year's characters, compared exactly."""
    rates = Ledger.parquet(spark, root).rates
    return rates.where(ends_with_year("rate_id", year))


RATES_OF_YEAR_SQL = "SELECT * FROM rates WHERE ends_with(rate_id, '2009')"


def rate_usage_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per rate, how many granted and paid period links name it.

    Links are counted per rate id with a partial aggregate before they meet
    the rate table, so the hot rate is summed map-side.
    """
    t = Ledger.parquet(spark, root)
    grants = t.grant_period_rates.groupBy("rate_id").agg(F.count(F.lit(1)).alias("grant_links"))
    pays = t.payment_period_rates.groupBy("rate_id").agg(F.count(F.lit(1)).alias("pay_links"))
    usage = t.rates.join(grants, "rate_id", "left").join(pays, "rate_id", "left")
    return usage.select(
        "rate_id",
        "rate_type_code",
        S.zero_if_null(F.col("grant_links")).alias("grant_links"),
        S.zero_if_null(F.col("pay_links")).alias("pay_links"),
    )


RATE_USAGE_BY_YEAR_SQL = """
SELECT r.rate_id, r.rate_type_code,
       (SELECT COUNT(*) FROM grant_period_rates g WHERE g.rate_id = r.rate_id) AS grant_links,
       (SELECT COUNT(*) FROM payment_period_rates p WHERE p.rate_id = r.rate_id) AS pay_links
FROM rates r
"""


def case_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per case: its support form and counts of granted periods, plans and payments.

    Payments are counted per plan first, so the heavy case's payments reach
    the case-level sum as one row per plan.
    """
    t = Ledger.parquet(spark, root)
    cases = L.lookup_description(t.cases, t.support_forms, "support_code", "left")
    grants = t.grant_periods.groupBy("case_id").agg(F.count(F.lit(1)).alias("grant_periods"))
    per_plan = t.payments.groupBy("plan_id").agg(F.count(F.lit(1)).alias("n"))
    plans = (
        t.payment_plans.join(per_plan, "plan_id", "left")
        .groupBy("case_id")
        .agg(F.count(F.lit(1)).alias("plans"), F.sum("n").alias("payments"))
    )
    overview = cases.join(grants, "case_id", "left").join(plans, "case_id", "left")
    return overview.select(
        "case_id",
        "support_code",
        "support_name",
        S.zero_if_null(F.col("grant_periods")).alias("grant_periods"),
        S.zero_if_null(F.col("plans")).alias("plans"),
        S.zero_if_null(F.col("payments")).alias("payments"),
    )


CASE_OVERVIEW_SQL = """
SELECT c.case_id, c.support_code, sf.support_name,
       (SELECT COUNT(*) FROM grant_periods g WHERE g.case_id = c.case_id) AS grant_periods,
       (SELECT COUNT(*) FROM payment_plans p WHERE p.case_id = c.case_id) AS plans,
       (SELECT COUNT(*) FROM payments y JOIN payment_plans p ON p.plan_id = y.plan_id
         WHERE p.case_id = c.case_id) AS payments
FROM cases c LEFT JOIN support_forms sf ON sf.support_code = c.support_code
"""


def weeks_granted_vs_paid_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per case, rate year and kind of amount: weeks granted against weeks paid.

    Weeks are summed period lengths over the rate links of rates whose id ends
    in a four-digit year and whose kind is known; paid weeks count only lines
    with status exactly 'Utbetald'.  ``excess_weeks`` is paid minus granted, so
    a positive value marks weeks paid beyond the grant.  Granted weeks count
    for cases with a support form, as in the grant reports.  Each side is
    summed per key before the two meet or the case key is joined.
    """
    t = Ledger.parquet(spark, root)
    keys = ["case_id", "rate_year", "rate_type_code"]
    rates = _year_rates(t)
    granted = L.priced_grant_periods(t, rates).groupBy(*keys).agg(F.sum(period_length()).alias("granted"))
    granted = L.with_case_form(granted, t).drop("support_name")
    paid_lines = L.payment_lines(t, rates=rates, payments=L.filter_status(t.payments, L.PAID), check_cases=False)
    paid = L.require_case(paid_lines.groupBy(*keys).agg(F.sum(period_length()).alias("paid")), t)
    both = granted.join(paid, keys, "full_outer")
    return both.select(
        *keys,
        S.zero_if_null(F.col("granted")).alias("granted_weeks"),
        S.zero_if_null(F.col("paid")).alias("paid_weeks"),
    ).withColumn("excess_weeks", F.col("paid_weeks") - F.col("granted_weeks"))


WEEKS_GRANTED_VS_PAID_BY_YEAR_SQL = f"""
WITH {GRANT_LINES_SQL},{PAYMENT_LINES_SQL},
yr AS (
  SELECT rate_id, CAST(right(rate_id, 4) AS INTEGER) AS rate_year FROM rates
  WHERE length(rate_id) >= 4 AND regexp_full_match(right(rate_id, 4), '[0-9]{{4}}')
    AND rate_type_code IN (SELECT rate_type_code FROM rate_types)
),
g AS (
  SELECT case_id, rate_year, rate_type_code, SUM(period_end - period_start + 1) AS weeks
  FROM grant_lines JOIN yr USING (rate_id) GROUP BY case_id, rate_year, rate_type_code
),
p AS (
  SELECT case_id, rate_year, rate_type_code, SUM(period_end - period_start + 1) AS weeks
  FROM payment_lines JOIN yr USING (rate_id) WHERE status = 'Utbetald'
  GROUP BY case_id, rate_year, rate_type_code
)
SELECT COALESCE(g.case_id, p.case_id) AS case_id, COALESCE(g.rate_year, p.rate_year) AS rate_year,
       COALESCE(g.rate_type_code, p.rate_type_code) AS rate_type_code,
       CAST(COALESCE(g.weeks, 0) AS BIGINT) AS granted_weeks,
       CAST(COALESCE(p.weeks, 0) AS BIGINT) AS paid_weeks,
       CAST(COALESCE(p.weeks, 0) - COALESCE(g.weeks, 0) AS BIGINT) AS excess_weeks
FROM g FULL OUTER JOIN p
  ON g.case_id = p.case_id AND g.rate_year = p.rate_year AND g.rate_type_code = p.rate_type_code
"""
