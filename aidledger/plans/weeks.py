"""Jobs on calendar weeks: paid weeks without a grant, spells of support, running support per week.

Weeks are numbers YYYYWW with 52 weeks a year.  A period holds the weeks between
its bounds, both included, and none if it is open or reversed.  The weeks that a
period holds in one year are the bits of one number, so covering periods merge by
an aggregate with a map-side step: a case with very many periods reaches the
shuffle as one row per year and task, and periods are never paired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidledger.model import Ledger
from aidledger.operators import lines as L
from aidledger.sources.tables import write_table

WEEKS = 52


def running(periods: DataFrame) -> DataFrame:
    """Periods that hold at least one week."""
    return periods.where(F.col("period_end") >= F.col("period_start"))


def week_index(week: str) -> Column:
    """Weeks counted without gaps between years."""
    return F.floor(F.col(week) / 100) * WEEKS + F.col(week) % 100 - 1


def week_of(index: Column) -> Column:
    """The week number YYYYWW of a ``week_index``."""
    return F.floor(index / WEEKS) * 100 + index % WEEKS + 1


def by_year(periods: DataFrame) -> DataFrame:
    """One row per period and year it touches; the bits of ``held`` are the weeks it holds in that year."""
    start_year, end_year = (F.floor(F.col(c) / 100) for c in ("period_start", "period_end"))
    years = running(periods).withColumn("year", F.explode(F.sequence(start_year, end_year)))
    first = F.when(F.col("year") == start_year, F.col("period_start") % 100 - 1).otherwise(0)
    last = F.when(F.col("year") == end_year, F.col("period_end") % 100 - 1).otherwise(WEEKS - 1)
    years = years.withColumns({"first_bit": first.cast("int"), "n_bits": (last - first + 1).cast("int")})
    return years.withColumn("held", F.expr("shiftleft(shiftleft(1L, n_bits) - 1L, first_bit)")).drop("first_bit", "n_bits")


def uncovered_paid_weeks(t: Ledger) -> DataFrame:
    """Paid items with weeks that no granted period of the same case at the same rate holds.

    A paid item is one paid period and one of its rates, however often the link
    or the payment is repeated.
    """
    granted = t.grant_period_rates.join(running(t.grant_periods), "grant_period_id")
    granted = by_year(granted).groupBy("case_id", "rate_id", "year").agg(F.bit_or("held").alias("granted"))

    payments = L.filter_status(t.payments, L.PAID).select("payment_id", "plan_id").distinct()
    payments = payments.join(L.valid_plans(t), "plan_id").select("payment_id", "case_id")
    items = t.payment_period_rates.distinct().join(t.rates.select("rate_id", "unit_amount"), "rate_id")
    items = items.join(running(t.payment_periods), "payment_period_id").join(payments, "payment_id")
    held = by_year(items).join(granted, ["case_id", "rate_id", "year"], "left")
    missing = F.col("held").bitwiseAND(F.bitwise_not(F.coalesce("granted", F.lit(0).cast("bigint"))))
    found = held.groupBy("payment_period_id", "rate_id", "case_id", "payment_id", "unit_amount").agg(
        F.sum(F.bit_count("held")).alias("weeks"), F.sum(F.bit_count(missing)).alias("uncovered_weeks")
    )
    return found.where("uncovered_weeks > 0").select(
        "case_id",
        "payment_id",
        "payment_period_id",
        "rate_id",
        "weeks",
        "uncovered_weeks",
        (F.col("uncovered_weeks") * F.col("unit_amount")).alias("uncovered_amount"),
    )


def paid_outside_granted_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Paid weeks that no grant covers, to check for wrongly paid support."""
    return uncovered_paid_weeks(Ledger.parquet(spark, root))


PAID_OUTSIDE_GRANTED_WEEKS_SQL = """
WITH weeks AS (SELECT y * 100 + w AS week FROM range(1900, 2200) a(y), range(1, 53) b(w)),
items AS (
  SELECT DISTINCT p.case_id, pay.payment_id, pp.payment_period_id, r.rate_id, r.unit_amount, pp.period_start, pp.period_end
  FROM payment_period_rates l JOIN rates r USING (rate_id) JOIN payment_periods pp USING (payment_period_id)
  JOIN payments pay ON pay.payment_id = pp.payment_id AND pay.status = 'Utbetald'
  JOIN payment_plans p ON p.plan_id = pay.plan_id JOIN cases c ON c.case_id = p.case_id),
granted AS (
  SELECT DISTINCT g.case_id, l.rate_id, w.week FROM grant_periods g JOIN grant_period_rates l USING (grant_period_id)
  JOIN weeks w ON w.week BETWEEN g.period_start AND g.period_end)
SELECT i.case_id, i.payment_id, i.payment_period_id, i.rate_id, COUNT(*) AS weeks,
       COUNT(*) - COUNT(g.week) AS uncovered_weeks, (COUNT(*) - COUNT(g.week)) * i.unit_amount AS uncovered_amount
FROM items i JOIN weeks w ON w.week BETWEEN i.period_start AND i.period_end
LEFT JOIN granted g ON g.case_id = i.case_id AND g.rate_id = i.rate_id AND g.week = w.week
GROUP BY i.case_id, i.payment_id, i.payment_period_id, i.rate_id, i.unit_amount HAVING COUNT(*) > COUNT(g.week)
"""


def grant_spells(t: Ledger) -> DataFrame:
    """Each case's granted periods merged into longest runs of weeks without a gap.

    Periods are first merged by case and start week, so the window of a case
    holds at most one row per calendar week.
    """
    starts = running(t.grant_periods).groupBy("case_id", week_index("period_start").alias("first"))
    starts = starts.agg(F.max(week_index("period_end")).alias("last"), F.count(F.lit(1)).alias("n"))
    starts = L.require_case(starts, t)
    case = Window.partitionBy("case_id").orderBy("first")
    before = F.max("last").over(case.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("first") <= before + 1, 0).otherwise(1)
    spells = starts.withColumn("opens", opens).withColumn("spell", F.sum("opens").over(case))
    spells = spells.groupBy("case_id", "spell").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("periods")
    )
    return spells.select(
        "case_id",
        week_of(F.col("first")).alias("spell_start"),
        week_of(F.col("last")).alias("spell_end"),
        (F.col("last") - F.col("first") + 1).alias("weeks"),
        "periods",
    )


def grant_spells_by_case(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken spells of support per case, to see how long support runs without a gap."""
    return grant_spells(Ledger.parquet(spark, root))


GRANT_SPELLS_BY_CASE_SQL = """
WITH held AS (
  SELECT case_id, period_start, period_end,
         period_start // 100 * 52 + period_start % 100 AS a, period_end // 100 * 52 + period_end % 100 AS b
  FROM grant_periods SEMI JOIN cases USING (case_id) WHERE period_end >= period_start),
weeks AS (SELECT DISTINCT case_id, unnest(range(a, b + 1)) AS week FROM held),
runs AS (SELECT *, week - row_number() OVER (PARTITION BY case_id ORDER BY week) AS run FROM weeks),
spells AS (SELECT case_id, MIN(week) AS a, MAX(week) AS b FROM runs GROUP BY case_id, run)
SELECT s.case_id, (s.a - 1) // 52 * 100 + (s.a - 1) % 52 + 1 AS spell_start,
       (s.b - 1) // 52 * 100 + (s.b - 1) % 52 + 1 AS spell_end, s.b - s.a + 1 AS weeks, COUNT(*) AS periods
FROM spells s JOIN held h ON h.case_id = s.case_id AND h.a BETWEEN s.a AND s.b GROUP BY s.case_id, s.a, s.b
"""


def active_cases(priced: DataFrame) -> DataFrame:
    """Cases with running support and its weekly cost, per week and form of support.

    ``priced`` holds ``case_id, support_name, period_start, period_end,
    weekly_amount``, at most one row per case and period bounds.
    """
    years = by_year(priced.select("case_id", "support_name", "period_start", "period_end"))
    years = years.groupBy("case_id", "support_name", "year").agg(F.bit_or("held").alias("held"))
    bits = F.filter(F.sequence(F.lit(0), F.lit(WEEKS - 1)), lambda i: F.getbit("held", i) == 1)
    cases = years.select("year", F.explode(bits).alias("bit"), "support_name")
    cases = cases.select((F.col("year") * 100 + F.col("bit") + 1).alias("week"), "support_name")
    cases = cases.groupBy("week", "support_name").agg(F.count(F.lit(1)).alias("cases"))
    # Equal bounds are summed before they are spread over their weeks.
    costs = running(priced).groupBy("period_start", "period_end", "support_name").agg(F.sum("weekly_amount").alias("amount"))
    index = F.explode(F.sequence(week_index("period_start"), week_index("period_end"))).alias("index")
    costs = costs.select(index, "support_name", "amount").select(week_of(F.col("index")).alias("week"), "support_name", "amount")
    both = cases.withColumn("amount", F.lit(None).cast("bigint")).unionByName(costs, allowMissingColumns=True)
    return both.groupBy("week", "support_name").agg(F.sum("cases").alias("cases"), F.sum("amount").alias("weekly_amount"))


def active_cases_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Per week and form of support, the cases with running support and what it costs that week."""
    t = Ledger.parquet(spark, root)
    priced = running(L.priced_grant_periods(t)).groupBy("case_id", "period_start", "period_end")
    priced = L.with_case_form(priced.agg(F.sum("unit_amount").alias("weekly_amount")), t)
    # Written once, since both the counts and the costs read it.
    return active_cases(write_table(priced, "active_cases_by_week"))


ACTIVE_CASES_BY_WEEK_SQL = """
WITH weeks AS (SELECT y * 100 + w AS week FROM range(1900, 2200) a(y), range(1, 53) b(w))
SELECT w.week, f.support_name, COUNT(DISTINCT g.case_id) AS cases, CAST(SUM(r.unit_amount) AS BIGINT) AS weekly_amount
FROM grant_periods g JOIN grant_period_rates l USING (grant_period_id) JOIN rates r USING (rate_id)
JOIN cases c ON c.case_id = g.case_id JOIN support_forms f ON f.support_code = c.support_code
JOIN weeks w ON w.week BETWEEN g.period_start AND g.period_end GROUP BY 1, 2
"""
