"""Matching each case's paid money with its granted money, oldest first.

A case's grants lie end to end on one line of money, its payments on another.
Where the two lines are cut, a new pair begins, so sorting all cuts of a case finds
every pair in one pass, and no grant is compared with all payments.  A case of any
size is split: running totals are taken per week or day first, and cuts are sorted
within stretches of money.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidledger.functions.periods import period_amount
from aidledger.model import Ledger
from aidledger.operators import lines as L
from aidledger.sources.tables import write_table

# Kronor in a stretch of money that is sorted on its own: some thousand payments.
STRETCH = 1 << 24


def with_end(items: DataFrame, when: Column, order: str) -> DataFrame:
    """``items`` with ``end``: the case's running total of ``amount`` in order of ``when``, then ``order``.

    ``when`` is a number and never null.
    """
    items = items.withColumn("when", when)
    groups = items.groupBy("case_id", "when").agg(F.sum("amount").alias("sum"))
    earlier = Window.partitionBy("case_id").orderBy("when").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("case_id", "when", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("case_id", "when").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return items.join(groups, ["case_id", "when"]).withColumn("end", F.col("before") + F.sum("amount").over(within))


def granted_items(t: Ledger) -> DataFrame:
    """``case_id, grant_period_id, period_start, amount`` of the grants with money: the sum of their positive lines."""
    lines = L.priced_grant_periods(t).where("line_amount > 0")
    sums = lines.groupBy("case_id", "grant_period_id", "period_start").agg(F.sum("line_amount").alias("amount"))
    return L.with_case_form(sums, t).drop("support_name")


def paid_items(t: Ledger) -> DataFrame:
    """``case_id, payment_id, pay_date, amount`` of the payments with money; a payment given twice counts twice."""
    periods = L.priced_payment_periods(t).withColumn("amount", period_amount()).where("amount > 0")
    amounts = periods.groupBy("payment_id").agg(F.sum("amount").alias("amount"))
    payments = L.filter_status(t.payments, L.PAID).groupBy("payment_id", "plan_id", "pay_date").agg(F.count(F.lit(1)).alias("n"))
    paid = payments.join(amounts, "payment_id").join(L.valid_plans(t), "plan_id")
    return paid.select("case_id", "payment_id", "pay_date", (F.col("amount") * F.col("n")).alias("amount"))


def matched(grants: DataFrame, payments: DataFrame) -> DataFrame:
    """``case_id, grant_period_id, payment_id, amount`` for each grant and payment that share money.

    ``grants`` and ``payments`` hold ``case_id``, their id and ``end``.  What is
    left of either has null for the other's id.
    """
    ids = ["grant_period_id", "payment_id"]
    cuts = grants.select("case_id", "grant_period_id", "end").unionByName(
        payments.select("case_id", "payment_id", "end"), allowMissingColumns=True
    )
    cuts = write_table(cuts.withColumn("stretch", F.floor(F.col("end") / STRETCH)), "money-cuts")

    # The next grant and payment to end may lie in a later stretch, the cut before in an earlier one.
    first = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("end"))).alias(f"first_{c}") for c in ids]
    stretches = cuts.groupBy("case_id", "stretch").agg(F.max("end").alias("last"), *first)
    case = Window.partitionBy("case_id").orderBy("stretch")
    later = case.rowsBetween(1, Window.unboundedFollowing)
    stretches = stretches.select(
        "case_id",
        "stretch",
        F.lag("last", 1, 0).over(case).alias("start"),
        *[F.first(f"first_{c}", ignorenulls=True).over(later).alias(f"later_{c}") for c in ids],
    )
    by_end = Window.partitionBy("case_id", "stretch").orderBy("end")
    on = by_end.rowsBetween(0, Window.unboundedFollowing)
    found = cuts.join(stretches, ["case_id", "stretch"]).select(
        "case_id",
        *[F.coalesce(F.first(c, ignorenulls=True).over(on), f"later_{c}").alias(c) for c in ids],
        (F.col("end") - F.coalesce(F.lag("end").over(by_end), "start")).alias("amount"),
    )
    return found.where("amount > 0")


def allocated(t: Ledger) -> DataFrame:
    """Which payment pays which grant: the oldest payments fill the oldest grants, each in full before the next."""
    grants = with_end(granted_items(t), F.col("period_start"), "grant_period_id")
    last = F.lit(2**31 - 1)  # payments without a date come after all others
    payments = with_end(paid_items(t), F.coalesce(F.unix_date("pay_date"), last), "payment_id")
    return matched(grants, payments)


def allocate_payments_to_grants(spark: SparkSession, root: str) -> DataFrame:
    """Match paid with granted money per case, to see which grants are paid or open and which payments no grant covers."""
    return allocated(Ledger.parquet(spark, root))


ALLOCATE_PAYMENTS_TO_GRANTS_SQL = """
WITH grants AS (
  SELECT g.case_id, g.grant_period_id AS id, g.period_start, SUM((g.period_end - g.period_start + 1) * r.unit_amount) AS amount
  FROM grant_periods g JOIN grant_period_rates USING (grant_period_id) JOIN rates r USING (rate_id)
  JOIN cases c ON c.case_id = g.case_id JOIN support_forms USING (support_code)
  WHERE (g.period_end - g.period_start + 1) * r.unit_amount > 0 GROUP BY ALL),
paid AS (
  SELECT c.case_id, p.payment_id AS id, p.pay_date, SUM((pp.period_end - pp.period_start + 1) * r.unit_amount) AS amount
  FROM payments p JOIN payment_plans USING (plan_id) JOIN cases c USING (case_id)
  JOIN payment_periods pp ON pp.payment_id = p.payment_id JOIN payment_period_rates USING (payment_period_id)
  JOIN rates r USING (rate_id)
  WHERE p.status = 'Utbetald' AND (pp.period_end - pp.period_start + 1) * r.unit_amount > 0 GROUP BY ALL),
g AS (SELECT *, SUM(amount) OVER (PARTITION BY case_id ORDER BY period_start, id) AS b FROM grants),
p AS (SELECT *, SUM(amount) OVER (PARTITION BY case_id ORDER BY pay_date NULLS LAST, id) AS b FROM paid),
shared AS (
  SELECT g.case_id, g.id AS grant_period_id, p.id AS payment_id, LEAST(g.b, p.b) - GREATEST(g.b - g.amount, p.b - p.amount) AS amount
  FROM g JOIN p ON p.case_id = g.case_id AND g.b > p.b - p.amount AND p.b > g.b - g.amount),
left_over AS (
  SELECT case_id, id AS grant_period_id, NULL AS payment_id,
         amount - COALESCE((SELECT SUM(s.amount) FROM shared s WHERE s.grant_period_id = g.id AND s.case_id = g.case_id), 0) AS amount FROM g
  UNION ALL
  SELECT case_id, NULL, id, amount - COALESCE((SELECT SUM(s.amount) FROM shared s WHERE s.payment_id = p.id AND s.case_id = p.case_id), 0) FROM p)
SELECT case_id, grant_period_id, payment_id, CAST(amount AS BIGINT) AS amount FROM shared
UNION ALL SELECT case_id, grant_period_id, payment_id, CAST(amount AS BIGINT) FROM left_over WHERE amount > 0
"""
