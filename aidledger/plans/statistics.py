"""Statistics on support: totals at every level, how long support lasts, and distinct cases over any span of dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidledger.functions.periods import rate_year
from aidledger.model import Ledger
from aidledger.operators import lines as L
from aidledger.plans.weeks import grant_spells, week_index
from aidledger.sources.tables import output_folder, write_table

LEVELS = ("rate_year", "support_name", "rate_type_name")
# 2^14 registers estimate unions to within 0.8 % (one standard error), in 16 KB a day.
SKETCH_SIZE = 14


def totals_by_level(t: Ledger) -> DataFrame:
    """``level``, the columns of ``LEVELS``, ``amount`` and ``cases`` for every combination of these columns.

    Lines are summed per case first, so that a case with very many grants
    counts as a few rows when they are repeated for each level.
    """
    rates = L.typed_rate_names(t).withColumn("rate_year", rate_year("rate_id"))
    sums = L.priced_grant_periods(t, rates).groupBy("case_id", "rate_year", "rate_type_name")
    sums = L.with_case_form(sums.agg(F.sum("line_amount").alias("amount")), t)
    names = F.concat_ws("+", *[F.when(F.grouping(c) == 0, c) for c in LEVELS])
    found = sums.cube(*LEVELS).agg(names.alias("level"), F.sum("amount").alias("amount"), F.countDistinct("case_id").alias("cases"))
    found = found.withColumn("level", F.when(F.col("level") == "", "total").otherwise(F.col("level")))
    # The grand total is there even if there are no lines.
    spark = t.rates.sparkSession
    none = spark.range(1).select(F.lit("total").alias("level"), *[F.lit(0).cast("long").alias(c) for c in ("amount", "cases")])
    return (
        found.unionByName(none, allowMissingColumns=True)
        .groupBy("level", *LEVELS)
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"), F.sum("cases").alias("cases"))
    )


def granted_totals_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Granted amounts and cases per rate year, form of support and kind of amount, with subtotals at every level."""
    return totals_by_level(Ledger.parquet(spark, root))


GRANTED_TOTALS_BY_LEVEL_SQL = """
WITH lines AS (
  SELECT CASE WHEN regexp_full_match(right(r.rate_id, 4), '[0-9]{4}') THEN CAST(right(r.rate_id, 4) AS INTEGER) END AS rate_year,
         f.support_name, k.rate_type_name, g.case_id, (g.period_end - g.period_start + 1) * r.unit_amount AS amount
  FROM grant_periods g JOIN grant_period_rates USING (grant_period_id) JOIN rates r USING (rate_id)
  JOIN rate_types k USING (rate_type_code) JOIN cases c ON c.case_id = g.case_id JOIN support_forms f USING (support_code))
SELECT COALESCE(NULLIF(concat_ws('+', CASE WHEN GROUPING(rate_year) = 0 THEN 'rate_year' END,
         CASE WHEN GROUPING(support_name) = 0 THEN 'support_name' END,
         CASE WHEN GROUPING(rate_type_name) = 0 THEN 'rate_type_name' END), ''), 'total') AS level,
       rate_year, support_name, rate_type_name, CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS amount, COUNT(DISTINCT case_id) AS cases
FROM lines GROUP BY CUBE (rate_year, support_name, rate_type_name)
"""


def durations(t: Ledger, as_of: int) -> DataFrame:
    """Per form of support, the share of spells that last beyond each number of weeks (a Kaplan-Meier estimate).

    Spells that go on after the week ``as_of`` are open: they count among the
    spells at risk up to that week, but not among those that ended.
    """
    now = F.floor(F.lit(as_of) / 100) * 52 + as_of % 100 - 1
    spells = grant_spells(t).select("case_id", week_index("spell_start").alias("first"), week_index("spell_end").alias("last"))
    spells = L.with_case_form(spells.where(F.col("first") <= now), t)
    weeks = (F.least("last", now) - F.col("first") + 1).alias("weeks")
    lasted = spells.groupBy("support_name", weeks).agg(
        F.count(F.lit(1)).alias("spells"), F.count_if(F.col("last") <= now).alias("ended")
    )
    # No more rows per form than weeks in the calendar.
    form = Window.partitionBy("support_name")
    longer = form.orderBy(F.desc("weeks")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = form.orderBy("weeks").rowsBetween(Window.unboundedPreceding, 0)
    lasted = lasted.withColumn("at_risk", F.sum("spells").over(longer))
    lasted = lasted.withColumn("surviving", F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter))
    return lasted.where("ended > 0").select("support_name", "weeks", "at_risk", "ended", "surviving")


def support_duration_by_form(spark: SparkSession, root: str, as_of: int = 201026) -> DataFrame:
    """Estimate how long support lasts per form of support, counting support that is still running as open."""
    return durations(Ledger.parquet(spark, root), as_of)


SUPPORT_DURATION_BY_FORM_SQL = """
WITH held AS (
  SELECT DISTINCT case_id, unnest(range(period_start // 100 * 52 + period_start % 100, period_end // 100 * 52 + period_end % 100 + 1)) AS week
  FROM grant_periods WHERE period_end >= period_start),
runs AS (SELECT *, week - row_number() OVER (PARTITION BY case_id ORDER BY week) AS run FROM held),
spells AS (
  SELECT support_name, MIN(week) AS a, MAX(week) AS b, 2010 * 52 + 26 AS now
  FROM runs JOIN cases USING (case_id) JOIN support_forms USING (support_code)
  GROUP BY case_id, support_code, support_name, run HAVING MIN(week) <= 2010 * 52 + 26),
lasted AS (SELECT support_name, LEAST(b, now) - a + 1 AS weeks, b <= now AS ended FROM spells),
counts AS (
  SELECT DISTINCT support_name, weeks,
    (SELECT COUNT(*) FROM lasted y WHERE y.support_name IS NOT DISTINCT FROM x.support_name AND y.weeks >= x.weeks) AS at_risk,
    (SELECT COUNT(*) FROM lasted y WHERE y.support_name IS NOT DISTINCT FROM x.support_name AND y.weeks = x.weeks AND y.ended) AS ended
  FROM lasted x WHERE x.ended)
SELECT support_name, weeks, at_risk, ended,
  (SELECT product(1 - y.ended / y.at_risk) FROM counts y
   WHERE y.support_name IS NOT DISTINCT FROM x.support_name AND y.weeks <= x.weeks) AS surviving
FROM counts x
"""


def case_sketches(t: Ledger) -> DataFrame:
    """``pay_date, cases``: for each pay date, a sketch of the cases with a payment on it, whatever its status."""
    payments = t.payments.where("pay_date is not null").join(L.valid_plans(t), "plan_id")
    return payments.groupBy("pay_date").agg(F.hll_sketch_agg("case_id", F.lit(SKETCH_SIZE)).alias("cases"))


def distinct_cases(sketches: DataFrame, spans: DataFrame) -> DataFrame:
    """``spans`` (``first_day`` and ``last_day``, both included) with ``cases``, the estimated number of distinct cases.

    Reads the stored sketches only.  Spans without a payment drop out.
    """
    names = spans.columns
    days = spans.withColumn("pay_date", F.explode(F.sequence("first_day", "last_day")))
    found = days.join(sketches, "pay_date").groupBy(*names).agg(F.hll_union_agg("cases").alias("cases"))
    return found.withColumn("cases", F.hll_sketch_estimate("cases").cast("double"))


def approx_distinct_cases_by_span(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Approximate number of distinct cases with payments in the twelve months up to each month.

    The sketches are stored at ``output``, so that ``distinct_cases`` can answer
    any other span later.
    """
    folder = output_folder(spark, "case_sketches", output)
    sketches = write_table(case_sketches(Ledger.parquet(spark, root)), "case_sketches", folder)
    months = sketches.select(F.trunc("pay_date", "month").alias("month")).distinct()
    spans = months.select("month", F.add_months("month", -11).alias("first_day"), F.last_day("month").alias("last_day"))
    return distinct_cases(sketches, spans).select("month", "cases")
