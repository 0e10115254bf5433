"""Data-quality checks on the ledger: orphans, bad periods, copies and statuses.

The reports silently drop orphans and count copies once per copy; these jobs
make both visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidledger.model import Ledger
from aidledger.operators import lines as L
from aidledger.sources.tables import output_folder, write_table

# Each reference between ledger tables: (child table, child column, target table, target column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("cases", "support_code", "support_forms", "support_code"),
    ("grant_periods", "case_id", "cases", "case_id"),
    ("payment_plans", "case_id", "cases", "case_id"),
    ("grant_period_rates", "grant_period_id", "grant_periods", "grant_period_id"),
    ("grant_period_rates", "rate_id", "rates", "rate_id"),
    ("payment_period_rates", "rate_id", "rates", "rate_id"),
    ("rates", "rate_type_code", "rate_types", "rate_type_code"),
    ("payments", "plan_id", "payment_plans", "plan_id"),
    ("payment_periods", "payment_id", "payments", "payment_id"),
    ("payment_period_rates", "payment_period_id", "payment_periods", "payment_period_id"),
)


def orphan_counts(t: Ledger) -> DataFrame:
    """``relation, orphan_rows, child_rows`` for every reference, ten rows.

    A child row is an orphan when its value is null or equals no target value
    byte for byte.  One left join per reference gives both numbers; Spark
    broadcasts small targets, so that the child is not shuffled.
    """
    parts = []
    for child, column, target, key in REFERENCES:
        targets = t[target].select(F.col(key).alias("value"), F.lit(True).alias("found"))
        if target == "payments":  # the only target that may repeat its key
            targets = targets.distinct()
        counts = t[child].select(F.col(column).alias("value")).join(targets, "value", "left").agg(
            F.count_if(F.col("found").isNull()).alias("orphan_rows"), F.count(F.lit(1)).alias("child_rows")
        )
        parts.append(counts.select(F.lit(f"{child}.{column}").alias("relation"), "orphan_rows", "child_rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ledger_orphans(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Orphan counts per reference, written as a validation table."""
    return write_table(orphan_counts(Ledger.parquet(spark, root)), "ledger_orphans", output)


LEDGER_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}.{column}' AS relation,
       (SELECT COUNT(*) FROM {child} x WHERE x.{column} IS NULL
          OR NOT EXISTS (SELECT 1 FROM {target} y WHERE y.{key} = x.{column})) AS orphan_rows,
       (SELECT COUNT(*) FROM {child}) AS child_rows"""
    for child, column, target, key in REFERENCES
)


def _invalid(df: DataFrame, source: str, id_column: str) -> DataFrame:
    reason = F.when(F.col("period_end").isNull(), F.lit("open")).when(
        F.col("period_end") < F.col("period_start"), F.lit("reversed")
    )
    return df.select(
        F.lit(source).alias("source"),
        F.col(id_column).alias("period_id"),
        "period_start",
        "period_end",
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def _valid(df: DataFrame) -> DataFrame:
    return df.where(F.col("period_end").isNotNull() & (F.col("period_end") >= F.col("period_start")))


def quarantined_periods(t: Ledger) -> DataFrame:
    """Granted and paid periods with an open end ('open') or reversed bounds ('reversed')."""
    grants = _invalid(t.grant_periods, "grant_periods", "grant_period_id")
    pays = _invalid(t.payment_periods, "payment_periods", "payment_period_id")
    return grants.unionByName(pays)


def invalid_periods(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Quarantine invalid periods into their own table and write the clean period tables.

    ``output`` receives three tables: ``quarantine``, ``grant_periods`` and
    ``payment_periods``.  Returns the quarantine table read back.
    """
    t = Ledger.parquet(spark, root)
    folder = output_folder(spark, "invalid_periods", output)
    write_table(_valid(t.grant_periods), "grant_periods", f"{folder}/grant_periods")
    write_table(_valid(t.payment_periods), "payment_periods", f"{folder}/payment_periods")
    return write_table(quarantined_periods(t), "quarantine", f"{folder}/quarantine")


INVALID_PERIODS_SQL = """
SELECT 'grant_periods' AS source, grant_period_id AS period_id, period_start, period_end,
       CASE WHEN period_end IS NULL THEN 'open' ELSE 'reversed' END AS reason
FROM grant_periods WHERE period_end IS NULL OR period_end < period_start
UNION ALL
SELECT 'payment_periods', payment_period_id, period_start, period_end,
       CASE WHEN period_end IS NULL THEN 'open' ELSE 'reversed' END
FROM payment_periods WHERE period_end IS NULL OR period_end < period_start
"""


def _copies(df: DataFrame, source: str, id_column: str) -> DataFrame:
    counted = L.spread(df, id_column).groupBy(F.col(id_column).alias("period_id"), "rate_id").agg(
        F.count(F.lit(1)).alias("copies")
    )
    return counted.where(F.col("copies") >= 2).select(F.lit(source).alias("source"), "period_id", "rate_id", "copies")


def duplicate_bridge_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rate links given more than once in either bridge table, with their number of copies."""
    t = Ledger.parquet(spark, root)
    grants = _copies(t.grant_period_rates, "grant_period_rates", "grant_period_id")
    pays = _copies(t.payment_period_rates, "payment_period_rates", "payment_period_id")
    return grants.unionByName(pays)


DUPLICATE_BRIDGE_ROWS_SQL = """
SELECT 'grant_period_rates' AS source, grant_period_id AS period_id, rate_id, COUNT(*) AS copies
FROM grant_period_rates GROUP BY grant_period_id, rate_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'payment_period_rates', payment_period_id, rate_id, COUNT(*)
FROM payment_period_rates GROUP BY payment_period_id, rate_id HAVING COUNT(*) >= 2
"""


def resent_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment ids given more than once, with copies and distinct variants (nulls equal)."""
    payments = Ledger.parquet(spark, root).payments
    counted = payments.groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct("plan_id", "pay_date", "status")).alias("variants"),
    )
    return counted.where(F.col("copies") >= 2)


RESENT_PAYMENTS_SQL = """
SELECT payment_id, COUNT(*) AS copies,
       COUNT(DISTINCT {'plan_id': plan_id, 'pay_date': pay_date, 'status': status}) AS variants
FROM payments GROUP BY payment_id HAVING COUNT(*) >= 2
"""


def status_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each raw status value with its row count and the report bucket it falls in."""
    payments = Ledger.parquet(spark, root).payments
    bucket = (
        F.when(F.col("status") == F.lit(L.PAID), F.lit("paid"))
        .when(F.col("status") == F.lit(L.PLANNED), F.lit("planned"))
        .otherwise(F.lit("other"))
    )
    return payments.groupBy("status").agg(F.count(F.lit(1)).alias("rows")).withColumn("bucket", bucket)


STATUS_PROFILE_SQL = """
SELECT status, COUNT(*) AS rows,
       CASE WHEN status = 'Utbetald' THEN 'paid' WHEN status = 'Planerad' THEN 'planned' ELSE 'other' END AS bucket
FROM payments GROUP BY status
"""


def overlapping_grant_periods(spark: SparkSession, root: str) -> DataFrame:
    """Granted periods that begin while an earlier-starting period of the same case still runs.

    Bounds compare as plain numbers.  ``covered_until`` is the latest end among
    the case's periods that start before this one (null if none);
    ``same_start_periods`` counts the case's periods starting in the same
    week, this one included.  A period is listed when ``covered_until`` reaches
    its start or another period starts in the same week.  Periods of unknown
    cases are left out.

    A case's periods are first reduced to one row per start week (a partial
    aggregate), so the window that carries the latest end forward holds one
    row per calendar week of a case, however many periods the case has.
    """
    t = Ledger.parquet(spark, root)
    periods = t.grant_periods
    starts = L.require_case(
        periods.groupBy("case_id", "period_start").agg(
            F.count(F.lit(1)).alias("same_start_periods"), F.max("period_end").alias("latest_end")
        ),
        t,
    )
    earlier = Window.partitionBy("case_id").orderBy("period_start").rowsBetween(Window.unboundedPreceding, -1)
    reach = starts.select(
        "case_id", "period_start", "same_start_periods", F.max("latest_end").over(earlier).alias("covered_until")
    )
    flagged = periods.join(reach, ["case_id", "period_start"], "inner").where(
        (F.col("covered_until") >= F.col("period_start")) | (F.col("same_start_periods") >= 2)
    )
    return flagged.select(
        "case_id", "grant_period_id", "period_start", "period_end", "covered_until", "same_start_periods"
    )


OVERLAPPING_GRANT_PERIODS_SQL = """
WITH gp AS (SELECT * FROM grant_periods WHERE case_id IN (SELECT case_id FROM cases)),
s AS (
  SELECT case_id, period_start, COUNT(*) AS same_start_periods, MAX(period_end) AS latest_end
  FROM gp GROUP BY case_id, period_start
),
w AS (
  SELECT case_id, period_start, same_start_periods,
         MAX(latest_end) OVER (PARTITION BY case_id ORDER BY period_start
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
  FROM s
)
SELECT gp.case_id, gp.grant_period_id, gp.period_start, gp.period_end, w.covered_until, w.same_start_periods
FROM gp JOIN w ON w.case_id = gp.case_id AND w.period_start = gp.period_start
WHERE w.covered_until >= gp.period_start OR w.same_start_periods >= 2
"""
