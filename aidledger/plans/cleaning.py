"""Cleaning the ledger: ten consistent tables, and every row set aside with its reason.

Tables are judged in the order of their references, so that a row whose target was
set aside is set aside too.  Each table is judged once and the result written; the
kept rows, the rows set aside and the counts are all read from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidledger.model import SCHEMAS, TABLES, Ledger
from aidledger.plans.quality import REFERENCES
from aidledger.sources.tables import output_folder, write_table


def is_invalid(columns: list[str]) -> Column:
    """Periods whose end is missing or before their start; tables without periods have none."""
    if "period_end" not in columns:
        return F.lit(False)
    return F.col("period_end").isNull() | (F.col("period_end") < F.col("period_start"))


def judged_rows(table: DataFrame, name: str, kept: dict[str, DataFrame]) -> DataFrame:
    """The distinct rows of a table with ``times``, how often each occurs, and ``reason``: 'invalid', 'orphan' or null.

    ``kept`` holds the kept rows of the tables that this one refers to.
    """
    columns = table.columns
    rows = table.groupBy(*columns).agg(F.count(F.lit(1)).alias("times"))
    orphan = F.lit(False)
    for i, (_, column, target, key) in enumerate(r for r in REFERENCES if r[0] == name):
        found = kept[target].select(F.col(key).alias(column)).distinct().withColumn(f"found_{i}", F.lit(True))
        rows = rows.join(found, column, "left")
        orphan = orphan | F.col(f"found_{i}").isNull()
    reason = F.when(is_invalid(columns), "invalid").when(orphan, "orphan")
    return rows.select(*columns, "times", reason.alias("reason"))


def judgement_counts(judged: DataFrame, name: str) -> DataFrame:
    """One row that says what became of the rows of a table."""
    def rows(reason: str) -> Column:
        return F.count_if(F.col("reason") == reason)

    return judged.agg(
        F.coalesce(F.sum("times"), F.lit(0)).alias("rows_in"),
        F.coalesce(F.sum(F.col("times") - 1), F.lit(0)).alias("copies"),
        rows("invalid").alias("invalid"),
        rows("orphan").alias("orphans"),
        F.count_if(F.col("reason").isNull()).alias("kept"),
    ).select(F.lit(name).alias("table_name"), "*")


def rows_set_aside(judged: DataFrame, name: str) -> DataFrame:
    """A table's rows set aside: ``table_name, reason, times`` and the row; copies are one row that says how many there were."""
    reasons = F.array_compact(
        F.array(
            F.when(F.col("times") > 1, F.struct(F.lit("copy").alias("reason"), (F.col("times") - 1).alias("times"))),
            F.when(F.col("reason").isNotNull(), F.struct("reason", F.lit(1).cast("long").alias("times"))),
        )
    )
    rows = judged.withColumn("aside", F.explode(reasons))
    return rows.select(F.lit(name).alias("table_name"), "aside.reason", "aside.times", *SCHEMAS[name].names)


def clean_tables(t: Ledger, folder: str) -> DataFrame:
    """Write the clean ledger and the rows set aside below ``folder``, and return one row of counts per table.

    ``folder`` receives the ten tables under their names, so that every job can
    run on it, ``set_aside``, split by table, and ``judged``, from which both are read.
    """
    kept: dict[str, DataFrame] = {}
    judged: dict[str, DataFrame] = {}
    for name in TABLES:
        judged[name] = write_table(judged_rows(t[name], name, kept), name, f"{folder}/judged/{name}")
        good = judged[name].where("reason is null").select(*SCHEMAS[name].names)
        kept[name] = write_table(good, name, f"{folder}/{name}.parquet")
    aside = rows_set_aside(judged[TABLES[0]], TABLES[0])
    counts = judgement_counts(judged[TABLES[0]], TABLES[0])
    for name in TABLES[1:]:
        aside = aside.unionByName(rows_set_aside(judged[name], name), allowMissingColumns=True)
        counts = counts.unionByName(judgement_counts(judged[name], name))
    write_table(aside, "set_aside", f"{folder}/set_aside", partition_by=["table_name"])
    return write_table(counts, "counts", f"{folder}/counts")


def clean_ledger(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Turn the raw ledger into ten consistent tables, setting aside copied, invalid and orphaned rows with their reason."""
    return clean_tables(Ledger.parquet(spark, root), output_folder(spark, "clean_ledger", output))


def _clean_ledger_sql() -> str:
    steps, counts = [], []
    for name in TABLES:
        columns = ", ".join(SCHEMAS[name].names)
        invalid = "(period_end IS NULL OR period_end < period_start)" if "period_end" in SCHEMAS[name].names else "FALSE"
        orphan = " OR ".join(
            f"NOT EXISTS (SELECT 1 FROM kept_{target} y WHERE y.{key} = x.{column})"
            for child, column, target, key in REFERENCES
            if child == name
        )
        steps.append(
            f"""judged_{name} AS MATERIALIZED (SELECT *, CASE WHEN {invalid} THEN 'invalid' WHEN {orphan or 'FALSE'} THEN 'orphan' END AS reason
  FROM (SELECT {columns}, COUNT(*) AS times FROM {name} GROUP BY ALL) x),
kept_{name} AS (SELECT * FROM judged_{name} WHERE reason IS NULL)"""
        )
        counts.append(
            f"""SELECT '{name}' AS table_name, CAST(SUM(times) AS BIGINT) AS rows_in, CAST(SUM(times - 1) AS BIGINT) AS copies,
  COUNT(*) FILTER (reason = 'invalid') AS invalid, COUNT(*) FILTER (reason = 'orphan') AS orphans,
  COUNT(*) FILTER (reason IS NULL) AS kept FROM judged_{name}"""
        )
    return "WITH " + ",\n".join(steps) + "\n" + "\nUNION ALL ".join(counts)


CLEAN_LEDGER_SQL = _clean_ledger_sql()
