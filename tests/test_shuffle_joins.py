"""The jobs give the same rows when no table is broadcast by size and hot keys are split.

On small tables Spark broadcasts nearly every join; on a large ledger most
joins are shuffle joins whose hot partitions (the heavy case, the common rate)
adaptive execution splits.  These tests force that path: automatic broadcasts
are off, and every partition counts as skewed.
"""

from __future__ import annotations

import pytest

from aidledger.model import Ledger
from aidledger.operators import reports as R
from aidledger.plans import granted, paid, quality, reports
from tests.oracle import assert_same_rows

LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@pytest.fixture()
def large_cluster(spark):
    before = {key: spark.conf.get(key, None) for key in LARGE_CLUSTER_CONF}
    for key, value in LARGE_CLUSTER_CONF.items():
        spark.conf.set(key, value)
    try:
        yield spark
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


JOBS = [
    (reports.report_granted_by_case, reports.REPORT_GRANTED_BY_CASE_SQL, True),
    (reports.report_payments_by_case, reports.REPORT_PAYMENTS_BY_CASE_SQL, True),
    (reports.report_paid_by_date, reports.REPORT_PAID_BY_DATE_SQL, True),
    (reports.report_granted_periods, reports.REPORT_GRANTED_PERIODS_SQL, True),
    (granted.granted_vs_paid_by_case, granted.GRANTED_VS_PAID_BY_CASE_SQL, False),
    (granted.case_overview, granted.CASE_OVERVIEW_SQL, False),
    (paid.payment_rows_with_case_day_total, paid.PAYMENT_ROWS_WITH_CASE_DAY_TOTAL_SQL, False),
    (quality.ledger_orphans, quality.LEDGER_ORPHANS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", JOBS, ids=[job.__name__ for job, _, _ in JOBS])
def test_shuffle_joins_give_the_same_rows(large_cluster, data_dir, folder, job, sql, ordered):
    root = f"{data_dir}/{folder}"
    assert_same_rows(job(large_cluster, root), root, sql, ordered=ordered)


def _executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_spark_size_limit_decides_on_broadcasts(spark, data_dir):
    """Code and rate tables are broadcast at default settings, and nothing is once broadcasts are off."""
    report = lambda: R.report_paid_by_date(Ledger.parquet(spark, f"{data_dir}/sf0.01"))
    broadcast = [line for line in _executed_plan(report()).splitlines() if "BroadcastHashJoin" in line]
    assert any("rate_id" in line for line in broadcast)
    key = "spark.sql.autoBroadcastJoinThreshold"
    adaptive = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    try:
        spark.conf.set(key, "-1")
        spark.conf.set(adaptive, "-1")
        plan = _executed_plan(report())
    finally:
        spark.conf.unset(key)
        spark.conf.unset(adaptive)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


OFFSET = 10**12


def _ledger_with_hot_case(spark, root: str, folder: str) -> str:
    """The tables plus a second copy of every grant and payment chain, all under case 15.

    The copies get new ids (offset by ``OFFSET``), so case 15 then holds at
    least half of all granted periods, plans, payments and their lines.
    """
    from aidledger.model import SCHEMAS
    from pyspark.sql import functions as F

    def read(name):
        return spark.read.schema(SCHEMAS[name]).parquet(f"{root}/{name}.parquet")

    def shifted(name, *ids, case=False):
        df = read(name)
        cols = []
        for c in df.columns:
            if c in ids:
                cols.append((F.col(c) + F.lit(OFFSET)).alias(c))
            elif case and c == "case_id":
                cols.append(F.lit(15).cast("bigint").alias(c))
            else:
                cols.append(F.col(c))
        return read(name).unionByName(df.select(*cols))

    tables = {name: read(name) for name in SCHEMAS}
    tables["grant_periods"] = shifted("grant_periods", "grant_period_id", case=True)
    tables["grant_period_rates"] = shifted("grant_period_rates", "grant_period_id")
    tables["payment_plans"] = shifted("payment_plans", "plan_id", case=True)
    tables["payments"] = shifted("payments", "payment_id", "plan_id")
    tables["payment_periods"] = shifted("payment_periods", "payment_period_id", "payment_id")
    tables["payment_period_rates"] = shifted("payment_period_rates", "payment_period_id")
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_hot_case_joins_are_split_and_exact(large_cluster, data_dir, scratch):
    root = _ledger_with_hot_case(large_cluster, f"{data_dir}/odd", f"{scratch}/hot")
    for job, sql in [
        (reports.grant_lines, reports.GRANT_LINES_QUERY_SQL),
        (reports.payment_lines, reports.PAYMENT_LINES_QUERY_SQL),
    ]:
        df = job(large_cluster, root)
        assert_same_rows(df, root, sql)
        final_plan = _executed_plan(df).split("Initial Plan")[0]
        case_joins = [line for line in final_plan.splitlines() if "SortMergeJoin" in line and "case_id" in line]
        assert case_joins and all("SortMergeJoin(skew=true)" in line for line in case_joins), case_joins
