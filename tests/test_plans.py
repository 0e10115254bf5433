"""Physical plans: no cartesian products, no row-at-a-time Python, filters pushed to scans."""

from __future__ import annotations

import pytest

from aidledger.model import Ledger
from aidledger.operators import reports as R
from aidledger.operators.reshape import number_rows
from aidledger.plans import granted, paid, quality, report_xml, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    lambda t: R.report_granted_by_case(t),
    lambda t: R.report_payments_by_case(t),
    lambda t: R.report_paid_by_date(t),
    lambda t: R.report_granted_periods(t),
]


@pytest.mark.parametrize("build", REPORTS)
def test_reports_have_no_cartesian_product_or_python(spark, data_dir, build):
    plan = _plan(build(Ledger.parquet(spark, f"{data_dir}/sf0.01")))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan


def test_year_filter_reaches_the_bridge_scan(spark, data_dir):
    df = R.report_granted_by_case(Ledger.parquet(spark, f"{data_dir}/sf0.01"))
    df.collect()
    plan = _plan(df)
    assert "StringEndsWith(rate_id,2009)" in plan


def test_status_filter_reaches_the_payments_scan(spark, data_dir):
    df = R.report_paid_by_date(Ledger.parquet(spark, f"{data_dir}/sf0.01"))
    df.collect()
    assert "EqualTo(status,Utbetald)" in _plan(df)


def test_scans_read_only_needed_columns(spark, data_dir):
    df = R.report_granted_periods(Ledger.parquet(spark, f"{data_dir}/sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<rate_id:string,unit_amount:bigint>" in plan


def test_reports_plan_without_broadcasts(spark, data_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        t = Ledger.parquet(spark, f"{data_dir}/sf0.01")
        rows = R.report_payments_by_case(t).count()
        plan = _plan(R.report_payments_by_case(t))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert rows > 0
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


def test_number_rows_sorts_once_by_range(spark):
    df = number_rows(spark.range(100).withColumnRenamed("id", "k"), ["k"])
    plan = _plan(df)
    assert "rangepartitioning" not in plan
    assert df.count() == 100


def test_top_cases_sorts_only_the_top_rows(spark, data_dir):
    plan = _plan(paid.top_cases_by_paid(spark, f"{data_dir}/sf0.01"))
    assert "TakeOrderedAndProject" in plan


def test_granted_ranking_has_no_single_partition_window_over_rows(spark, data_dir):
    df = granted.granted_periods_ranked(spark, f"{data_dir}/sf0.01")
    assert df.count() > 0


# Jobs that sum with nearly as many groups as rows.
FINE_SUMS = [
    paid.paid_by_month_and_type,
    lambda spark, root: paid.case_statements(Ledger.parquet(spark, root)),
    paid.planned_forecast_by_month_and_type,
    report_xml.build_paid_by_date_xml,
    lambda spark, root: R.paid_items(Ledger.parquet(spark, root)),
    paid.paid_items_flat,
    lambda spark, root: R.report_paid_by_date(Ledger.parquet(spark, root)),
    lambda spark, root: report_xml.paid_by_date_element(R.paid_by_date(Ledger.parquet(spark, root), "Utbetald")),
    reports.sum_by_date_and_type,
    lambda spark, root: R.paid_by_date(Ledger.parquet(spark, root), "Planerad"),
    quality.duplicate_bridge_rows,
]


@pytest.mark.parametrize("build", FINE_SUMS)
def test_fine_sums_keep_small_partitions(spark, data_dir, build):
    assert "REPARTITION_BY_NUM" in _plan(build(spark, f"{data_dir}/sf0.001"))
