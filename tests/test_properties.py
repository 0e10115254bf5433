"""Properties of the reports that hold for any ledger."""

from __future__ import annotations

from pyspark.sql import functions as F

from aidledger.model import Ledger, create_tables
from aidledger.operators import reports as R
from aidledger.operators.lines import payment_lines
from aidledger.operators.reshape import number_rows

from tests.ledger_rows import ROWS, rows


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(R.report_payments_by_case(Ledger.parquet(spark, root)))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(R.report_payments_by_case(Ledger.parquet(spark, root)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_results_do_not_depend_on_input_order(spark, data_dir):
    root = f"{data_dir}/odd"
    t = Ledger.parquet(spark, root)
    shuffled = t.replace(
        payments=t.payments.orderBy(F.xxhash64("payment_id", "status")),
        grant_period_rates=t.grant_period_rates.repartition(7),
    )
    assert _rows(R.report_paid_by_date(t)) == _rows(R.report_paid_by_date(shuffled))
    assert _rows(R.report_granted_by_case(t)) == _rows(R.report_granted_by_case(shuffled))


def test_nested_amounts_add_up_to_their_totals(spark, data_dir):
    t = Ledger.parquet(spark, f"{data_dir}/sf0.01")
    for row in R.report_paid_by_date(t).collect():
        assert row.total == sum(i.amount for i in row["items"] if i.amount is not None)
    for row in R.report_payments_by_case(t).collect():
        amounts = [p.amount for p in row.payments if p.amount is not None]
        assert row.total == sum(amounts)
        assert row.paid == sum(p.amount for p in row.payments if p.status == "Utbetald" and p.amount is not None)


def test_splitting_a_period_keeps_granted_totals(spark):
    whole = create_tables(spark, rows())
    split_periods = [p for p in ROWS["grant_periods"] if p[0] != 1] + [(1, 14, 200904, 200913), (6, 14, 200914, 200923)]
    split_links = ROWS["grant_period_rates"] + [(6, "G2009"), (6, "L2009")]
    split = create_tables(spark, rows(grant_periods=split_periods, grant_period_rates=split_links))
    assert _rows(R.report_granted_by_case(whole)) == _rows(R.report_granted_by_case(split))


def test_split_totals_equal_the_sum_of_payment_lines(spark, data_dir):
    t = Ledger.parquet(spark, f"{data_dir}/sf0.01")
    split_total = R.report_payments_by_case(t, split_by_status=True).agg(F.sum("total")).collect()[0][0]
    line_total = payment_lines(t).agg(F.sum("line_amount")).collect()[0][0]
    assert split_total == line_total


def test_counting_a_day_once_per_status_is_never_below_split_counting(spark, data_dir):
    t = Ledger.parquet(spark, f"{data_dir}/sf0.01")
    counted = {r.case_id: r.total for r in R.report_payments_by_case(t).collect()}
    split = {r.case_id: r.total for r in R.report_payments_by_case(t, split_by_status=True).collect()}
    assert counted.keys() == split.keys()
    assert sum(counted.values()) >= sum(split.values())


def test_number_rows_is_a_dense_global_numbering(spark):
    df = spark.range(0, 5000, numPartitions=9).select(((F.col("id") * 7919) % 5003).alias("k"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_rows(df, ["k"]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    pairs = sorted((r.position, r.k) for r in numbered)
    assert [p for p, _ in pairs] == list(range(1, 5001))
    assert [k for _, k in pairs] == sorted(k for _, k in pairs)


def test_number_rows_follows_the_order_not_the_input_layout(spark):
    df = spark.range(0, 3000, numPartitions=5).select((F.lit(2999) - F.col("id")).alias("k"), F.col("id").alias("v"))
    numbered = sorted((r.position, r.k) for r in number_rows(df, [F.col("k").asc()]).collect())
    assert numbered == [(i + 1, i) for i in range(3000)]
