"""A stored ledger of payments that takes batches of changed and withdrawn payments.

A store is a folder with four tables: ``payments`` and ``case_totals`` as they were
when it was created, and ``payment_changes`` and ``total_changes`` with the rows of
each later batch.  A batch reads the paid periods of its own payments only, and
writes rows for them and the cases they touch; nothing stored is rewritten.  The
changed payments are written last, and totals count from then on: a batch that broke
off leaves the store as it was, and can be applied again.  One batch is applied at a
time.  To merge the changes into new base tables, create a new store from the
payments of the old one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidledger.functions.periods import period_amount
from aidledger.model import SCHEMAS, Ledger
from aidledger.operators import lines as L
from aidledger.sources.tables import write_table

TOTALS = ("total", "paid", "planned")
TOTALS_SCHEMA = T.StructType([T.StructField(n, T.LongType()) for n in ("case_id", *TOTALS)])
# What a batch holds: the whole payment as it is from now on, or that it is withdrawn.
CHANGES_SCHEMA = T.StructType([*SCHEMAS["payments"], T.StructField("withdrawn", T.BooleanType())])
BATCH = T.StructField("batch", T.LongType())


def sums_by_status(amount: Column) -> list[Column]:
    """``total, paid, planned``: the sum over every status, over paid and over planned rows; 0 when empty."""
    status = {"paid": L.PAID, "planned": L.PLANNED}
    some = {n: F.when(F.col("status") == status[n], amount) if n in status else amount for n in TOTALS}
    return [F.coalesce(F.sum(value), F.lit(0)).alias(n) for n, value in some.items()]


def create_store(t: Ledger, folder: str) -> None:
    """Store the ledger's payments and the totals of all its cases in a new folder."""
    spark = t.payments.sparkSession
    sums = L.payment_sums(t, check_cases=False).groupBy("case_id").agg(*sums_by_status(F.col("line_amount")))
    totals = t.cases.select("case_id").join(sums, "case_id", "left").na.fill(0, list(TOTALS))
    for name, schema in (("payment_changes", CHANGES_SCHEMA), ("total_changes", TOTALS_SCHEMA)):
        spark.createDataFrame([], T.StructType([*schema, BATCH])).write.partitionBy("batch").parquet(f"{folder}/{name}")
    totals.write.parquet(f"{folder}/case_totals")
    t.payments.write.parquet(f"{folder}/payments")


def _read(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{name}")


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "payment_changes", T.StructType([*CHANGES_SCHEMA, BATCH]))


def _current(base: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The rows of ``base``, and for keys that changed, the rows of the last batch that changed them."""
    last = changes.groupBy(key).agg(F.max("batch").alias("batch"))
    changed = changes.join(last, [key, "batch"]).drop("batch")
    return base.join(last, key, "left_anti").unionByName(changed, allowMissingColumns=True)


def stored_payments(spark: SparkSession, folder: str) -> DataFrame:
    """The payments after all batches, with the columns of the ledger's table."""
    base = _read(spark, folder, "payments", SCHEMAS["payments"])
    rows = _current(base, _changes(spark, folder), "payment_id")
    return rows.where("withdrawn is null or not withdrawn").select(*SCHEMAS["payments"].names)


def stored_totals(spark: SparkSession, folder: str) -> DataFrame:
    """``case_id, total, paid, planned`` of every case after all batches."""
    changes = _read(spark, folder, "total_changes", T.StructType([*TOTALS_SCHEMA, BATCH]))
    changes = changes.join(_changes(spark, folder).select("batch").distinct(), "batch", "left_semi")
    return _current(_read(spark, folder, "case_totals", TOTALS_SCHEMA), changes, "case_id").select(*TOTALS_SCHEMA.names)


def amounts_of(t: Ledger, payments: DataFrame) -> DataFrame:
    """``payment_id, amount`` of the payments given that have lines; other payments' periods drop out before any join."""
    periods = L.require_match(t.payment_periods, payments, "payment_id")
    links = L.require_match(t.payment_period_rates, periods, "payment_period_id")
    lines = L.priced_payment_periods(t.replace(payment_periods=periods, payment_period_rates=links))
    return lines.groupBy("payment_id").agg(F.sum(period_amount()).alias("amount"))


def apply_changes(t: Ledger, folder: str, changes: DataFrame) -> DataFrame:
    """Merge a batch into the store at ``folder`` and return the totals of the cases it touches, before and after.

    ``changes`` has the columns of ``CHANGES_SCHEMA``.  A change applies to every
    copy of its payment; a payment that is not stored yet is added.  Of several
    changes to one payment, a withdrawal counts, or else the one with the latest
    date.  ``t`` gives the plans, cases, paid periods and rates.

    Returns one row for each case with a payment line of a payment in the batch.
    A batch that changes nothing, such as one applied before, writes nothing.
    """
    spark = changes.sparkSession
    values = ("withdrawn", "pay_date", "status", "plan_id")
    batch = changes.groupBy("payment_id").agg(F.max(F.struct(*values)).alias("new")).select("payment_id", "new.*")
    old = stored_payments(spark, folder).select("payment_id", F.struct(*values[1:]).alias("old"))
    # One row per stored copy of each payment in the batch, or one if it is not stored.
    rows = write_table(batch.join(old, "payment_id", "left"), "changed-payments")

    amounts = amounts_of(t, rows.select("payment_id").distinct())
    before = rows.where("old is not null").select("payment_id", "old.*", F.lit(-1).alias("sign"))
    after = rows.where("not withdrawn").select("payment_id", *values[1:], F.lit(1).alias("sign"))
    moved = before.unionByName(after).join(amounts, "payment_id").join(L.valid_plans(t), "plan_id")
    moved = moved.groupBy("case_id").agg(*sums_by_status(F.col("sign") * F.col("amount")))
    stored = stored_totals(spark, folder).select("case_id", *[F.col(n).alias(f"{n}_before") for n in TOTALS])
    touched = stored.join(moved, "case_id").select(
        "case_id", *[f"{n}_before" for n in TOTALS], *[(F.col(f"{n}_before") + F.col(n)).alias(n) for n in TOTALS]
    )
    touched = write_table(touched, "touched-cases")

    same = F.struct(*values[1:]).eqNullSafe(F.col("old")) & ~F.col("withdrawn")
    changed = rows.where(~(same | (F.col("withdrawn") & F.col("old").isNull()))).select("payment_id").distinct()
    changed = rows.join(changed, "payment_id", "left_semi")
    if not changed.isEmpty():
        numbers = [_read(spark, folder, n, T.StructType([BATCH])) for n in ("payment_changes", "total_changes")]
        last = numbers[0].unionByName(numbers[1]).agg(F.max("batch").alias("batch")).first()["batch"]
        number = F.lit((last or 0) + 1).cast("long").alias("batch")
        for name, table, schema in (("total_changes", touched, TOTALS_SCHEMA), ("payment_changes", changed, CHANGES_SCHEMA)):
            rows_out = table.select(*schema.names, number)
            rows_out.write.mode("append").partitionBy("batch").parquet(f"{folder}/{name}")
    return touched
