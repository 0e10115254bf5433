"""Running versions of the reports, kept up to date as ledger rows arrive.

One table is read as a stream and joined to the others as static tables; the
sums are kept in Spark's state store and every micro-batch upserts the rows it
changed into the output table.  Where the static side reduces to one row per
key of the arriving rows (a payment's amount over its paid periods), it is
written once per run, so micro-batches do not join the static tables again.  Progress (source offsets and state) lives in
the checkpoint folder, so a stopped query restarts where it left off without
losing or repeating rows.  No watermark is set: rows arriving late, even years
off, still count, and state is one row per output key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aidledger.functions.periods import period_amount
from aidledger.model import SCHEMAS, Ledger
from aidledger.operators import lines as L
from aidledger.operators import summaries as S
from aidledger.session import run_folder
from aidledger.sources.tables import write_table
from aidledger.streaming.upsert import read_upserts, upsert_writer


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A ledger table read as a stream from the paths matching ``<root>/<name>*.parquet``.

    A match may be one Parquet file or a table folder of part files, so both
    ``payments.parquet`` and ``payments.parquet/part-*.parquet`` are read, and
    new files matching the pattern or landing in a matched folder are picked
    up by later micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")


@dataclass(frozen=True)
class RunningReport:
    """A streaming aggregate: how to build it, its output schema and key."""

    name: str
    keys: tuple[str, ...]
    schema: T.StructType

    def start(self, aggregate: DataFrame, output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
        """Start the query: update mode, upserted into ``output``."""
        names = self.schema.fieldNames()

        def finish(batch: DataFrame) -> DataFrame:
            return batch.select(*[F.col(n).cast(self.schema[n].dataType) for n in names])

        writer = (
            aggregate.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(upsert_writer(output, finish))
            .queryName(f"{self.name}-{checkpoint.rsplit('-', 1)[-1]}")
        )
        writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        """The output table after all upserts."""
        return read_upserts(spark, output, self.schema, list(self.keys))


_TYPES = {"bigint": T.LongType(), "string": T.StringType(), "date": T.DateType()}


def _schema(ddl: str) -> T.StructType:
    """A flat schema from ``name type, ...`` text, built without a session."""
    fields = [part.split() for part in ddl.split(",")]
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in fields])


PAID_BY_DATE = RunningReport("stream_paid_by_date", ("pay_date",), _schema("pay_date date, total bigint"))
PAYMENT_TOTALS_BY_CASE = RunningReport(
    "stream_payment_totals_by_case",
    ("case_id",),
    _schema("case_id bigint, total bigint, paid bigint, planned bigint"),
)
GRANTED_BY_CASE = RunningReport(
    "stream_granted_by_case", ("case_id",), _schema("case_id bigint, support_name string, amount bigint")
)
GRANTED_PERIODS = RunningReport(
    "stream_granted_periods",
    ("period_start", "period_end", "support_name"),
    _schema("period_start bigint, period_end bigint, support_name string, amount bigint"),
)


def payment_amounts(t: Ledger, rates: DataFrame | None = None) -> DataFrame:
    """``payment_id, amount``: the sum of each payment's priced paid-period lines.

    A payment's lines all share its status, case and date, so a running sum
    over arriving payments can add this one row per payment instead of its
    lines.  Copies of a payment each meet the row, so each copy still counts.
    """
    periods = L.priced_payment_periods(t, rates)
    return periods.groupBy("payment_id").agg(F.sum(period_amount()).alias("amount"))


def priced_arrivals(t: Ledger, payments: DataFrame, amounts: DataFrame) -> DataFrame:
    """Arriving payments of known plans and cases, each with its payment amount."""
    return payments.join(L.valid_plans(t), "plan_id", "inner").join(amounts, "payment_id", "inner")


def paid_by_date_aggregate(
    t: Ledger, payments: DataFrame, amounts: DataFrame, status: str = L.PAID
) -> DataFrame:
    """Running total per pay date of payments with one status.

    ``amounts`` holds each payment's amount over rates with a known kind.
    """
    arriving = L.filter_status(payments, status).where(F.col("pay_date").isNotNull())
    paid = priced_arrivals(t, arriving, amounts)
    return paid.groupBy("pay_date").agg(S.zero_if_null(F.sum("amount")).alias("total"))


def payment_totals_aggregate(t: Ledger, payments: DataFrame, amounts: DataFrame) -> DataFrame:
    """Running total, paid and planned per case; each payment line counts once per payment copy."""
    return S.sum_by_status(priced_arrivals(t, payments, amounts), "case_id", value="amount")


def write_static(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write the static side of a running report once, under the run's folder, and read it back.

    Every micro-batch then reads this one compact table instead of joining
    the static tables again.
    """
    return write_table(df, name, f"{folder}/static/{name}")


def granted_periods_with_form(t: Ledger) -> DataFrame:
    """Granted periods of cases with a support form: ``grant_period_id, case_id, support_name, period_start, period_end``."""
    forms = L.cases_with_form(t).select("case_id", "support_name")
    return t.grant_periods.join(forms, "case_id", "inner").select(
        "grant_period_id", "case_id", "support_name", "period_start", "period_end"
    )


def granted_by_case_aggregate(t: Ledger, links: DataFrame, periods: DataFrame, year: int = 2009) -> DataFrame:
    """Running amount per case of arriving rate links at one year's known rates.

    ``periods`` is ``granted_periods_with_form``, written once per run.
    """
    rates = L.typed_rates(t, year=year, require_type=True)
    lines = links.join(rates, "rate_id", "inner").join(periods, "grant_period_id", "inner")
    return lines.groupBy("case_id", "support_name").agg(F.sum(period_amount()).alias("amount"))


def weekly_amounts(t: Ledger) -> DataFrame:
    """``grant_period_id, weekly_amount``: the sum of the weekly rates a granted period links to.

    A period's lines all have its length, so the sum of its line amounts is
    its length times this sum; a copied link counts twice, a null rate not at all.
    """
    links = t.grant_period_rates.join(t.rates, "rate_id", "inner")
    return links.groupBy("grant_period_id").agg(F.sum("unit_amount").alias("weekly_amount"))


def granted_periods_aggregate(t: Ledger, periods: DataFrame, weekly: DataFrame) -> DataFrame:
    """Running amount per period bounds and support description of arriving periods.

    ``weekly`` is ``weekly_amounts``, written once per run.
    """
    forms = L.cases_with_form(t).select("case_id", "support_name")
    priced = periods.join(forms, "case_id", "inner").join(weekly, "grant_period_id", "inner")
    return priced.groupBy("period_start", "period_end", "support_name").agg(
        F.sum(period_amount(rate="weekly_amount")).alias("amount")
    )


def _run(
    spark: SparkSession,
    report: RunningReport,
    aggregate: DataFrame,
    output: str | None,
    checkpoint: str | None,
    folder: str | None = None,
) -> DataFrame:
    folder = folder or run_folder(spark, report.name)
    output = output or f"{folder}/output"
    checkpoint = checkpoint or f"{folder}/checkpoint"
    query = report.start(aggregate, output, checkpoint, once=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return report.read(spark, output)


def stream_paid_by_date(
    spark: SparkSession, root: str, output: str | None = None, checkpoint: str | None = None,
    source: str | None = None, files_per_batch: int | None = None,
) -> DataFrame:
    """Running amount paid per date; ``payments`` is read as a stream from ``source`` (default ``root``)."""
    t = Ledger.parquet(spark, root)
    folder = run_folder(spark, PAID_BY_DATE.name)
    amounts = write_static(payment_amounts(t, L.typed_rate_names(t)), folder, "payment_amounts")
    payments = stream_table(spark, source or root, "payments", files_per_batch)
    return _run(spark, PAID_BY_DATE, paid_by_date_aggregate(t, payments, amounts), output, checkpoint, folder)


def stream_payment_totals_by_case(
    spark: SparkSession, root: str, output: str | None = None, checkpoint: str | None = None,
    source: str | None = None, files_per_batch: int | None = None,
) -> DataFrame:
    """Running total, paid and planned per case; ``payments`` is read as a stream."""
    t = Ledger.parquet(spark, root)
    folder = run_folder(spark, PAYMENT_TOTALS_BY_CASE.name)
    amounts = write_static(payment_amounts(t), folder, "payment_amounts")
    payments = stream_table(spark, source or root, "payments", files_per_batch)
    aggregate = payment_totals_aggregate(t, payments, amounts)
    return _run(spark, PAYMENT_TOTALS_BY_CASE, aggregate, output, checkpoint, folder)


def stream_granted_by_case(
    spark: SparkSession, root: str, output: str | None = None, checkpoint: str | None = None,
    source: str | None = None, files_per_batch: int | None = None, year: int = 2009,
) -> DataFrame:
    """Running amount granted per case at one year's rates; rate links are read as a stream."""
    t = Ledger.parquet(spark, root)
    folder = run_folder(spark, GRANTED_BY_CASE.name)
    periods = write_static(granted_periods_with_form(t), folder, "granted_periods")
    links = stream_table(spark, source or root, "grant_period_rates", files_per_batch)
    aggregate = granted_by_case_aggregate(t, links, periods, year)
    return _run(spark, GRANTED_BY_CASE, aggregate, output, checkpoint, folder)


def stream_granted_periods(
    spark: SparkSession, root: str, output: str | None = None, checkpoint: str | None = None,
    source: str | None = None, files_per_batch: int | None = None,
) -> DataFrame:
    """Running amount per period bounds and support description; granted periods are a stream."""
    t = Ledger.parquet(spark, root)
    folder = run_folder(spark, GRANTED_PERIODS.name)
    weekly = write_static(weekly_amounts(t), folder, "weekly_amounts")
    periods = stream_table(spark, source or root, "grant_periods", files_per_batch)
    aggregate = granted_periods_aggregate(t, periods, weekly)
    return _run(spark, GRANTED_PERIODS, aggregate, output, checkpoint, folder)
