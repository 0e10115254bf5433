"""The reports as XML documents, in the ledger's Swedish XML vocabulary.

Each job writes one document to a folder (see ``sources.xml``) and reads it
back with the report's declared types, so the result equals the report's rows.
Element names, per report (``*`` marks a repeated element):

* granted by case: ``BeviljadeTider2009(BeviljadTid*(Arendenummer, Beskrivning, Summa), Total)``
* payments by case: ``Summeringar(Arende*(Arendenummer, Totalsumma, Utbetalt, Planerat,
  Utbetalningar(Utbetalning*(UtbetDatum, UtbetStatus, Summa))))``
* paid by date: ``Summeringar(Datum*(UtbetDatum, Totalsumma, Utbetalningar(Utbetalning*(Beskrivning, Belopp))))``
* granted periods: ``BeviljadeTider(BeviljadTid*(Starttid, Sluttid, Beskrivning, Summa))``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidledger.functions.text import xml_escape
from aidledger.model import Ledger
from aidledger.operators import reports as R
from aidledger.plans.reports import PAYMENT_LINES_SQL, _paid_items_sql, written_granted_by_case
from aidledger.sources.tables import output_folder
from aidledger.sources.xml import read_document_trailer, read_xml_document, write_xml


def _wrap(items: Column, item_tag: str, fields: dict[str, str]) -> Column:
    """A list column as a wrapper struct holding one array of renamed item structs."""
    renamed = F.transform(items, lambda x: F.struct(*[x[src].alias(tag) for tag, src in fields.items()]))
    return F.struct(renamed.alias(item_tag))


def _unwrap(wrapper: str, item_tag: str, fields: dict[str, str]) -> Column:
    """The inverse of ``_wrap``; a missing or empty wrapper reads as an empty list."""
    items = F.coalesce(F.col(wrapper)[item_tag], F.array())
    return F.transform(items, lambda x: F.struct(*[x[tag].alias(src) for tag, src in fields.items()]))


# Granted by case.
_GRANTED_CASE_TAGS = {"Arendenummer": "case_id", "Beskrivning": "support_name", "Summa": "amount"}
_GRANTED_CASE_SCHEMA = "Arendenummer bigint, Beskrivning string, Summa bigint"


def write_granted_by_case_xml(report: DataFrame, path: str, year: int = 2009) -> None:
    """Write the granted-by-case report; the grand total is the root's last child."""
    rows = report.select(*[F.col(src).alias(tag) for tag, src in _GRANTED_CASE_TAGS.items()])
    total = report.agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("string").alias("t"))
    trailer = F.concat(F.lit("<Total>"), total.scalar(), F.lit("</Total>"))
    write_xml(rows, path, f"BeviljadeTider{year}", "BeviljadTid", order=["Arendenummer"], trailer=trailer)


def read_granted_by_case_xml(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a granted-by-case document, each with the document's total."""
    rows = read_xml_document(spark, path, "BeviljadTid", _GRANTED_CASE_SCHEMA)
    total = read_document_trailer(spark, path, "Total").agg(F.max("Total"))
    back = rows.select(*[F.col(tag).alias(src) for tag, src in _GRANTED_CASE_TAGS.items()])
    return back.withColumn("grand_total", total.scalar())


def report_granted_by_case_xml(
    spark: SparkSession, root: str, year: int = 2009, output: str | None = None
) -> DataFrame:
    """The granted-by-case report written as one XML document and read back.

    The per-case sums are written once, and both the rows and the total read them.
    """
    path = output_folder(spark, "report_granted_by_case_xml", output)
    write_granted_by_case_xml(written_granted_by_case(spark, root, year), path, year)
    return read_granted_by_case_xml(spark, path)


# Payments by case.
_PAYMENT_ITEM_TAGS = {"UtbetDatum": "pay_date", "UtbetStatus": "status", "Summa": "amount"}
_CASE_SCHEMA = (
    "Arendenummer bigint, Totalsumma bigint, Utbetalt bigint, Planerat bigint, "
    "Utbetalningar struct<Utbetalning: array<struct<UtbetDatum: date, UtbetStatus: string, Summa: bigint>>>"
)


def payments_by_case_elements(report: DataFrame) -> DataFrame:
    """The payments-by-case report renamed and nested as its XML elements."""
    return report.select(
        F.col("case_id").alias("Arendenummer"),
        F.col("total").alias("Totalsumma"),
        F.col("paid").alias("Utbetalt"),
        F.col("planned").alias("Planerat"),
        _wrap(F.col("payments"), "Utbetalning", _PAYMENT_ITEM_TAGS).alias("Utbetalningar"),
    )


def write_payments_by_case_xml(report: DataFrame, path: str) -> None:
    """Write the payments-by-case report as one nested document."""
    write_xml(payments_by_case_elements(report), path, "Summeringar", "Arende", order=["Arendenummer"])


def read_payments_by_case_xml(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a payments-by-case document with the report's columns."""
    rows = read_xml_document(spark, path, "Arende", _CASE_SCHEMA)
    return rows.select(
        F.col("Arendenummer").alias("case_id"),
        F.col("Totalsumma").alias("total"),
        F.col("Utbetalt").alias("paid"),
        F.col("Planerat").alias("planned"),
        _unwrap("Utbetalningar", "Utbetalning", _PAYMENT_ITEM_TAGS).alias("payments"),
    )


def report_payments_by_case_xml(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The payments-by-case report written as nested XML and read back."""
    path = output_folder(spark, "report_payments_by_case_xml", output)
    write_payments_by_case_xml(R.payments_by_case(Ledger.parquet(spark, root)), path)
    return read_payments_by_case_xml(spark, path)


# Paid by date.
_DATE_ITEM_TAGS = {"Beskrivning": "rate_type_name", "Belopp": "amount"}
_DATE_SCHEMA = (
    "UtbetDatum date, Totalsumma bigint, "
    "Utbetalningar struct<Utbetalning: array<struct<Beskrivning: string, Belopp: bigint>>>"
)


def write_paid_by_date_xml(report: DataFrame, path: str) -> None:
    """Write the paid-by-date report as one nested document."""
    rows = report.select(
        F.col("pay_date").alias("UtbetDatum"),
        F.col("total").alias("Totalsumma"),
        _wrap(F.col("items"), "Utbetalning", _DATE_ITEM_TAGS).alias("Utbetalningar"),
    )
    write_xml(rows, path, "Summeringar", "Datum", order=["UtbetDatum"])


def read_paid_by_date_xml(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a paid-by-date document with the report's columns."""
    rows = read_xml_document(spark, path, "Datum", _DATE_SCHEMA)
    return rows.select(
        F.col("UtbetDatum").alias("pay_date"),
        F.col("Totalsumma").alias("total"),
        _unwrap("Utbetalningar", "Utbetalning", _DATE_ITEM_TAGS).alias("items"),
    )


def report_paid_by_date_xml(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The paid-by-date report written as nested XML and read back."""
    path = output_folder(spark, "report_paid_by_date_xml", output)
    write_paid_by_date_xml(R.paid_by_date(Ledger.parquet(spark, root)), path)
    return read_paid_by_date_xml(spark, path)


# Granted periods.
_PERIOD_TAGS = {"Starttid": "period_start", "Sluttid": "period_end", "Beskrivning": "support_name", "Summa": "amount"}
_PERIOD_SCHEMA = "Starttid bigint, Sluttid bigint, Beskrivning string, Summa bigint"


def write_granted_periods_xml(report: DataFrame, path: str) -> None:
    """Write the granted-periods report in report order."""
    rows = report.select(*[F.col(src).alias(tag) for tag, src in _PERIOD_TAGS.items()])
    write_xml(rows, path, "BeviljadeTider", "BeviljadTid", order=["Beskrivning", "Starttid", "Sluttid"])


def read_granted_periods_xml(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a granted-periods document with the report's columns."""
    rows = read_xml_document(spark, path, "BeviljadTid", _PERIOD_SCHEMA)
    return rows.select(*[F.col(tag).alias(src) for tag, src in _PERIOD_TAGS.items()])


def report_granted_periods_xml(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The granted-periods report written as one XML document and read back."""
    path = output_folder(spark, "report_granted_periods_xml", output)
    write_granted_periods_xml(R.granted_periods(Ledger.parquet(spark, root)), path)
    return read_granted_periods_xml(spark, path)


def _element(tag: str, text: Column) -> Column:
    """``<tag>text</tag>``, or an empty string when the text is null."""
    return F.coalesce(F.concat(F.lit(f"<{tag}>"), text, F.lit(f"</{tag}>")), F.lit(""))


def paid_by_date_element(report: DataFrame) -> DataFrame:
    """Per pay date, one ``Datum`` element on one line with its total and items.

    Built with string functions so text is escaped exactly (``&``, ``<`` and
    ``>``) and no white space appears between elements.
    """
    def item(x: Column) -> Column:
        return F.concat(
            F.lit("<Utbetalning>"),
            _element("Beskrivning", xml_escape(x["rate_type_name"])),
            _element("Belopp", x["amount"].cast("string")),
            F.lit("</Utbetalning>"),
        )

    xml = F.concat(
        F.lit("<Datum>"),
        _element("UtbetDatum", F.date_format("pay_date", "yyyy-MM-dd")),
        _element("Totalsumma", F.col("total").cast("string")),
        F.lit("<Utbetalningar>"),
        F.array_join(F.transform("items", item), ""),
        F.lit("</Utbetalningar></Datum>"),
    )
    return report.select("pay_date", xml.alias("xml"))


def build_paid_by_date_xml(spark: SparkSession, root: str) -> DataFrame:
    """One XML element per pay date holding its paid total and its items."""
    return paid_by_date_element(R.paid_by_date(Ledger.parquet(spark, root)))


BUILD_PAID_BY_DATE_XML_SQL = f"""
WITH {PAYMENT_LINES_SQL},{_paid_items_sql('Utbetald', False)},
esc AS (
  SELECT pay_date, amount,
         replace(replace(replace(rate_type_name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') AS name,
         rate_type_name
  FROM paid_items
)
SELECT pay_date,
       '<Datum><UtbetDatum>' || strftime(pay_date, '%Y-%m-%d') || '</UtbetDatum><Totalsumma>'
       || CAST(CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS VARCHAR) || '</Totalsumma><Utbetalningar>'
       || string_agg('<Utbetalning><Beskrivning>' || name || '</Beskrivning>'
                     || COALESCE('<Belopp>' || CAST(amount AS VARCHAR) || '</Belopp>', '') || '</Utbetalning>',
                     '' ORDER BY rate_type_name, amount NULLS FIRST)
       || '</Utbetalningar></Datum>' AS xml
FROM esc GROUP BY pay_date
"""
