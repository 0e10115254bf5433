"""XML documents and columns: round trips, ordered parts and strict parsing."""

from __future__ import annotations

import os
import xml.dom.minidom

import pytest
from pyspark.sql import functions as F

from aidledger.functions.text import parse_integer
from aidledger.functions.xml import build_xml, xml_descendants, xml_fields
from aidledger.model import create_tables
from aidledger.operators import reports as R
from aidledger.plans import report_xml as X
from aidledger.sources.xml import read_document_trailer, read_xml, read_xml_document, write_xml

from tests.ledger_rows import rows

# Descriptions with markup characters, outer spaces, Swedish letters and a null.
ODD_FORMS = [("SM", "  Bidrag & lån <utland> "), ("SH", "Körkortslån"), ("XX", None)]


def _document(folder: str) -> str:
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return "".join(open(os.path.join(folder, f), encoding="utf-8").read() for f in parts)


def test_document_in_many_parts_is_one_ordered_document(spark, scratch):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(0, 500, numPartitions=6).select(
            (F.lit(499) - F.col("id")).alias("Id"), F.concat(F.lit("a<&>"), F.col("id").cast("string")).alias("Text")
        )
        trailer = F.concat(F.lit("<Total>"), df.agg(F.sum("Id").cast("string")).scalar(), F.lit("</Total>"))
        write_xml(df, f"{scratch}/doc", "Root", "Row", order=["Id"], trailer=trailer)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    parts = [f for f in os.listdir(f"{scratch}/doc") if f.startswith("part-")]
    assert len(parts) > 1
    dom = xml.dom.minidom.parseString(_document(f"{scratch}/doc"))
    root = dom.documentElement
    assert root.tagName == "Root"
    ids = [int(e.getElementsByTagName("Id")[0].firstChild.data) for e in root.getElementsByTagName("Row")]
    assert ids == list(range(500))
    children = [n for n in root.childNodes if n.nodeType == n.ELEMENT_NODE]
    assert children[-1].tagName == "Total"
    assert children[-1].firstChild.data == str(sum(range(500)))
    back = read_xml_document(spark, f"{scratch}/doc", "Row", "Id bigint, Text string")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    assert read_document_trailer(spark, f"{scratch}/doc", "Total").collect()[0][0] == sum(range(500))


def test_document_without_order_keeps_every_partition_as_a_part(spark, scratch):
    df = spark.range(0, 300, numPartitions=5).select(F.col("id").alias("Id"))
    write_xml(df, f"{scratch}/doc", "Root", "Row")
    parts = [f for f in os.listdir(f"{scratch}/doc") if f.startswith("part-")]
    assert len(parts) >= 7
    root = xml.dom.minidom.parseString(_document(f"{scratch}/doc")).documentElement
    ids = sorted(int(e.getElementsByTagName("Id")[0].firstChild.data) for e in root.getElementsByTagName("Row"))
    assert ids == list(range(300))


def test_line_breaks_in_text_survive_a_document_in_parts(spark, scratch):
    # Made-up descriptions holding line breaks, carriage returns and markup.
    texts = ["a\nb", "c\r\nd", "\n", " x < y & z ", ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 40)], "Id bigint, Text string").repartition(5)
    write_xml(df, f"{scratch}/doc", "Root", "Row", order=["Id"])
    back = read_xml_document(spark, f"{scratch}/doc", "Row", "Id bigint, Text string")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    xml.dom.minidom.parseString(_document(f"{scratch}/doc"))


def test_empty_report_is_still_a_document(spark, scratch):
    t = create_tables(spark, rows())
    X.write_granted_by_case_xml(R.granted_by_case(t, 1999), f"{scratch}/doc")
    dom = xml.dom.minidom.parseString(_document(f"{scratch}/doc"))
    assert dom.documentElement.tagName == "BeviljadeTider2009"
    assert X.read_granted_by_case_xml(spark, f"{scratch}/doc").count() == 0


def test_text_survives_the_round_trip(spark, scratch):
    t = create_tables(spark, rows(support_forms=ODD_FORMS))
    report = R.report_granted_periods(t)
    X.write_granted_periods_xml(report, f"{scratch}/doc")
    back = X.read_granted_periods_xml(spark, f"{scratch}/doc")
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in report.collect()]
    assert "  Bidrag &amp; lån &lt;utland> " in _document(f"{scratch}/doc")


def test_nested_reports_survive_the_round_trip(spark, scratch):
    t = create_tables(spark, rows(support_forms=ODD_FORMS))
    cases = R.report_payments_by_case(t)
    X.write_payments_by_case_xml(cases, f"{scratch}/cases")
    assert X.read_payments_by_case_xml(spark, f"{scratch}/cases").collect() == cases.collect()
    dates = R.report_paid_by_date(t)
    X.write_paid_by_date_xml(dates, f"{scratch}/dates")
    assert X.read_paid_by_date_xml(spark, f"{scratch}/dates").collect() == dates.collect()


def test_read_fails_on_values_that_do_not_parse(spark, scratch):
    os.makedirs(f"{scratch}/bad")
    with open(f"{scratch}/bad/doc.xml", "w", encoding="utf-8") as f:
        f.write("<Rows><Row><payment_id>1</payment_id></Row><Row><payment_id>1.5</payment_id></Row></Rows>")
    df = read_xml(spark, f"{scratch}/bad", "Row", "payment_id bigint")
    with pytest.raises(Exception):
        df.collect()


def test_paid_by_date_element_is_exact(spark):
    t = create_tables(spark, rows(rate_types=[("G", "Grant & <b>"), ("L", "Loan")]))
    first = X.paid_by_date_element(R.report_paid_by_date(t)).collect()[0]
    assert first.xml == (
        "<Datum><UtbetDatum>2009-01-25</UtbetDatum><Totalsumma>10000</Totalsumma><Utbetalningar>"
        "<Utbetalning><Beskrivning>Grant &amp; &lt;b&gt;</Beskrivning><Belopp>4800</Belopp></Utbetalning>"
        "<Utbetalning><Beskrivning>Loan</Beskrivning><Belopp>5200</Belopp></Utbetalning>"
        "</Utbetalningar></Datum>"
    )


def test_column_functions(spark):
    df = spark.createDataFrame([(1, " 12 ", "x")], "id bigint, n string, s string")
    rec = df.select(build_xml(F.struct(F.col("id").alias("A"), F.col("s").alias("B")), "R").alias("x"))
    assert rec.collect()[0].x == "<R><A>1</A><B>x</B></R>"
    doc = spark.createDataFrame([("<r><a><Summa>1</Summa></a><Summa> 2 </Summa></r>",)], "x string")
    assert doc.select(xml_descendants("x", "Summa").alias("v")).collect()[0].v == ["1", " 2 "]
    parsed = doc.select(xml_fields("x", "Summa string").alias("f")).collect()[0].f
    assert parsed.Summa == " 2 "
    assert df.select(parse_integer("n")).collect()[0][0] == 12
    with pytest.raises(Exception):
        spark.createDataFrame([("1.5",)], "n string").select(parse_integer("n")).collect()
