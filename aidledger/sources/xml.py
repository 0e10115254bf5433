"""XML documents: write a DataFrame as one document in ordered parts, read rows back.

A document is written by every task in parallel: each row is rendered as one
element on one line with ``to_xml`` on the executors, the rows are
range-sorted when an order is given, and the text writer stores each
partition as one part file.  The first part opens the root element and the
last one closes it, so the part files read in name order (``cat part-*``)
form one well-formed document.  No task or driver ever holds the whole
document.

Because every row element is one line, ``read_xml_document`` reads such a
document back in parallel as text lines and parses each row line with
``from_xml``.  ``read_xml`` reads any set of well-formed documents (one per
file) with Spark's XML source.  Both keep the outer spaces of text and fail on
a value that does not fit its declared type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidledger.functions.xml import build_xml, xml_fields

XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'

READ_OPTIONS = {
    "mode": "FAILFAST",
    "ignoreSurroundingSpaces": "false",
    "nullValue": "\u0000null",
}


def write_xml(
    df: DataFrame,
    path: str,
    root_tag: str,
    row_tag: str,
    order: Sequence[str] = (),
    trailer: Column | None = None,
) -> None:
    """Write ``df`` as one XML document split into ordered part files under ``path``.

    Each row becomes ``<row_tag>`` with one child per non-null column, in
    column order; a struct holding one array becomes a wrapper element with one
    child per item.  ``order`` sorts the rows (range partitions, so the sort is
    spread over tasks); without it the rows keep their partitions.
    ``trailer``, a scalar string column (for example a scalar subquery
    rendering a total), is written as the last child of the root.  A folder
    that exists already is an error.

    The document is a union of the opening tag, the rows, the trailer and the
    closing tag.  A union keeps its inputs' partitions in order and the writer
    names part files by partition, so the parts read in name order form the
    document, with no task holding more than its own rows.
    """
    spark = df.sparkSession
    ordered = df.orderBy(*order) if order else df
    rows = ordered.select(build_xml(F.struct(*[F.col(c) for c in df.columns]), row_tag).alias("value"))

    def line(text: Column) -> DataFrame:
        return spark.range(1, numPartitions=1).select(text.alias("value"))

    parts = [line(F.lit(f"{XML_DECLARATION}<{root_tag}>")), rows]
    if trailer is not None:
        parts.append(line(trailer))
    parts.append(line(F.lit(f"</{root_tag}>")))
    document = parts[0]
    for part in parts[1:]:
        document = document.union(part)
    document.write.text(path)


def read_xml(
    spark: SparkSession,
    path: str | Sequence[str],
    row_tag: str,
    schema: T.StructType | str,
) -> DataFrame:
    """Rows of XML documents under ``path`` with the declared ``schema``.

    Missing elements read as null; values keep their outer spaces; a value that
    does not parse as its type fails the job.
    """
    reader = spark.read.format("xml").schema(schema).option("rowTag", row_tag)
    for key, value in READ_OPTIONS.items():
        reader = reader.option(key, value)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.load(paths)


def document_elements(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """The element lines (rows and trailer) of documents written by ``write_xml``, as ``value``."""
    paths = [path] if isinstance(path, str) else list(path)
    lines = spark.read.text(paths)
    value = F.col("value")
    return lines.where(~value.startswith("<?xml") & ~value.startswith("</") & (value != F.lit("")))


def read_xml_document(
    spark: SparkSession,
    path: str | Sequence[str],
    row_tag: str,
    schema: T.StructType | str,
) -> DataFrame:
    """Rows of a document written by ``write_xml``, parsed in parallel with the declared schema."""
    if isinstance(schema, str):
        names = [part.strip().split()[0] for part in _top_level_fields(schema)]
    else:
        names = schema.fieldNames()
    value = F.col("value")
    rows = document_elements(spark, path).where(
        value.startswith(f"<{row_tag}>") | value.startswith(f"<{row_tag}/>")
    )
    parsed = rows.select(xml_fields("value", schema).alias("__row"))
    return parsed.select(*[F.col("__row")[n].alias(n) for n in names])


def read_document_trailer(spark: SparkSession, path: str | Sequence[str], tag: str, kind: str = "bigint") -> DataFrame:
    """The value of the trailer element ``<tag>`` written as the root's last child: one column ``tag``."""
    value = F.col("value")
    lines = document_elements(spark, path).where(value.startswith(f"<{tag}>") | value.startswith(f"<{tag}/>"))
    wrapped = F.concat(F.lit("<__doc>"), value, F.lit("</__doc>"))
    return lines.select(xml_fields(wrapped, f"{tag} {kind}")[tag].alias(tag))


def _top_level_fields(ddl: str) -> list[str]:
    """Split ``a bigint, b struct<x: int, y: string>`` into its top-level fields."""
    fields, depth, current = [], 0, []
    for ch in ddl:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    if "".join(current).strip():
        fields.append("".join(current))
    return fields
