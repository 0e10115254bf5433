"""XML column functions: build an element from a record and read it back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def build_xml(record: Column | str, row_tag: str) -> Column:
    """One XML element per row from a struct column, always on one line.

    Fields become child elements in struct order, null fields are left out, and
    a struct holding one array becomes a wrapper element with one child per item.
    Elements are written with no white space between them, so a line break can
    only come from text; it is written as the character reference ``&#10;``,
    which any XML parser reads back as the same character.
    """
    xml = F.to_xml(_col(record), {"rowTag": row_tag, "indent": ""})
    one_line = F.regexp_replace(xml, r"\n\z", "")
    return F.replace(one_line, F.lit("\n"), F.lit("&#10;"))


def xml_descendants(xml: Column | str, tag: str) -> Column:
    """Texts of all ``tag`` elements at any depth, as an array of strings."""
    return F.xpath(_col(xml), F.lit(f"//{tag}/text()"))


def xml_fields(xml: Column | str, schema: T.StructType | str) -> Column:
    """Parse an element's direct children by name into a struct.

    Text keeps its outer spaces, and a value that does not fit its declared type
    fails the job instead of becoming null.
    """
    if not isinstance(schema, str):
        schema = schema.simpleString()
    options = {"mode": "FAILFAST", "ignoreSurroundingSpaces": "false"}
    return F.from_xml(_col(xml), schema, options)
