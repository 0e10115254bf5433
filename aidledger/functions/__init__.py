"""Column expressions shared by the operators and plans."""

from aidledger.functions.periods import (
    ends_with_year,
    month_start,
    period_amount,
    period_length,
    rate_year,
)
from aidledger.functions.text import parse_integer, to_text, xml_escape
from aidledger.functions.xml import build_xml, xml_descendants, xml_fields

__all__ = [
    "build_xml",
    "ends_with_year",
    "month_start",
    "parse_integer",
    "period_amount",
    "period_length",
    "rate_year",
    "to_text",
    "xml_descendants",
    "xml_escape",
    "xml_fields",
]
