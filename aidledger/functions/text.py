"""Text conversions used when values pass through XML."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(text: Column | str) -> Column:
    """Strict text to 64-bit integer: surrounding white space is ignored.

    Anything else that is not an integer (``1.5``, ``12a``, an overflow) raises
    an error when the job runs rather than turning into null.  Null stays null.
    """
    trimmed = F.trim(_col(text), F.lit(" \t\r\n"))
    parsed = trimmed.try_cast("bigint")
    return F.when(_col(text).isNull(), F.lit(None).cast("bigint")).otherwise(
        F.when(parsed.isNotNull(), parsed).otherwise(
            F.raise_error(F.concat(F.lit("not an integer: "), _col(text)))
        )
    ).cast("bigint")


def to_text(value: Column | str) -> Column:
    """A value as text; null stays null (a missing XML element has no text)."""
    return _col(value).cast("string")


def xml_escape(text: Column | str) -> Column:
    """Escape ``&``, ``<`` and ``>`` for use as XML element text."""
    c = _col(text)
    c = F.replace(c, F.lit("&"), F.lit("&amp;"))
    c = F.replace(c, F.lit("<"), F.lit("&lt;"))
    return F.replace(c, F.lit(">"), F.lit("&gt;"))
