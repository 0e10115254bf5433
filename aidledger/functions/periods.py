"""Period arithmetic and rate-id parsing.

Period bounds are year-week numbers (YYYYWW) held as integers.  A period's
length is the plain difference of its bounds plus one: there is no calendar
logic, so equal bounds give one week, reversed bounds give zero or less, and a
period across a year end looks long (200950..201003 gives 54).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_length(start: ColumnOrName = "period_start", end: ColumnOrName = "period_end") -> Column:
    """Inclusive length ``end - start + 1`` in 64-bit integers; null if a bound is null."""
    return _col(end).cast("bigint") - _col(start).cast("bigint") + F.lit(1)


def period_amount(
    start: ColumnOrName = "period_start",
    end: ColumnOrName = "period_end",
    rate: ColumnOrName = "unit_amount",
) -> Column:
    """Line amount: period length times the weekly amount.

    Operands are widened to 64 bits before multiplying; with ANSI mode an
    overflow fails the job instead of wrapping.  Decimal rates stay decimal.
    """
    rate_col = _col(rate)
    return period_length(start, end) * rate_col


def ends_with_year(rate_id: ColumnOrName, year: int | str) -> Column:
    """True when the rate id ends with the year's characters, compared exactly.

    ``BI2009`` and ``bi2009`` match 2009; ``LA2009 `` (trailing space),
    ``TB2009X`` and ``20090`` do not.
    """
    return _col(rate_id).endswith(str(year))


def rate_year(rate_id: ColumnOrName) -> Column:
    """The year a rate applies to: its last four characters when all are ASCII digits.

    Returns an int, or null when the id does not end in four digits.
    ``20090`` gives 90, since its last four characters are ``0090``.
    """
    digits = F.regexp_extract(_col(rate_id), r"([0-9]{4})\z", 1)
    return F.when(digits != F.lit(""), digits.cast("int"))


def month_start(day: ColumnOrName) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(day), "month")
