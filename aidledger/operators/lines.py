"""Priced lines: the joins every report starts from, and the filters on them.

A grant line is one granted period and one of its rate links; a payment line is
one paid period of a payment and one of its rate links.  All joins are inner
equi-joins, so rows lacking a partner drop out, and repeated rows (a copied
bridge row, a resent payment) count once per copy.

Join order is chosen for scale.  The hot case and the hot rate never become a
shuffle key on the large side:

* rates are joined to the bridge tables first; Spark broadcasts them while
  their files are under its size limit, and splits the hot rate beyond it;
* payment plans are checked against cases before payments meet them, so the
  payment side joins on ``plan_id``, which has no heavy keys;
* cases are joined to their support form before they meet granted periods.

Where a side turns out small at run time adaptive execution broadcasts it, and
a skewed ``case_id`` partition is split by adaptive skew-join handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidledger.functions.periods import ends_with_year, period_amount
from aidledger.model import Ledger

PAID = "Utbetald"
PLANNED = "Planerad"

def join_children(parent: DataFrame, child: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """One-to-many inner equi-join of a parent table to its child rows."""
    return parent.join(child, on, "inner")


def join_rates(periods: DataFrame, bridge: DataFrame, rates: DataFrame, on: str) -> DataFrame:
    """Many-to-many: one row per period and rate link, priced with the rate row.

    The bridge meets the rate table first; the rate table has a fixed size, so
    this join is a broadcast and the hot rate id is never shuffled on.
    """
    priced_links = bridge.join(rates, "rate_id", "inner")
    return periods.join(priced_links, on, "inner")


def spread(df: DataFrame, key: str) -> DataFrame:
    """``df`` dealt by ``key`` over all shuffle partitions, for sums with nearly as many groups as rows.

    Such sums need many times the memory that the shuffled bytes suggest, and
    Spark merges partitions by these bytes unless their number is given.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def require_match(df: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Keep rows that have a partner in ``other``, adding no columns (a semi join)."""
    keys = [on] if isinstance(on, str) else list(on)
    return df.join(other.select(*keys), keys, "left_semi")


def lookup_description(df: DataFrame, dim: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Resolve a code to its description by a join to a code table.

    Spark broadcasts a code table while it is under its size limit, and splits
    heavy codes beyond it.
    """
    return df.join(dim, on, how)


def filter_status(df: DataFrame, status: str = PAID) -> DataFrame:
    """Rows whose status equals ``status`` exactly (case and spaces count)."""
    return df.where(F.col("status") == F.lit(status))


def filter_rate_year(df: DataFrame, year: int | str = 2009, column: str = "rate_id") -> DataFrame:
    """Rows whose rate id ends with the year's characters."""
    return df.where(ends_with_year(column, year))


def select_cases(df: DataFrame, case_ids: Sequence[int] = (14, 15, 16)) -> DataFrame:
    """Rows of the given cases."""
    return df.where(F.col("case_id").isin(*case_ids))


def project_columns(df: DataFrame, mapping: dict[str, str | Column]) -> DataFrame:
    """``SELECT expr AS name`` for each output name and source column or expression."""
    return df.select(
        *[(F.col(src) if isinstance(src, str) else src).alias(name) for name, src in mapping.items()]
    )


def typed_rates(t: Ledger, year: int | str | None = None, require_type: bool = False) -> DataFrame:
    """The rate table, optionally restricted to one year's ids or to known kinds."""
    rates = t.rates
    if year is not None:
        rates = filter_rate_year(rates, year)
    if require_type:
        rates = require_match(rates, t.rate_types, "rate_type_code")
    return rates


def cases_with_form(t: Ledger) -> DataFrame:
    """Cases joined to their support form row: ``case_id, support_code, support_name``."""
    return lookup_description(t.cases, t.support_forms, "support_code")


def grant_lines(t: Ledger, rates: DataFrame | None = None) -> DataFrame:
    """Priced grant lines.

    Granted periods joined to their rate links and rates, their case and the
    case's support form.  Columns: ``grant_period_id, case_id, support_name,
    period_start, period_end, rate_id, rate_type_code, unit_amount,
    line_amount`` and any column the caller added to ``rates``.  ``rates`` may
    be a filtered rate table (one year, known kinds); the filter then reaches
    the bridge scan before the join.
    """
    rates = t.rates if rates is None else rates
    extra = _extra_rate_columns(rates)
    forms = cases_with_form(t).select("case_id", "support_name")
    periods = join_children(forms, t.grant_periods, "case_id")
    lines = join_rates(periods, t.grant_period_rates, rates, "grant_period_id")
    return lines.select(
        "grant_period_id",
        "case_id",
        "support_name",
        "period_start",
        "period_end",
        "rate_id",
        "rate_type_code",
        "unit_amount",
        period_amount().alias("line_amount"),
        *extra,
    )


def priced_grant_periods(t: Ledger, rates: DataFrame | None = None) -> DataFrame:
    """Granted periods priced per rate link, before their case is looked up.

    Columns: ``grant_period_id, case_id, period_start, period_end, rate_id,
    rate_type_code, unit_amount, line_amount`` and any column the caller added
    to ``rates``.  No join here is keyed by case.  Sums per case are taken over
    these rows first and meet their case afterwards (``with_case_form``), so
    the join on the case key sees one row per case, however heavy the case.
    """
    rates = t.rates if rates is None else rates
    lines = join_rates(t.grant_periods, t.grant_period_rates, rates, "grant_period_id")
    return lines.select(
        "grant_period_id",
        "case_id",
        "period_start",
        "period_end",
        "rate_id",
        "rate_type_code",
        "unit_amount",
        period_amount().alias("line_amount"),
        *_extra_rate_columns(rates),
    )


def with_case_form(per_case: DataFrame, t: Ledger) -> DataFrame:
    """Rows keyed by ``case_id`` joined to their case's ``support_name``.

    Rows of unknown cases, or of cases without a support form row, drop out,
    as they do from the grant lines.  Meant for rows already summed per case.
    """
    return per_case.join(cases_with_form(t).select("case_id", "support_name"), "case_id", "inner")


def require_case(per_case: DataFrame, t: Ledger) -> DataFrame:
    """Rows keyed by ``case_id`` whose case exists; meant for rows already summed per case."""
    return require_match(per_case, t.cases, "case_id")


def _extra_rate_columns(rates: DataFrame) -> list[str]:
    """Columns a caller added to the rate table, such as ``rate_type_name``."""
    return [c for c in rates.columns if c not in ("rate_id", "rate_type_code", "unit_amount")]


def valid_plans(t: Ledger, with_form: bool = False) -> DataFrame:
    """Payment plans whose case exists: ``plan_id, case_id`` (and ``support_name``)."""
    if with_form:
        cases = cases_with_form(t).select("case_id", "support_name")
        return t.payment_plans.join(cases, "case_id", "inner")
    return require_match(t.payment_plans, t.cases, "case_id")


def priced_payment_periods(t: Ledger, rates: DataFrame | None = None) -> DataFrame:
    """Paid periods joined to their rate links and rates, priced per link."""
    rates = t.rates if rates is None else rates
    return join_rates(t.payment_periods, t.payment_period_rates, rates, "payment_period_id")


def payment_lines(
    t: Ledger,
    rates: DataFrame | None = None,
    payments: DataFrame | None = None,
    with_form: bool = False,
    check_cases: bool = True,
) -> DataFrame:
    """Priced payment lines.

    Payments joined to their plan, the plan's case, their paid periods, rate
    links and rates.  Columns: ``case_id, payment_id, pay_date, status,
    payment_period_id, period_start, period_end, rate_id, rate_type_code,
    unit_amount, line_amount`` (plus ``support_name`` with ``with_form``, which
    also drops cases without a support form) and any column the caller added
    to ``rates``.  ``payments`` may be a filtered or streaming payments table.

    With ``check_cases=False`` plans are not checked against the case table;
    a caller that sums by case then drops unknown cases from its sums with
    ``require_case``, a join that sees one row per case and key.
    """
    payments = t.payments if payments is None else payments
    rates = t.rates if rates is None else rates
    plans = valid_plans(t, with_form) if check_cases or with_form else t.payment_plans
    paid = payments.join(plans, "plan_id", "inner")
    periods = priced_payment_periods(t, rates)
    lines = paid.join(periods, "payment_id", "inner")
    extra = (["support_name"] if with_form else []) + _extra_rate_columns(rates)
    return lines.select(
        "case_id",
        "payment_id",
        "pay_date",
        "status",
        "payment_period_id",
        "period_start",
        "period_end",
        "rate_id",
        "rate_type_code",
        "unit_amount",
        period_amount().alias("line_amount"),
        *extra,
    )


def payment_sums(
    t: Ledger,
    rates: DataFrame | None = None,
    payments: DataFrame | None = None,
    by: Sequence[str] = (),
    with_form: bool = False,
    check_cases: bool = True,
) -> DataFrame:
    """Payments with the sum of their lines: like ``payment_lines``, for jobs that need no single line.

    ``case_id, payment_id, pay_date, status, line_amount`` (and ``support_name``),
    one row per copy of a payment and value of the rate columns ``by``.  Amounts
    are summed per payment before payments are joined; both steps share one
    shuffle by payment, whose partitions stay as small as they are dealt.
    """
    payments = t.payments if payments is None else payments
    rates = t.rates if rates is None else rates
    periods = priced_payment_periods(t, rates).select("payment_id", period_amount().alias("amount"), *by)
    if by:
        periods = spread(periods, "payment_id")
    amounts = periods.groupBy("payment_id", *by).agg(F.sum("amount").alias("line_amount"))
    plans = valid_plans(t, with_form) if check_cases or with_form else t.payment_plans
    paid = payments.join(plans, "plan_id", "inner").join(amounts, "payment_id", "inner")
    form = ["support_name"] if with_form else []
    return paid.select("case_id", "payment_id", "pay_date", "status", "line_amount", *by, *form)


def with_rate_type_name(lines: DataFrame, t: Ledger) -> DataFrame:
    """Lines whose rate has a kind of amount, with its ``rate_type_name``."""
    return lookup_description(lines, t.rate_types, "rate_type_code")


def typed_rate_names(t: Ledger) -> DataFrame:
    """Rates joined to their kind of amount: rates without a known kind drop out."""
    return lookup_description(t.rates, t.rate_types, "rate_type_code")
