"""The four ledger reports as compositions of the line and summary operators.

* ``report_granted_by_case`` - amount granted per case at one year's rates,
  with the grand total on every row.
* ``report_payments_by_case`` - each case's payment days with total, paid and
  planned sums and the ordered list of days.
* ``report_paid_by_date`` - amount paid per date with its breakdown by kind
  of amount.
* ``report_granted_periods`` - amount granted per period bounds and support
  description, across cases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidledger.model import Ledger
from aidledger.operators import lines as L
from aidledger.operators import summaries as S
from aidledger.operators.reshape import order_by_case, order_by_description


def granted_lines_of_year(t: Ledger, year: int | str = 2009) -> DataFrame:
    """Grant lines at rates of one year whose kind of amount is known."""
    rates = L.typed_rates(t, year=year, require_type=True)
    return L.grant_lines(t, rates)


def granted_by_case(t: Ledger, year: int | str = 2009) -> DataFrame:
    """``case_id, support_name, amount`` at one year's rates.

    Lines are summed per case before the case and its form are joined, so
    the heavy case reaches that join as one row.
    """
    rates = L.typed_rates(t, year=year, require_type=True)
    per_case = S.sum_by(L.priced_grant_periods(t, rates), "case_id")
    return L.with_case_form(per_case, t).select("case_id", "support_name", "amount")


def report_granted_by_case(t: Ledger, year: int | str = 2009) -> DataFrame:
    """Amount granted per case at one year's rates, with the grand total.

    Rates count for a year when their id ends with it, and only rates with a
    known kind of amount count.  Columns ``case_id, support_name, amount,
    grand_total``, ordered by case.
    """
    per_case = granted_by_case(t, year)
    return order_by_case(S.with_grand_total(per_case, "amount", "grand_total"))


def payment_day_rows(t: Ledger, split_by_status: bool = False, case_ids: Sequence[int] | None = None) -> DataFrame:
    """A case's payment days: ``case_id, pay_date, status, amount``.

    By default each (case, date, status) row carries the whole day's sum for
    the case, so a day with a paid and a planned payment counts twice in the
    case total.  ``split_by_status`` sums each status separately instead.
    Unknown cases are dropped from the (case, date, status) sums, after the
    lines are summed, so that check never meets the heavy case's raw lines.
    """
    lines = L.payment_sums(t, check_cases=False)
    if case_ids is not None:
        lines = L.select_cases(lines, case_ids)
    day_sums = L.require_case(S.status_day_sums(lines), t)
    if split_by_status:
        return day_sums
    return S.day_total_rows(day_sums)


def nest_case_payments(day_rows: DataFrame) -> DataFrame:
    """Per case: total over all statuses, paid, planned and the ordered day list."""
    report = day_rows.groupBy("case_id").agg(
        S.zero_if_null(F.sum("amount")).alias("total"),
        S.bucket_sum("amount", L.PAID).alias("paid"),
        S.bucket_sum("amount", L.PLANNED).alias("planned"),
        S.nest_details(["pay_date", "status", "amount"], "payments"),
    )
    return report


def payments_by_case(
    t: Ledger, case_ids: Sequence[int] | None = None, split_by_status: bool = False
) -> DataFrame:
    """Each case's payment days with total, paid and planned sums, in no particular row order.

    Columns ``case_id, total, paid, planned, payments`` where ``payments`` is
    the list of ``(pay_date, status, amount)`` ordered by date, status, amount
    with nulls first.  ``total`` includes every status, so it is not
    ``paid + planned``.
    """
    return nest_case_payments(payment_day_rows(t, split_by_status, case_ids))


def report_payments_by_case(
    t: Ledger, case_ids: Sequence[int] | None = None, split_by_status: bool = False
) -> DataFrame:
    """``payments_by_case`` ordered by case."""
    return order_by_case(payments_by_case(t, case_ids, split_by_status))


def paid_items(t: Ledger, status: str = L.PAID, keep_null_dates: bool = False) -> DataFrame:
    """``pay_date, rate_type_name, amount`` over lines with one exact status.

    Only rates with a known kind of amount count; rates meet their kind before
    they meet the lines, so the lookup is a join of two fixed-size tables.
    """
    payments = L.filter_status(t.payments, status)
    lines = L.payment_sums(t, rates=L.typed_rate_names(t), payments=payments, by=["rate_type_name"])
    items = S.sum_by_date_and_type(lines)
    if not keep_null_dates:
        items = items.where(F.col("pay_date").isNotNull())
    return items


def paid_by_date(t: Ledger, status: str = L.PAID) -> DataFrame:
    """Amount paid per date and its items by kind of amount, in no particular row order.

    Columns ``pay_date, total, items`` where ``items`` lists ``(rate_type_name,
    amount)`` by name then amount.  Lines without a pay date are left out.
    """
    items = paid_items(t, status)
    return items.groupBy("pay_date").agg(
        S.zero_if_null(F.sum("amount")).alias("total"),
        S.nest_details(["rate_type_name", "amount"], "items"),
    )


def report_paid_by_date(t: Ledger, status: str = L.PAID) -> DataFrame:
    """``paid_by_date`` ordered by date."""
    return paid_by_date(t, status).orderBy("pay_date")


def granted_periods(t: Ledger) -> DataFrame:
    """Amount granted per period bounds and support description, across cases, unordered.

    Columns ``period_start, period_end, support_name, amount``.  Rates need no
    known kind.
    """
    return S.sum_by_period(L.grant_lines(t))


def report_granted_periods(t: Ledger) -> DataFrame:
    """``granted_periods`` ordered by description (binary, nulls first), then bounds."""
    return order_by_description(granted_periods(t))
