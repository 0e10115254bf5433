"""Golden results of the four reports on the hand-made ledger, and edge cases."""

from __future__ import annotations

import datetime as dt

from aidledger.model import create_tables
from aidledger.operators import reports as R
from aidledger.operators.lines import grant_lines, payment_lines
from aidledger.operators.summaries import distinct_payment_rows, sum_by_date_and_type
from aidledger.operators.lines import typed_rate_names, filter_status

from tests.ledger_rows import ROWS, rows

D = dt.date


def ledger(spark, **changes):
    return create_tables(spark, rows(**changes))


def test_granted_by_case(spark):
    got = [tuple(r) for r in R.report_granted_by_case(ledger(spark)).collect()]
    assert got == [(14, "Study aid", 38000, 52400), (15, "School aid", 2400, 52400), (16, "Study aid", 12000, 52400)]


def test_granted_by_case_unknown_year_has_no_rows_but_total_is_zero(spark):
    from aidledger.operators.reports import granted_lines_of_year
    from aidledger.operators.summaries import grand_total
    from aidledger.operators.reshape import append_total_row

    t = ledger(spark)
    assert R.report_granted_by_case(t, 1999).count() == 0
    assert grand_total(granted_lines_of_year(t, 1999), "line_amount").collect()[0][0] == 0
    totals = append_total_row(R.granted_by_case(t, 1999)).collect()
    assert [(r.row_kind, r.case_id, r.amount) for r in totals] == [("total", None, 0)]


def test_duplicate_bridge_row_counts_twice(spark):
    t = ledger(spark, grant_period_rates=ROWS["grant_period_rates"] + [(4, "G2009")])
    amounts = {r.case_id: r.amount for r in R.report_granted_by_case(t).collect()}
    assert amounts[16] == 24000


def test_year_belongs_to_the_rate_not_the_period(spark):
    t = ledger(spark, grant_period_rates=ROWS["grant_period_rates"] + [(2, "G2009")])
    amounts = {r.case_id: r.amount for r in R.report_granted_by_case(t).collect()}
    assert amounts[14] == 44000


def test_payment_day_rows_count_a_day_once_per_status(spark):
    got = sorted(tuple(r) for r in distinct_payment_rows(payment_lines(ledger(spark))).collect())
    assert got == [
        (14, D(2009, 1, 25), "Utbetald", 7600),
        (14, D(2009, 2, 25), "Utbetald", 2400),
        (14, D(2010, 1, 25), "Planerad", 2800),
        (15, D(2009, 2, 25), "Utbetald", 650),
        (15, D(2009, 3, 25), "Held", 1800),
        (16, D(2009, 1, 25), "Planerad", 3600),
        (16, D(2009, 1, 25), "Utbetald", 3600),
    ]


def test_payments_by_case(spark):
    report = R.report_payments_by_case(ledger(spark)).collect()
    assert [(r.case_id, r.total, r.paid, r.planned) for r in report] == [
        (14, 12800, 10000, 2800),
        (15, 2450, 650, 0),
        (16, 7200, 3600, 3600),
    ]
    case16 = [tuple(p) for p in report[2].payments]
    assert case16 == [(D(2009, 1, 25), "Planerad", 3600), (D(2009, 1, 25), "Utbetald", 3600)]


def test_payments_by_case_split(spark):
    report = R.report_payments_by_case(ledger(spark), split_by_status=True).collect()
    assert [(r.case_id, r.total, r.paid, r.planned) for r in report] == [
        (14, 12800, 10000, 2800),
        (15, 2450, 650, 0),
        (16, 3600, 2400, 1200),
    ]


def test_payments_by_case_selected_cases(spark):
    report = R.report_payments_by_case(ledger(spark), case_ids=(15, 17)).collect()
    assert [r.case_id for r in report] == [15]


def test_sum_by_date_and_type(spark):
    t = ledger(spark)
    lines = payment_lines(t, rates=typed_rate_names(t), payments=filter_status(t.payments))
    got = sorted(tuple(r) for r in sum_by_date_and_type(lines).collect())
    assert got == [
        (D(2009, 1, 25), "Grant", 4800),
        (D(2009, 1, 25), "Loan", 5200),
        (D(2009, 2, 25), "Grant", 3000),
    ]


def test_paid_by_date(spark):
    report = R.report_paid_by_date(ledger(spark)).collect()
    assert [(r.pay_date, r.total) for r in report] == [(D(2009, 1, 25), 10000), (D(2009, 2, 25), 3000)]
    assert [tuple(i) for i in report[0]["items"]] == [("Grant", 4800), ("Loan", 5200)]


def test_granted_periods(spark):
    got = [tuple(r) for r in R.report_granted_periods(ledger(spark)).collect()]
    assert got == [
        (200909, 200912, "School aid", 2600),
        (200904, 200923, "Study aid", 50000),
        (201004, 201013, "Study aid", 7000),
    ]


def test_period_length_is_plain_subtraction(spark):
    t = ledger(
        spark,
        grant_periods=[(1, 14, 200950, 201002), (2, 14, 200910, 200905), (3, 14, 200909, None)],
        grant_period_rates=[(1, "G2009"), (2, "G2009"), (3, "G2009")],
    )
    got = {r.grant_period_id: r.line_amount for r in grant_lines(t).collect()}
    assert got == {1: 53 * 600, 2: -4 * 600, 3: None}


def test_rate_types_sharing_a_name_merge(spark):
    t = ledger(
        spark,
        rate_types=[("G", "Grant"), ("L", "Grant")],
    )
    items = R.report_paid_by_date(t).collect()[0]["items"]
    assert [tuple(i) for i in items] == [("Grant", 10000)]


def test_null_rate_gives_null_amount_and_totals_skip_it(spark):
    t = ledger(spark, rates=[("G2009", "G", None), ("L2009", "L", 1300), ("G2010", "G", 700)])
    report = {r.case_id: (r.amount, r.grand_total) for r in R.report_granted_by_case(t).collect()}
    assert report[15] == (None, 26000)
    assert report[16] == (None, 26000)
    assert report[14] == (26000, 26000)


def test_totals_beyond_32_bits_are_exact(spark):
    t = ledger(spark, rates=[("G2009", "G", 3_000_000_000), ("L2009", "L", 1300)])
    amounts = {r.case_id: r.amount for r in R.report_granted_by_case(t).collect()}
    assert amounts[16] == 20 * 3_000_000_000


def test_descriptions_sort_in_binary_order_with_null_first(spark):
    forms = [("A", "Zeta"), ("B", "alfa"), ("C", "Åtgärd"), ("D", "Ärende"), ("E", None)]
    cases = [(1, "A"), (2, "B"), (3, "C"), (4, "D"), (5, "E")]
    periods = [(i, i, 200901, 200901) for i in range(1, 6)]
    links = [(i, "G2009") for i in range(1, 6)]
    t = ledger(spark, support_forms=forms, cases=cases, grant_periods=periods, grant_period_rates=links)
    names = [r.support_name for r in R.report_granted_periods(t).collect()]
    assert names == [None, "Zeta", "alfa", "Ärende", "Åtgärd"]
