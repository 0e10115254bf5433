"""The payments-by-case report against a plain-Python version on generated small ledgers.

The generated rows are made up for the test: orphan plans, copied payments
and rate links, null dates, statuses and bounds, and a null weekly rate.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aidledger.model import create_tables
from aidledger.operators import reports as R

DATES = [None, dt.date(2009, 1, 25), dt.date(2009, 2, 25), dt.date(2031, 1, 25)]
# Paid is drawn more often than the other statuses.
STATUSES = [None, "Utbetald", "Utbetald", "Utbetald", "Planerad", "Utbetald ", "Stoppad"]
RATES = [("A2009", "A", 10), ("B2009", "B", None), ("C2010", "A", 7)]


@st.composite
def ledgers(draw):
    case_ids = sorted(draw(st.sets(st.integers(1, 4), min_size=1)))
    cases = [(c, "SM") for c in case_ids]
    plan_ids = list(range(10, 10 + draw(st.integers(1, 4))))
    # Mostly known cases and plans; 5 and 15 name none (orphans).
    plans = [(p, draw(st.sampled_from(case_ids + [5]))) for p in plan_ids]
    payments = []
    payment_ids = list(range(1, draw(st.integers(1, 8)) + 1))
    for pid in payment_ids:
        row = (pid, draw(st.sampled_from(plan_ids + [15])), draw(st.sampled_from(DATES)), draw(st.sampled_from(STATUSES)))
        payments += [row] * draw(st.integers(1, 2))
    periods = []
    for ppid in range(100, 100 + draw(st.integers(2, 10))):
        start = draw(st.integers(200901, 200910))
        end = draw(st.one_of(st.none(), st.integers(200899, 200920)))
        periods.append((ppid, draw(st.sampled_from(payment_ids + [99])), start, end))
    period_ids = [p[0] for p in periods] + [199]
    links = draw(
        st.lists(st.tuples(st.sampled_from(period_ids), st.sampled_from(["A2009", "B2009", "C2010", "Z"])), min_size=4, max_size=16)
    )
    return {
        "cases": cases,
        "payment_plans": plans,
        "payments": payments,
        "payment_periods": periods,
        "payment_period_rates": links,
        "rates": RATES,
        "rate_types": [("A", "Grant"), ("B", "Grant")],
        "support_forms": [("SM", "Study aid")],
    }


def _nulls_first(row):
    return tuple((value is not None, value) for value in row)


def expected_report(rows):
    cases = {c for c, _ in rows["cases"]}
    plan_case = dict(rows["payment_plans"])
    unit = {r: u for r, _, u in rows["rates"]}
    periods = defaultdict(list)
    for ppid, pid, start, end in rows["payment_periods"]:
        periods[pid].append((ppid, start, end))
    links = defaultdict(list)
    for ppid, rate in rows["payment_period_rates"]:
        if rate in unit:
            links[ppid].append(unit[rate])
    lines = []
    for pid, plan, day, status in rows["payments"]:
        case = plan_case.get(plan)
        if case not in cases:
            continue
        for ppid, start, end in periods[pid]:
            for u in links[ppid]:
                amount = None if end is None or u is None else (end - start + 1) * u
                lines.append((case, day, status, amount))
    day_amounts = defaultdict(list)
    for case, day, _status, amount in lines:
        day_amounts[(case, day)].append(amount)
    day_rows = set()
    for case, day, status, _amount in lines:
        values = [a for a in day_amounts[(case, day)] if a is not None]
        day_rows.add((case, day, status, sum(values) if values else None))
    report = {}
    for case in sorted({r[0] for r in day_rows}):
        mine = [r for r in day_rows if r[0] == case]

        def total(keep):
            return sum(r[3] for r in mine if r[3] is not None and keep(r[2]))

        items = sorted(((r[1], r[2], r[3]) for r in mine), key=_nulls_first)
        report[case] = (
            total(lambda s: True),
            total(lambda s: s == "Utbetald"),
            total(lambda s: s == "Planerad"),
            items,
        )
    return report


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ledgers())
def test_payments_by_case_equals_plain_python(spark, rows):
    got = R.report_payments_by_case(create_tables(spark, rows)).collect()
    assert [r.case_id for r in got] == sorted(r.case_id for r in got)
    as_dict = {
        r.case_id: (r.total, r.paid, r.planned, [(p.pay_date, p.status, p.amount) for p in r.payments]) for r in got
    }
    assert as_dict == expected_report(rows)


GRANT_RATES = [("A2009", "A", 10), ("a2009", "A", 3), ("B2009", "B", 4), ("A2009 ", "A", 5), ("C2010", "A", None), ("X2009", "X", 2)]
FORMS = [("SM", "Study aid"), ("SX", "Study aid"), ("SH", None)]


@st.composite
def grant_ledgers(draw):
    # Made-up grant rows: codes without a form, two codes sharing a name, a null name,
    # rate ids with a trailing space or lower case, a kind without a name, null bounds.
    case_ids = sorted(draw(st.sets(st.integers(1, 5), min_size=1)))
    cases = [(c, draw(st.sampled_from(["SM", "SX", "SH", "ZZ"]))) for c in case_ids]
    periods = []
    for gid in range(1, draw(st.integers(1, 9)) + 1):
        start = draw(st.integers(200901, 200905))
        end = draw(st.one_of(st.none(), st.integers(200899, 200908)))
        periods.append((gid, draw(st.sampled_from(case_ids + [9])), start, end))
    ids = [p[0] for p in periods] + [99]
    rate_ids = [r for r, _, _ in GRANT_RATES] + ["Q2009"]
    links = draw(st.lists(st.tuples(st.sampled_from(ids), st.sampled_from(rate_ids)), min_size=3, max_size=14))
    return {
        "cases": cases,
        "support_forms": FORMS,
        "rates": GRANT_RATES,
        "rate_types": [("A", "Grant"), ("B", "Loan")],
        "grant_periods": periods,
        "grant_period_rates": links,
    }


def expected_grant_reports(rows):
    names = dict(rows["support_forms"])
    case_name = {c: names[code] for c, code in rows["cases"] if code in names}
    rates = {r: (kind, u) for r, kind, u in rows["rates"]}
    kinds = {k for k, _ in rows["rate_types"]}
    periods = {g: (c, s, e) for g, c, s, e in rows["grant_periods"]}
    lines = []
    for gid, rate in rows["grant_period_rates"]:
        if gid not in periods or rate not in rates or periods[gid][0] not in case_name:
            continue
        case, start, end = periods[gid]
        kind, u = rates[rate]
        amount = None if end is None or u is None else (end - start + 1) * u
        lines.append((case, case_name[case], start, end, rate, kind, amount))

    def sql_sum(values):
        values = [v for v in values if v is not None]
        return sum(values) if values else None

    by_case = defaultdict(list)
    for case, name, _s, _e, rate, kind, amount in lines:
        if rate.endswith("2009") and kind in kinds:
            by_case[(case, name)].append(amount)
    per_case = sorted((case, name, sql_sum(a)) for (case, name), a in by_case.items())
    grand = sum(a for _, _, a in per_case if a is not None)
    granted_by_case = [(c, n, a, grand) for c, n, a in per_case]
    by_period = defaultdict(list)
    for _case, name, start, end, _rate, _kind, amount in lines:
        by_period[(start, end, name)].append(amount)
    periods_report = sorted(
        ((s, e, n, sql_sum(a)) for (s, e, n), a in by_period.items()),
        key=lambda r: _nulls_first((r[2], r[0], r[1])),
    )
    return granted_by_case, periods_report


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=grant_ledgers())
def test_grant_reports_equal_plain_python(spark, rows):
    t = create_tables(spark, rows)
    by_case, periods = expected_grant_reports(rows)
    assert [tuple(r) for r in R.report_granted_by_case(t).collect()] == by_case
    assert [tuple(r) for r in R.report_granted_periods(t).collect()] == periods


def expected_paid_by_date(rows):
    cases = {c for c, _ in rows["cases"]}
    plan_case = dict(rows["payment_plans"])
    kind_name = dict(rows["rate_types"])
    rates = {r: (kind, u) for r, kind, u in rows["rates"]}
    periods = defaultdict(list)
    for ppid, pid, start, end in rows["payment_periods"]:
        periods[pid].append((ppid, start, end))
    links = defaultdict(list)
    for ppid, rate in rows["payment_period_rates"]:
        if rate in rates and rates[rate][0] in kind_name:
            links[ppid].append(rates[rate])
    items = defaultdict(list)
    for pid, plan, day, status in rows["payments"]:
        if status != "Utbetald" or day is None or plan_case.get(plan) not in cases:
            continue
        for ppid, start, end in periods[pid]:
            for kind, u in links[ppid]:
                items[(day, kind_name[kind])].append(None if end is None or u is None else (end - start + 1) * u)
    by_date = defaultdict(list)
    for (day, name), amounts in items.items():
        values = [a for a in amounts if a is not None]
        by_date[day].append((name, sum(values) if values else None))
    return [
        (day, sum(a for _, a in its if a is not None), sorted(its, key=_nulls_first))
        for day, its in sorted(by_date.items())
    ]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ledgers())
def test_paid_by_date_equals_plain_python(spark, rows):
    got = R.report_paid_by_date(create_tables(spark, rows)).collect()
    as_rows = [(r.pay_date, r.total, [(i.rate_type_name, i.amount) for i in r.items]) for r in got]
    assert as_rows == expected_paid_by_date(rows)
