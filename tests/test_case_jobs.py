"""Per-case jobs on the hand-made ledger, checked against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

from aidledger.model import create_tables
from aidledger.plans import granted, paid

from tests.ledger_rows import ROWS, rows

D = dt.date

# Odd rows, made up for the test: a resent payment, a payment without a date,
# one dated twenty years off, and a case paid on a single date.
ODD_PAYMENTS = ROWS["payments"] + [
    (2, 100, D(2009, 2, 25), "Utbetald"),
    (10, 101, None, "Utbetald"),
    (11, 101, D(2029, 1, 25), "Planerad"),
]


def _write(spark, folder, table_rows):
    t = create_tables(spark, table_rows)
    for name in t:
        t[name].write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def _expected_gaps(table_rows):
    cases = {c for c, _ in table_rows["cases"]}
    plan_case = dict(table_rows["payment_plans"])
    dates = defaultdict(set)
    for _pid, plan, day, _status in table_rows["payments"]:
        case = plan_case.get(plan)
        if day is not None and case in cases:
            dates[case].add(day)
    out = {}
    for case, days in dates.items():
        ordered = sorted(days)
        gaps = [(b - a).days for a, b in zip(ordered, ordered[1:])]
        out[case] = (len(ordered), ordered[0], ordered[-1], max(gaps) if gaps else None)
    return out


def test_case_payment_gaps(spark, scratch):
    table_rows = rows(payments=ODD_PAYMENTS)
    root = _write(spark, scratch, table_rows)
    got = {
        r.case_id: (r.pay_dates, r.first_date, r.last_date, r.longest_gap_days)
        for r in paid.case_payment_gaps(spark, root).collect()
    }
    assert got == _expected_gaps(table_rows)
    assert got[15][3] == 28 and got[17] == (1, D(2009, 1, 25), D(2009, 1, 25), None)


def _rate_year(rate_id):
    return int(rate_id[-4:]) if re.fullmatch(r"[0-9]{4}", rate_id[-4:]) else None


def _expected_weeks(table_rows):
    cases = {c for c, _ in table_rows["cases"]}
    forms = {code for code, _ in table_rows["support_forms"]}
    case_has_form = {c for c, code in table_rows["cases"] if code in forms}
    kinds = {code for code, _ in table_rows["rate_types"]}
    rates = {r: code for r, code, _ in table_rows["rates"] if code in kinds and _rate_year(r) is not None}
    weeks = defaultdict(lambda: [0, 0])
    periods = {g: (c, s, e) for g, c, s, e in table_rows["grant_periods"]}
    for g, rate in table_rows["grant_period_rates"]:
        if g in periods and rate in rates and periods[g][0] in case_has_form:
            case, start, end = periods[g]
            weeks[(case, _rate_year(rate), rates[rate])][0] += end - start + 1
    plan_case = dict(table_rows["payment_plans"])
    paid_periods = defaultdict(list)
    for pp, pay, start, end in table_rows["payment_periods"]:
        paid_periods[pay].append((pp, start, end))
    links = defaultdict(list)
    for pp, rate in table_rows["payment_period_rates"]:
        links[pp].append(rate)
    for pay, plan, _day, status in table_rows["payments"]:
        case = plan_case.get(plan)
        if status != "Utbetald" or case not in cases:
            continue
        for pp, start, end in paid_periods[pay]:
            for rate in links[pp]:
                if rate in rates:
                    weeks[(case, _rate_year(rate), rates[rate])][1] += end - start + 1
    return {k: (g, p, p - g) for k, (g, p) in weeks.items()}


def test_weeks_granted_vs_paid_by_year(spark, scratch):
    table_rows = rows(payments=ODD_PAYMENTS)
    root = _write(spark, scratch, table_rows)
    got = {
        (r.case_id, r.rate_year, r.rate_type_code): (r.granted_weeks, r.paid_weeks, r.excess_weeks)
        for r in granted.weeks_granted_vs_paid_by_year(spark, root).collect()
    }
    assert got == _expected_weeks(table_rows)
    # Case 14: payment 1 pays 4 weeks; payment 2 (4 weeks) was sent twice and counts twice.
    assert got[(14, 2009, "G")] == (20, 4 + 2 * 4, 12 - 20)


def test_overlapping_grant_periods(spark, scratch):
    from aidledger.plans import quality

    # Made-up periods for the test: overlaps, a shared start week, a reversed and an open period.
    periods = ROWS["grant_periods"] + [
        (6, 14, 200910, 200915),
        (7, 14, 200904, 200906),
        (8, 16, 200930, 200920),
        (9, 16, 200925, None),
        (10, 16, 200925, 200926),
        (11, 99, 200904, 200950),
        (12, 99, 200905, 200906),
    ]
    table_rows = rows(grant_periods=periods)
    root = _write(spark, scratch, table_rows)
    got = {
        (r.case_id, r.grant_period_id): (r.covered_until, r.same_start_periods)
        for r in quality.overlapping_grant_periods(spark, root).collect()
    }
    cases = {c for c, _ in table_rows["cases"]}
    expected = {}
    for pid, case, start, end in periods:
        if case not in cases:
            continue
        same_case = [(s, e) for p2, c2, s, e in periods if c2 == case]
        ends = [e for s, e in same_case if s < start and e is not None]
        covered = max(ends) if ends else None
        same = sum(1 for s, _ in same_case if s == start)
        if (covered is not None and covered >= start) or same >= 2:
            expected[(case, pid)] = (covered, same)
    assert got == expected
    assert (14, 6) in got and (16, 10) in got and (16, 9) in got and not any(c == 99 for c, _ in got)
