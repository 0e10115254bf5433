"""Payments matched with grants against a plain Python loop over both, oldest first; all amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from aidledger.model import create_tables
from aidledger.plans import allocation

MAKE = random.Random(11)


def ledger_rows() -> dict[str, list[tuple]]:
    """Case 1 holds half of all periods; case 3 has grants only, case 4 payments only; some lines have no positive amount."""
    rates = [("A2009", "A", 100), ("B2009", "A", 7), ("Z2009", "A", 0), ("M2009", "A", -5), ("N2009", "A", None)]
    rows = defaultdict(list, rates=rates, support_forms=[("S", None)], cases=[(c, "S") for c in range(1, 7)])
    for i in range(200):
        case = 1 if i % 2 else MAKE.choice([2, 3, 5, 6, 9])
        start = MAKE.randint(200901, 200910)
        rows["grant_periods"].append((i, case, start, MAKE.choice([start + MAKE.randint(-1, 9), None])))
        rows["grant_period_rates"] += [(i, MAKE.choice(rates)[0]) for _ in range(MAKE.randint(0, 3))]
        rows["payment_plans"].append((i, 1 if i % 2 else MAKE.choice([2, 4, 5, 6, 9])))
        day = MAKE.choice([None, dt.date(2009, 1, MAKE.randint(1, 5))])
        rows["payments"] += [(i, i, day, MAKE.choice(["Utbetald", "Utbetald", "Planerad"]))] * MAKE.choice([1, 1, 1, 2])
        rows["payment_periods"].append((i, i, start, start + MAKE.randint(0, 9)))
        rows["payment_period_rates"] += [(i, MAKE.choice(rates)[0]) for _ in range(MAKE.randint(0, 3))]
    return rows


def expected(rows: dict[str, list[tuple]]) -> list[tuple]:
    rate = {r: amount for r, _, amount in rows["rates"]}
    known = {c for c, _ in rows["cases"]}

    def sums(periods, links):
        bounds = {p[0]: (p[1], p[2], p[3]) for p in periods}
        found = defaultdict(int)
        for period, link in links:
            owner, start, end = bounds[period]
            amount = 0 if end is None or rate[link] is None else (end - start + 1) * rate[link]
            found[period, owner] += max(amount, 0)
        return found

    grants, payments = defaultdict(list), defaultdict(list)
    starts = {g[0]: g[2] for g in rows["grant_periods"]}
    for (grant, case), amount in sums(rows["grant_periods"], rows["grant_period_rates"]).items():
        if amount and case in known:
            grants[case].append((starts[grant], grant, amount))
    plans, paid = dict(rows["payment_plans"]), defaultdict(int)
    for (_, payment), amount in sums(rows["payment_periods"], rows["payment_period_rates"]).items():
        paid[payment] += amount
    for payment, plan, day, status in set(rows["payments"]):
        amount = paid[payment] * rows["payments"].count((payment, plan, day, status))
        if amount and status == "Utbetald" and plans[plan] in known:
            payments[plans[plan]].append((day or dt.date.max, payment, amount))

    found = []
    for case in known:
        open_grants, left = sorted(grants[case]), sorted(payments[case])
        while open_grants or left:
            share = min([x[0][2] for x in (open_grants, left) if x])
            found.append((case, open_grants[0][1] if open_grants else None, left[0][1] if left else None, share))
            for items in (open_grants, left):
                if items:
                    first = items.pop(0)
                    if first[2] > share:
                        items.insert(0, (*first[:2], first[2] - share))
    return sorted(found, key=repr)


@pytest.mark.parametrize("stretch", [1, 500, 1 << 24])
def test_allocation_equals_a_plain_loop(spark, monkeypatch, stretch):
    monkeypatch.setattr(allocation, "STRETCH", stretch)
    rows = ledger_rows()
    found = allocation.allocated(create_tables(spark, rows))
    assert sorted((tuple(r) for r in found.collect()), key=repr) == expected(rows)


def test_empty_ledger(spark):
    assert allocation.allocated(create_tables(spark, {})).count() == 0
