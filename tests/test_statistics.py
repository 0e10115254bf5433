"""Level totals, durations and distinct cases over spans, against plain Python; all odd rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from aidledger.model import create_tables
from aidledger.plans import statistics

from tests.ledger_rows import rows
from tests.oracle import duckdb_rows


def test_an_empty_ledger_has_a_grand_total_only(spark):
    t = create_tables(spark, {})
    assert [tuple(r) for r in statistics.totals_by_level(t).collect()] == [("total", None, None, None, 0, 0)]
    assert statistics.durations(t, 201026).count() == 0


def test_each_level_adds_up_to_the_total(spark):
    found = defaultdict(int)
    for r in statistics.totals_by_level(create_tables(spark, rows())).collect():
        found[r.level] += r.amount
    # Granted: 20 weeks at 600 and 1300, 10 at 700, 4 at 600, 20 at 600; case 18 has no form of support.
    assert len(found) == 8 and set(found.values()) == {20 * 1900 + 10 * 700 + 4 * 600 + 20 * 600}


def test_durations_equal_a_plain_estimate(spark):
    make = random.Random(3)
    cases = [(c, make.choice(["A", "B", "C", "?"])) for c in range(80)]
    names = {"A": "one name", "B": "one name", "C": None}
    periods = []
    for i in range(300):
        start = make.choice([2009, 2010]) * 100 + make.randint(1, 52)
        periods.append((i, make.randint(0, 85), start, make.choice([None, start + make.randint(-1, 60)])))
    periods = [p for p in periods if p[3] is None or 1 <= p[3] % 100 <= 52]
    t = create_tables(spark, rows(cases=cases, support_forms=list(names.items()), grant_periods=periods))
    got = {(r.support_name, r.weeks): (r.at_risk, r.ended, r.surviving) for r in statistics.durations(t, 201026).collect()}

    def index(week):
        return week // 100 * 52 + week % 100

    weeks = defaultdict(set)
    for _, case, start, end in periods:
        weeks[case].update(range(index(start), index(end) + 1) if end else ())
    lasted, now = defaultdict(list), index(201026)
    for case, code in cases:
        for first in sorted(w for w in weeks[case] if w - 1 not in weeks[case] and w <= now and code in names):
            last = next(w for w in range(first, first + 999) if w + 1 not in weeks[case])
            lasted[names[code]].append((min(last, now) - first + 1, last <= now))
    expected = {}
    for name, spells in lasted.items():
        surviving = 1.0
        for n in sorted({n for n, ended in spells if ended}):
            at_risk, ended = sum(m >= n for m, _ in spells), spells.count((n, True))
            surviving *= 1 - ended / at_risk
            expected[name, n] = (at_risk, ended, pytest.approx(surviving))
    assert len(got) > 10 and got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_cases_within_five_percent_over_any_span(spark, data_dir, scratch, folder):
    root = f"{data_dir}/{folder}"
    paid = duckdb_rows(
        root,
        """SELECT DISTINCT pay_date, case_id FROM payments JOIN payment_plans USING (plan_id) JOIN cases USING (case_id)
        WHERE pay_date IS NOT NULL""",
    )

    def exact(first, last):
        return len({case for day, case in paid if first <= day <= last})

    found = statistics.approx_distinct_cases_by_span(spark, root, f"{scratch}/sketches").collect()
    assert {r.month for r in found} == {day.replace(day=1) for day, _ in paid}
    for r in found:
        first = r.month.replace(year=r.month.year - 1, month=r.month.month + 1) if r.month.month < 12 else r.month.replace(month=1)
        last = (r.month + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
        assert r.cases == pytest.approx(exact(first, last), rel=0.05)

    spans = [(dt.date(2006, 3, 7), dt.date(2009, 9, 25)), (dt.date(2009, 9, 25), dt.date(2009, 9, 25)), (dt.date(1950, 1, 1),) * 2]
    asked = spark.createDataFrame(spans, "first_day date, last_day date")
    stored = spark.read.parquet(f"{scratch}/sketches")
    answers = {(r.first_day, r.last_day): r.cases for r in statistics.distinct_cases(stored, asked).collect()}
    assert answers == {s: pytest.approx(exact(*s), rel=0.05) for s in spans[:2]}
