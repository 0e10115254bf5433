"""Approximate aggregates stay within 5% of the exact values."""

from __future__ import annotations

import pytest

from aidledger.plans import paid
from tests.oracle import duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_cases_by_date_within_five_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {r.pay_date: r.cases for r in paid.approx_distinct_cases_by_date(spark, root).collect()}
    exact = dict(duckdb_rows(root, paid.APPROX_DISTINCT_CASES_BY_DATE_SQL))
    assert got.keys() == exact.keys()
    worst = max(abs(got[k] - exact[k]) / exact[k] for k in exact)
    assert worst <= 0.05


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_line_amount_quantiles_within_five_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {r.rate_type_name: (r.lines, r.p50, r.p90) for r in paid.approx_line_amount_quantiles(spark, root).collect()}
    exact = {r[0]: r[1:] for r in duckdb_rows(root, paid.APPROX_LINE_AMOUNT_QUANTILES_SQL)}
    assert got.keys() == exact.keys()
    for name, (lines, p50, p90) in exact.items():
        assert got[name][0] == lines
        assert abs(got[name][1] - p50) <= 0.05 * abs(p50)
        assert abs(got[name][2] - p90) <= 0.05 * abs(p90)
