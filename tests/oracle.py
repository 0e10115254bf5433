"""Compare a DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import decimal

import duckdb

from aidledger.model import TABLES


def normalise(value):
    """Rows and nested values as plain comparable tuples."""
    if hasattr(value, "asDict"):
        return tuple((k, normalise(v)) for k, v in value.asDict().items())
    if isinstance(value, dict):
        return tuple((k, normalise(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return int(value)
    return value


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return [normalise(tuple(r)) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, root: str, sql: str, ordered: bool = False) -> None:
    """The DataFrame's rows equal the SQL's, as a multiset or (``ordered``) as a list."""
    got = [normalise(tuple(r)) for r in df.collect()]
    expected = duckdb_rows(root, sql)
    if not ordered:
        got, expected = sorted(got, key=repr), sorted(expected, key=repr)
    if got != expected:
        only_got = [r for r in got if r not in expected][:5]
        only_expected = [r for r in expected if r not in got][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; only in result: {only_got}; "
            f"only expected: {only_expected}"
        )
