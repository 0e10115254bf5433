"""The ten ledger tables: their declared schemas and a lazily loaded table set."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_STR = T.StringType()
_LONG = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "support_forms": _schema(("support_code", _STR), ("support_name", _STR)),
    "rate_types": _schema(("rate_type_code", _STR), ("rate_type_name", _STR)),
    "rates": _schema(("rate_id", _STR), ("rate_type_code", _STR), ("unit_amount", _LONG)),
    "cases": _schema(("case_id", _LONG), ("support_code", _STR)),
    "grant_periods": _schema(
        ("grant_period_id", _LONG),
        ("case_id", _LONG),
        ("period_start", _LONG),
        ("period_end", _LONG),
    ),
    "grant_period_rates": _schema(("grant_period_id", _LONG), ("rate_id", _STR)),
    "payment_plans": _schema(("plan_id", _LONG), ("case_id", _LONG)),
    "payments": _schema(
        ("payment_id", _LONG),
        ("plan_id", _LONG),
        ("pay_date", T.DateType()),
        ("status", _STR),
    ),
    "payment_periods": _schema(
        ("payment_period_id", _LONG),
        ("payment_id", _LONG),
        ("period_start", _LONG),
        ("period_end", _LONG),
    ),
    "payment_period_rates": _schema(("payment_period_id", _LONG), ("rate_id", _STR)),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

class Ledger(Mapping[str, DataFrame]):
    """The ten ledger tables as DataFrames, read on first use.

    ``Ledger.parquet(spark, root)`` reads ``<root>/<table>.parquet`` with the
    declared schema, so no schema inference job runs and Parquet scans see only
    the columns and filters each plan needs.  ``Ledger.of(frames)`` wraps
    DataFrames that already exist, such as test rows or a streaming source.
    """

    def __init__(self, loader, frames: Mapping[str, DataFrame] | None = None):
        self._loader = loader
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def parquet(cls, spark: SparkSession, root: str) -> Ledger:
        root = root.rstrip("/")

        def load(name: str) -> DataFrame:
            return spark.read.schema(SCHEMAS[name]).parquet(f"{root}/{name}.parquet")

        return cls(load)

    @classmethod
    def of(cls, frames: Mapping[str, DataFrame]) -> Ledger:
        def missing(name: str) -> DataFrame:
            raise KeyError(f"ledger table {name!r} was not given")

        return cls(missing, frames)

    def replace(self, **frames: DataFrame) -> Ledger:
        """A ledger with some tables swapped, e.g. a streaming ``payments``."""
        merged = {**self._frames, **frames}
        return Ledger(self._loader, merged)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown ledger table {name!r}")
        if name not in self._frames:
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def __iter__(self):
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)


def create_tables(spark: SparkSession, rows: Mapping[str, Iterable[tuple]]) -> Ledger:
    """A ledger built from Python rows in declared column order (empty if absent)."""
    frames = {
        name: spark.createDataFrame(list(rows.get(name, [])), SCHEMAS[name]) for name in TABLES
    }
    return Ledger.of(frames)
