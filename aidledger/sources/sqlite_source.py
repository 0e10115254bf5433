"""SQLite files as a Spark data source: query them in place, without loading them first.

    register_sqlite(spark)
    payments = spark.read.format("sqlite").schema("payment_id long, pay_date date, status string")
    payments.option("table", "payments").load("/data/ledgers/*.sqlite").where("status = 'Utbetald'")

Only the columns of the schema are read.  Comparisons in ``where`` are handed to
SQLite, so that other rows never leave the files.  Each file is one task, or
``splits`` tasks that share its rowids.  The files must be mounted at the same path
on the driver and all executors.  ``read_sqlite`` loads whole tables.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, Filter, InputPartition

from aidledger.sources.sqlite import _connect, _quote, _raw_type, _to_raw

BATCH_ROWS = 10_000
COMPARISONS = {
    ds.EqualTo: "=",
    ds.GreaterThan: ">",
    ds.GreaterThanOrEqual: ">=",
    ds.LessThan: "<",
    ds.LessThanOrEqual: "<=",
}
ARROW_TYPES = {
    T.LongType: pa.int64(),
    T.IntegerType: pa.int32(),
    T.ShortType: pa.int16(),
    T.DoubleType: pa.float64(),
    T.FloatType: pa.float32(),
    T.DateType: pa.date32(),
    T.StringType: pa.string(),
}


@dataclass
class FilePart(InputPartition):
    """A file, or its rows from one rowid to another."""

    path: str
    first: int | None = None
    last: int | None = None


def condition(pushed: Filter, schema: T.StructType) -> tuple[str, list[Any]] | None:
    """A filter as SQLite text and its values, or None if Spark has to decide."""
    names = getattr(pushed, "attribute", ())
    if len(names) != 1 or names[0] not in schema.names:
        return None
    column, kind = _quote(names[0]), schema[names[0]].dataType
    if isinstance(pushed, ds.IsNull):
        return f"{column} IS NULL", []
    if isinstance(pushed, ds.IsNotNull):
        return f"{column} IS NOT NULL", []
    if isinstance(kind, (T.StringType, T.DateType)):
        column = f"CAST({column} AS TEXT) COLLATE BINARY"  # stored numbers and bytes compare by their text, as in Spark
    elif not isinstance(kind, T.IntegralType):
        return None
    if isinstance(pushed, ds.In):
        text, values = f"{column} IN ({', '.join('?' for _ in pushed.value)})", list(pushed.value)
    elif type(pushed) in COMPARISONS:
        text, values = f"{column} {COMPARISONS[type(pushed)]} ?", [pushed.value]
    else:
        return None
    return text, [v.isoformat() if isinstance(v, dt.date) else v for v in values]


class SqliteReader(DataSourceReader):
    """Reads the rows and columns asked for from every file."""

    def __init__(self, schema: T.StructType, options: dict[str, str]):
        self.schema = schema
        self.path = options["path"].removeprefix("file:")
        self.table = options["table"]
        self.splits = int(options.get("splits", 1))
        self.conditions: list[str] = []
        self.values: list[Any] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for pushed in filters:
            found = condition(pushed, self.schema)
            if found:
                self.conditions.append(found[0])
                self.values += found[1]
            else:
                yield pushed

    def partitions(self) -> list[FilePart]:
        pattern = os.path.join(self.path, "*") if os.path.isdir(self.path) else self.path
        files = sorted(f for f in glob.glob(pattern) if os.path.isfile(f))
        return [part for f in files for part in self._parts(f)]

    def _parts(self, path: str) -> Iterator[FilePart]:
        if self.splits == 1:
            yield FilePart(path)
            return
        with _connect(path) as con:
            first, last = con.execute(f"SELECT min(rowid), max(rowid) FROM {_quote(self.table)}").fetchone()
        if first is not None:
            step = (last - first) // self.splits + 1
            for start in range(first, last + 1, step):
                yield FilePart(path, start, min(start + step - 1, last))

    def read(self, partition: FilePart) -> Iterator[pa.RecordBatch]:
        conditions, values = list(self.conditions), list(self.values)
        if partition.first is not None:
            conditions.append("rowid BETWEEN ? AND ?")
            values += [partition.first, partition.last]
        columns = ", ".join(map(_quote, self.schema.names)) or "1"
        where = f" WHERE {' AND '.join(conditions)}" if conditions else ""
        with _connect(partition.path) as con:
            rows = con.execute(f"SELECT {columns} FROM {_quote(self.table)}{where}", values)
            while some := rows.fetchmany(BATCH_ROWS):
                arrays = []
                for field, cells in zip(self.schema, zip(*some)):
                    raw = _raw_type(field.dataType)
                    arrays.append(pa.array([_to_raw(v, raw) for v in cells], raw).cast(ARROW_TYPES[type(field.dataType)]))
                yield pa.RecordBatch.from_arrays(arrays, names=self.schema.names)


class SqliteSource(DataSource):
    """``format("sqlite")``: one table of many SQLite files; the schema names the columns to read."""

    @classmethod
    def name(cls) -> str:
        return "sqlite"

    def reader(self, schema: T.StructType) -> SqliteReader:
        unknown = [f.name for f in schema if type(f.dataType) not in ARROW_TYPES]
        if unknown:
            raise ValueError(f"columns of a type that SQLite files cannot give: {', '.join(unknown)}")
        return SqliteReader(schema, dict(self.options))


def register_sqlite(spark: SparkSession) -> None:
    """Make ``format("sqlite")`` known to a session, and let Spark hand its filters to Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(SqliteSource)
