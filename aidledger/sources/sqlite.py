"""Parallel ingest of a ledger table spread over many SQLite database files.

The reader runs on the executors, so every file must be reachable at its path
from every executor (a shared or mounted file system).  It works in two
distributed steps:

1. each file is opened read-only and its rowids, in order, are cut into splits
   of ``rows_per_split`` rows (a table without rowids is one split per file);
2. the splits are spread over tasks and each task reads its rowid range with
   ``sqlite3``, handing rows to Spark as Arrow batches.

Values are then cast to the declared schema by Spark: integers and text pass
through, dates stored as ``YYYY-MM-DD`` text become dates, and a value that does
not fit fails the job (ANSI casts).  Binary values of text columns are read as
UTF-8 and fail the job if they are not.
"""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLITS_SCHEMA = "path string, lo long, hi long, whole boolean"


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


def _rowid_ranges(con: sqlite3.Connection, table: str, rows: int) -> Iterator[tuple[int, int, bool]]:
    """First and last rowid of every ``rows`` rows in order; one whole split for a table without rowids."""
    name, after = _quote(table), None
    while True:
        later = "" if after is None else f"WHERE rowid > {after}"
        step = f"SELECT min(id), max(id) FROM (SELECT rowid AS id FROM {name} {later} ORDER BY rowid LIMIT {rows})"
        try:
            first, after = con.execute(step).fetchone()
        except sqlite3.OperationalError as error:
            if "no such column: rowid" not in str(error):
                raise
            yield 0, 0, True
            return
        if first is None:
            return
        yield first, after, False


def _splitter(table: str, rows_per_split: int):
    schema = pa.schema([("path", pa.string()), ("lo", pa.int64()), ("hi", pa.int64()), ("whole", pa.bool_())])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with _connect(path) as con:
                    ranges = _rowid_ranges(con, table, rows_per_split)
                    while some := list(islice(ranges, 10_000)):
                        rows = [{"path": path, "lo": lo, "hi": hi, "whole": whole} for lo, hi, whole in some]
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return split


def _raw_type(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return pa.int64()
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return pa.float64()
    return pa.string()


def _raw_spark_type(kind: T.DataType) -> str:
    if isinstance(kind, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return "bigint"
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return "double"
    return "string"


def _to_raw(value, kind: pa.DataType):
    if value is None:
        return None
    if kind == pa.string():
        return value.decode() if isinstance(value, bytes) else str(value)
    return value


def _to_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    """A column of SQLite values; only one that mixes texts with numbers is converted value by value."""
    try:
        return pa.array(values, type=kind)
    except (pa.ArrowInvalid, pa.ArrowTypeError):
        return pa.array([_to_raw(v, kind) for v in values], type=kind)


def _reader(table: str, schema: T.StructType, batch_rows: int):
    names = schema.fieldNames()
    kinds = [_raw_type(f.dataType) for f in schema.fields]
    arrow_schema = pa.schema([(n, k) for n, k in zip(names, kinds)])
    columns = ", ".join(_quote(n) for n in names)

    def flush(rows: list[tuple]) -> pa.RecordBatch:
        arrays = [_to_array(values, k) for values, k in zip(zip(*rows), kinds)]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, lo, hi, whole in zip(*(batch.column(c).to_pylist() for c in ("path", "lo", "hi", "whole"))):
                sql = f"SELECT {columns} FROM {_quote(table)}"
                args: tuple = ()
                if not whole:
                    sql += " WHERE rowid BETWEEN ? AND ?"
                    args = (lo, hi)
                with _connect(path) as con:
                    cursor = con.execute(sql, args)
                    while True:
                        rows = cursor.fetchmany(batch_rows)
                        if not rows:
                            break
                        yield flush(rows)

    return read


def sqlite_splits(spark: SparkSession, paths: DataFrame, table: str, rows_per_split: int = 200_000) -> DataFrame:
    """Rowid-range splits ``(path, lo, hi, whole)`` of ``table`` in each file of ``paths``."""
    return paths.select("path").mapInArrow(_splitter(table, rows_per_split), SPLITS_SCHEMA)


def read_sqlite(
    spark: SparkSession,
    paths: str | Sequence[str] | DataFrame,
    table: str,
    schema: T.StructType,
    rows_per_split: int = 200_000,
    tasks: int | None = None,
) -> DataFrame:
    """Rows of ``table`` from every SQLite file, cast to ``schema``.

    ``paths`` is a folder or glob (listed by Spark), a list of file paths, or a
    DataFrame with a ``path`` column.  ``tasks`` is the number of read tasks,
    by default the cluster's default parallelism.
    """
    if isinstance(paths, DataFrame):
        files = paths
    elif isinstance(paths, str):
        files = (
            spark.read.format("binaryFile").load(paths).select(F.regexp_replace("path", r"^file:", "").alias("path"))
        )
    else:
        files = spark.createDataFrame([(p,) for p in paths], "path string")
    splits = sqlite_splits(spark, files, table, rows_per_split)
    tasks = tasks or spark.sparkContext.defaultParallelism
    spread = splits.repartition(tasks, "path", "lo")
    raw_schema = ", ".join(f"{f.name} {_raw_spark_type(f.dataType)}" for f in schema.fields)
    raw = spread.mapInArrow(_reader(table, schema, 10_000), raw_schema)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
