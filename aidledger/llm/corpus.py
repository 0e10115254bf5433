"""Helpers the corpus operators share: table reading, written steps and per-batch text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidledger.session import run_folder

# Rows, of 64 bits each, in the table that tells which keys may have a match.
MASKS = 1 << 20


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that lost executors cost no rerun."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def possibly_in(rows: DataFrame, wanted: DataFrame, by: Sequence[str]) -> DataFrame:
    """The ``rows`` whose columns ``by`` may have a match in ``wanted``: all that have one, and few others.

    A join of two large tables shuffles every row, also those without a match.
    Here each wanted key sets a bit in a table of bounded size that every task
    gets, so rows with long texts can be left out before they are shuffled.
    """
    hashed = F.xxhash64(*by)
    place = hashed.bitwiseAND(MASKS - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(hashed, 58).cast("int"))
    masks = wanted.select(place.alias("__place"), bit.alias("__bit")).groupBy("__place").agg(F.bit_or("__bit").alias("__bits"))
    return rows.join(F.broadcast(masks), (place == F.col("__place")) & (F.col("__bits").bitwiseAND(bit) != 0), "left_semi")


def keeping_columns(docs: DataFrame, used: Sequence[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``work`` keeps of ``docs``, with their columns as they were.

    ``work`` sees the columns ``used`` under their names and all others under
    names of no meaning, which the columns it adds cannot clash with.
    """
    aside = {c: f"__column_{i}" for i, c in enumerate(docs.columns) if c not in used}
    found = work(docs.withColumnsRenamed(aside))
    return found.select(*[F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns])


def with_text_columns(
    df: DataFrame,
    text: str,
    fields: list[T.StructField],
    start: Callable[[], Callable[[list[str]], list[list]]],
    keep_text: bool = True,
) -> DataFrame:
    """``df`` plus the columns ``fields``, computed from the column ``text`` batch by batch.

    ``start`` runs once per task and returns the function that turns a list of
    texts (null given as an empty text) into one list of values per field.
    Columns of ``df`` that carry a new column's name are replaced.  Without
    ``keep_text`` the texts are not sent back from the Python workers.
    """
    names = [f.name for f in fields]
    kept = [c for c in df.columns if c not in names or c == text]
    source = df.select(*[F.col(f"`{c}`") for c in kept])
    dropped = [*names] if keep_text else [*names, text]
    schema = T.StructType([f for f in source.schema.fields if f.name not in dropped] + fields)
    types = [arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            for rows in byte_slices(column):
                texts = [x or "" for x in column.slice(rows.start, len(rows)).to_pylist()]
                values = work(texts)
                old = [
                    (n, batch.column(i).slice(rows.start, len(rows)))
                    for i, n in enumerate(batch.schema.names)
                    if n not in dropped
                ]
                new = [(n, pa.array(v, kind)) for n, v, kind in zip(names, values, types)]
                yield pa.RecordBatch.from_arrays([a for _, a in old + new], names=[n for n, _ in old + new])

    return source.mapInArrow(run, schema)


def byte_slices(column: pa.Array, most: int = 8 << 20) -> Iterator[range]:
    """Row ranges of a text column that hold about ``most`` bytes each; a longer text stands alone."""
    sizes = pa.compute.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    start = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > most:
            yield range(start, i)
            start, held = i, 0
        held += int(size) + 1
    if start < len(sizes):
        yield range(start, len(sizes))


def arrow_type(kind: T.DataType) -> pa.DataType:
    """The Arrow type of the Spark types that the operators return."""
    simple = {
        T.LongType(): pa.int64(),
        T.IntegerType(): pa.int32(),
        T.StringType(): pa.string(),
        T.DoubleType(): pa.float64(),
        T.BooleanType(): pa.bool_(),
        T.BinaryType(): pa.binary(),
    }
    if isinstance(kind, T.ArrayType):
        return pa.list_(arrow_type(kind.elementType))
    if isinstance(kind, T.StructType):
        return pa.struct([(f.name, arrow_type(f.dataType)) for f in kind.fields])
    return simple[kind]
