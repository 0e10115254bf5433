"""Writing job outputs as Parquet tables and reading them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from aidledger.session import run_folder


def output_folder(spark: SparkSession, name: str, output: str | None) -> str:
    """``output`` if given, else a new folder for ``name`` under the shared folder."""
    return output if output else run_folder(spark, name)


def write_table(
    df: DataFrame,
    name: str,
    output: str | None = None,
    order: Sequence[Column | str] = (),
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back; a table that exists already is an error.

    ``order`` sorts the rows read back, so an ordered report stays ordered.
    """
    spark = df.sparkSession
    path = output_folder(spark, name, output)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    back = spark.read.schema(df.schema).parquet(path)
    if order:
        back = back.orderBy(*order)
    return back
