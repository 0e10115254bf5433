"""An upserted output table for streaming aggregates.

Each micro-batch's changed rows are written to the partition named by the
batch id.  Writing a batch again after a restart replaces that partition, so a
replayed batch is idempotent.  Reading the table keeps, per key, the row of the
latest batch: that is the table after all upserts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


def upsert_writer(path: str, finish: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that upserts each batch's rows into ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = finish(batch) if finish is not None else batch
        (
            rows.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(path)
        )

    return write


def read_upserts(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The current rows of an upserted table: the latest batch's row per key."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    rows = spark.read.schema(full).parquet(path)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("__row"))
    return latest.select(*keys, *[F.col("__row")[v].alias(v) for v in values]).select(*schema.fieldNames())
