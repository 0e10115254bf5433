"""Streaming jobs: batching, restarts and late rows do not change the final output."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from aidledger import streaming
from aidledger.model import SCHEMAS

from tests.oracle import assert_same_rows


def _split_table(spark, root: str, name: str, folder: str, parts: int) -> list[str]:
    """Write a table as ``parts`` Parquet files named ``<name>-<i>.parquet`` in ``folder``; returns their paths."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{root}/{name}.parquet")
    bucketed = df.withColumn("__b", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for i in range(parts):
        staging = f"{folder}/staging-{name}-{i}"
        bucketed.where(F.col("__b") == i).drop("__b").coalesce(1).write.parquet(staging)
        part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        paths.append((f"{staging}/{part}", f"{folder}/source/{name}-{i}.parquet"))
    return paths


def _land(pairs) -> None:
    """Move staged files into the source folder, as new files arriving."""
    os.makedirs(os.path.dirname(pairs[0][1]), exist_ok=True)
    for staged, target in pairs:
        os.replace(staged, target)


JOBS = [
    (streaming.stream_paid_by_date, "payments", streaming.STREAM_PAID_BY_DATE_SQL),
    (streaming.stream_payment_totals_by_case, "payments", streaming.STREAM_PAYMENT_TOTALS_BY_CASE_SQL),
    (streaming.stream_granted_by_case, "grant_period_rates", streaming.STREAM_GRANTED_BY_CASE_SQL),
    (streaming.stream_granted_periods, "grant_periods", streaming.STREAM_GRANTED_PERIODS_SQL),
]


@pytest.mark.parametrize("job,table,sql", JOBS, ids=[j.__name__ for j, _, _ in JOBS])
def test_restart_loses_and_repeats_nothing(spark, data_dir, scratch, job, table, sql):
    root = f"{data_dir}/odd"
    pairs = _split_table(spark, root, table, scratch, 4)
    output, checkpoint, source = f"{scratch}/out", f"{scratch}/ckpt", f"{scratch}/source"
    _land(pairs[:2])
    first = job(spark, root, output=output, checkpoint=checkpoint, source=source, files_per_batch=1)
    assert first.count() > 0
    # A rerun with no new files changes nothing.
    job(spark, root, output=output, checkpoint=checkpoint, source=source, files_per_batch=1)
    _land(pairs[2:])
    final = job(spark, root, output=output, checkpoint=checkpoint, source=source, files_per_batch=1)
    assert_same_rows(final, root, sql)


def test_replayed_batch_replaces_its_own_output(spark, scratch):
    from aidledger.streaming.upsert import read_upserts, upsert_writer
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    write = upsert_writer(f"{scratch}/t")
    write(spark.createDataFrame([(1, 10), (2, 20)], schema), 0)
    write(spark.createDataFrame([(2, 25)], schema), 1)
    write(spark.createDataFrame([(2, 25)], schema), 1)
    write(spark.createDataFrame([(3, 30)], schema), 2)
    got = sorted(tuple(r) for r in read_upserts(spark, f"{scratch}/t", schema, ["k"]).collect())
    assert got == [(1, 10), (2, 25), (3, 30)]


def test_table_stored_as_a_folder_of_parts_streams_whole(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    payments = spark.read.schema(SCHEMAS["payments"]).parquet(f"{root}/payments.parquet")
    payments.repartition(5).write.parquet(f"{scratch}/source/payments.parquet")
    final = streaming.stream_paid_by_date(spark, root, source=f"{scratch}/source")
    assert_same_rows(final, root, streaming.STREAM_PAID_BY_DATE_SQL)
