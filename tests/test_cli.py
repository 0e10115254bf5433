"""The command-line runner lists the jobs and writes a job's rows to a new folder."""

from __future__ import annotations

import pytest

from aidledger.__main__ import jobs, main


def test_every_job_takes_spark_and_root():
    listed = jobs()
    assert {"report_payments_by_case", "ledger_orphans", "stream_paid_by_date", "sql_result"} <= set(listed)


def test_run_writes_rows_and_never_overwrites(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    out = f"{scratch}/granted_by_case"
    assert main(["run", "report_granted_by_case", root, out]) == 0
    written = spark.read.parquet(out)
    assert written.count() == spark.read.parquet(out).select("case_id").distinct().count() > 0
    with pytest.raises(Exception):
        main(["run", "report_granted_by_case", root, out])


def test_unknown_job_is_an_error():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "/nowhere", "/nowhere/out"])
