"""Shared fixtures: a local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
# Python workers of the local session import the library from this checkout.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, os.environ.get("PYTHONPATH", "")) if p)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from aidledger.session import configure

    builder = (
        SparkSession.builder.master("local[*]")
        .appName("aidledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
    )
    session = configure(builder).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (and odd), from TEST_DATA_DIR."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return value.rstrip("/")


@pytest.fixture()
def scratch() -> str:
    """A new scratch folder for one test."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
