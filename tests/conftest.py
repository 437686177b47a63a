"""Shared fixtures: one local Spark session and the test-data folders.

The folder that holds the sf0.001, sf0.01, sf0.1 and odd snapshots comes from
the TEST_DATA_DIR environment variable."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="vatlens-test-checkpoints-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("vatlens-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="vatlens-test-warehouse-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="vatlens-test-")
