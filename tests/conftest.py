"""Shared fixtures: one local Spark session and the sample table folders.

The folder holding the sample scales (sf0.001, sf0.01, sf0.1) and the odd
tables comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tallyframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyframe-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def tiny() -> str:
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(DATA_DIR, "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tallyframe-test-")
