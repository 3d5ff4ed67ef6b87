"""Shared fixtures: one local Spark session and the test data folders.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    path = data_root / "odd"
    if not path.exists():
        path = data_root.parent / "odd"
    if not path.exists():
        pytest.skip("no odd-rows tables next to the test data")
    return str(path)


@pytest.fixture(scope="session")
def scratch() -> Path:
    """A fresh folder for this test run's outputs."""
    return Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


@pytest.fixture(scope="session")
def spark(scratch) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("opsledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Use the shared folder the session names; only a session without one gets a scratch folder.
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield session
    session.stop()
