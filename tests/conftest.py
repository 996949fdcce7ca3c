"""Shared fixtures: a local Spark session, the test tables and a DuckDB connection.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from rowcompare import duck_for

os.environ["TZ"] = "UTC"
time.tzset()


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    from cardpulse.session import build_session
    session = build_session(
        "cardpulse-tests", master="local[4]", shuffle_partitions=8,
        extra={"spark.ui.enabled": "false", "spark.sql.execution.arrow.pyspark.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cardpulse-tests-"))
    yield session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def many_tables() -> str:
    return data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    return data_dir("odd")




@pytest.fixture(scope="session")
def duck(tables):
    return duck_for(tables)
