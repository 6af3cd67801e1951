"""Shared fixtures: one local SparkSession and the test table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tidemark.session import get_session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tidemark-test-")
    session = get_session(
        master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
              "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request):
    return data_dir(request.param)


@pytest.fixture
def sf001():
    return data_dir("sf0.01")
