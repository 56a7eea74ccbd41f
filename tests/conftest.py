"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import sys
import tempfile
import time

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from tripwright.session import build_session, checkpoint_dir

    session = build_session("local[4]", "tripwright-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(session, tempfile.mkdtemp(prefix="tripwright-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path
