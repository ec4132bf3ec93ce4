"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from presswork.session import build_session
    s = build_session("local[*]", shuffle_partitions=8, app_name="presswork-tests", driver_memory="4g")
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="presswork-tests-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from ``TEST_DATA_DIR``)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_folder(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def tiny_docs(spark):
    """Four made-up documents for the TF-IDF cases."""
    rows = [(1, "aa aa bb"), (2, "aa cc"), (3, "bb cc cc"), (4, "aa dd")]
    return spark.createDataFrame(rows, "story_id long, doc string")
