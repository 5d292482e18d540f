"""Shared fixtures: one local Spark session, the test-data folder and a scratch root."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from creditguard.config import AS_OF_VARIABLE
from creditguard.session import build_session

# The test tables end on this day, and so do the reports that the reference SQL states.
os.environ.setdefault(AS_OF_VARIABLE, "2026-06-30T12:00:00")


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="creditguard-tests-")
    session = build_session("local[8]", app_name="creditguard-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
