"""Shared fixtures: one local Spark session and the test tables folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from quaywise.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="quaywise-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quaywise-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")
