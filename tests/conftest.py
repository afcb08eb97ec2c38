"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from caseclock.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="caseclock-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_folder() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return str(data_dir() / "sf0.01")
