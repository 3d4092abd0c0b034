"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os

import pytest

from quarry.session import local_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_folder(scale: str) -> str:
    """Folder of the Parquet tables at one scale, such as ``sf0.01``."""
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app_name="quarry-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_folder("sf0.001")
