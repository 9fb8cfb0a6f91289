"""Shared fixtures: one local Spark session and the table folders."""

from __future__ import annotations

import os

import pytest

from quoteflow.session import build_session, checkpoint_root


def data_dir(sf: str) -> str:
    """Folder of one scale of the stored tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="quoteflow-tests")
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")
