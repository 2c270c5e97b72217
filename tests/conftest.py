"""Shared fixtures: one local session, the test-data folder and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import pytest

from site_census.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[8]", app_name="site_census_tests", checkpoint_dir=scratch + "/shared")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]
