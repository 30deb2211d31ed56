"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tests import chain
from tillcast.session import build_session

SPARK_CONF = {
    "spark.master": "local[4]",
    "spark.driver.memory": "4g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "4",
    # Use a zone with DST and a large UTC offset to expose dependence on the session time zone.
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("tillcast tests", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the smallest sample dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a small retail dataset of edge cases and malformed inputs, and return its directory."""
    return chain.write_tables(
        tmp_path_factory.mktemp("awkward"), chain.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write all four input tables with no rows and return their directory."""
    return chain.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(chain.SCHEMAS, [])
    )


@pytest.fixture
def out(tmp_path):
    """Return a per-test output directory path."""
    return str(tmp_path / "out")
