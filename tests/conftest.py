"""Shared fixtures for a local Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import write_tables
from textsignal.core.joins import BROADCAST_SETTING
from textsignal.core.session import build_session, session_settings


@pytest.fixture(scope="session")
def spark():
    """Create a session with a large UTC offset, as results must not depend on its time zone."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "8",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory):
    """Return a directory of the sample tables with ``EDGE_CASE_ROWS`` appended."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS, base=data_root / "sf0.01"
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins so that every lookup uses the large-table code path."""
    with session_settings(spark, {BROADCAST_SETTING: "-1"}):
        yield
