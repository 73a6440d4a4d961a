"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from landfall.session import build_session
from landfall.sources.database import embedded_database
from landfall.sources.landing import LandingZone
from landfall.sources.tables import VersionedTable
from landfall.workspace import scratch_scope
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session that retries failed tasks once and uses a non-UTC time zone, which must not affect results."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def own_scratch():
    """Clean up scratch directories after each test."""
    with scratch_scope():
        yield


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Path to the sample tables with the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sf0.001, sf0.01 and sf0.1 tables",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def zone(spark, tmp_path) -> LandingZone:
    """An empty landing zone whose root path contains a space."""
    return LandingZone(spark, str(tmp_path / "the store"))


@pytest.fixture
def database(spark):
    """An empty database schema."""
    with embedded_database(spark) as db:
        yield db


@pytest.fixture
def new_table(spark, tmp_path):
    """A factory that opens a versioned table by name in the test's temporary directory."""
    return lambda name: VersionedTable(spark, str(tmp_path / name))


@pytest.fixture(scope="session")
def odd_dir(data_dir, tmp_path_factory) -> str:
    """Path to tables like those in `data_dir`, filled with randomly sampled edge-case values."""
    return write_edge_case_tables(
        data_dir, tmp_path_factory.mktemp("odd-tables"), seed=0
    )
