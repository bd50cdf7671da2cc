"""Shared fixtures for the Spark session and test data directories."""

import pytest

from epipanel.session import build_session
from epipanel.sources.catalog import SCHEMAS
from tests import awkward_tables
from tests.support import data_dir, land


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        # A time zone far from UTC exposes dates derived from timezone-aware timestamps.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[4, 2]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        land(folder, name, [])
    return str(folder)
