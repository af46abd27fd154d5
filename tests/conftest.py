"""Fixtures shared by all tests."""

import os

import pytest

from frostline.session import build_session
from frostline.sources.store import Store
from tests.odd_data import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession in a time zone with daylight saving, to expose time zone dependencies."""
    conf = {
        "spark.sql.session.timeZone": "Europe/Paris",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path):
    """An empty store."""
    return Store(spark, tmp_path / "store")


@pytest.fixture(scope="session")
def small_data():
    """Path to the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    """Path to a sample dataset with enough history for model evaluation."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Path to a synthetic dataset with many edge cases."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """Path to a dataset of empty tables."""
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["small_data", "odd_data"])
def data_dir(request):
    """Dataset path, parametrized over the small and edge-case datasets."""
    return request.getfixturevalue(request.param)
