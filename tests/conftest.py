"""Shared fixtures: a local SparkSession and the input feed directories."""

import os

import pytest

from tests.support.awkward import make_edge_case_feeds
from tests.support.rows import write_feeds
from tollbook import Feeds, Warehouse, build_session


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "4",
        # Use a large, fractional UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a sample dataset of a few hundred realistic blocks."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("awkward"), **make_edge_case_feeds())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def feeds_of(spark, tmp_path):
    """Return a factory that appends rows to this test's feeds and opens them as ``Feeds``."""
    return lambda **rows: Feeds(spark, write_feeds(tmp_path / "feeds", **rows))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), blocks_per_partition=50)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def apply_overrides(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        spark.conf.set(key, value)
