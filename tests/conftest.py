"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from pedalflow.storage.workspace import disposable_workspace
from tests import messy
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving, to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    with disposable_workspace(session):
        yield session


@pytest.fixture
def configure(spark):
    """Override Spark session options for the duration of one test."""
    original_options = {}

    def set_options(options):
        for key, value in options.items():
            original_options.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_options.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"), **messy.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
