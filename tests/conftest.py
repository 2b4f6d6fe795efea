"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import make_edge_case_tables
from tests.tables import SCHEMAS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        # The tests run thousands of tiny jobs; these settings reduce per-job overhead.
        .config("spark.broadcast.blockSize", "128k")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 to sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(samples):
    """Return the path to a sample dataset with a few hundred rows per table."""
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def data_dir(samples):
    """Return the path to a sample dataset large enough to train a model."""
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    tables = {name: [] for name in SCHEMAS}
    tables["word_lists"] = make_edge_case_tables()["word_lists"]
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(params=["small_dir", "odd_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcasts to force the salted shuffle join used for large lookup tables."""
    spark.conf.set("spark.modelyard.broadcastBytes", "-1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.modelyard.broadcastBytes")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
