"""Shared fixtures for the Spark session and test data directories."""

import logging
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import TABLES, write_tables

# Disable the optimising JIT compiler: its overhead outweighs the benefit for hundreds of tiny queries.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with one task retry, as on a cluster, and a large UTC offset to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.driver.memory", "3g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shop_dir():
    """Return the path to the generated shop dataset (20,000 orders)."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, ()))


@pytest.fixture(params=["shop", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the generated, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def report(caplog):
    """Capture job logs at INFO level and above."""
    caplog.set_level(logging.INFO, logger="tallymill")
    return caplog
