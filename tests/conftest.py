"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from photomill.queries.inputs import load_feature_network
from tests.support import handmade

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return (
        # Four cores, with up to two attempts per task.
        SparkSession.builder.master("local[4,2]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # These two settings reduce startup time for the suite's many short jobs.
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a large UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def handmade_dir(tmp_path_factory):
    """Directory of a small dataset made up mostly of edge cases."""
    return handmade.write_tables(
        tmp_path_factory.mktemp("handmade"), **handmade.sample_tables()
    )


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of a sample dataset with several hundred realistic photos."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session", params=["handmade_dir", "sample_dir"])
def data_dir(request):
    """Parametrize a test over both datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def network(spark, handmade_dir):
    return load_feature_network(spark, handmade_dir)
