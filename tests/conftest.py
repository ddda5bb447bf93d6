import os
import random

import pytest
from pyspark.sql import SparkSession

from tests import awkward_tables

# Reduce compilation overhead, which dominates the runtime on tiny inputs.
SMALL_QUERY_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config(map=SMALL_QUERY_SPARK_CONF)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # This zone's DST gap on 9 March 2025 falls within the test data and must not affect results.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables (tens of thousands of messages)."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Return the directory of sample tables at ten times the scale of ``sample_dir``."""
    return get_sample_data_dir("sf0.1")


def get_sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small edge-case tables."""
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory of empty tables."""
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def data_dirs(awkward_dir, empty_dir):
    """Map dataset names to directories. Sample data is only required by tests that access it."""

    class LazyDataDirs(dict):
        def __missing__(self, name):
            return get_sample_data_dir({"sample": "sf0.01"}[name])

    return LazyDataDirs(awkward=awkward_dir, empty=empty_dir)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def rng(request):
    """Return an RNG seeded by the test name. Randomized tests batch all cases in one Spark job."""
    return random.Random(request.node.name)
