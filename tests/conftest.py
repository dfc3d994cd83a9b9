import os

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.support import connect

# The suite runs thousands of tiny jobs, so setup overhead outweighs execution time.
TEST_SPARK_CONF = {
    "spark.buffer.pageSize": "2m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="check the named queries over this folder of TEST_DATA_DIR, or over 'awkward' or 'empty' tables",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables") or [
            "sf0.01",
            "awkward",
            "empty",
        ]
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(map=TEST_SPARK_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # A time zone with a fractional-hour offset and DST exposes date logic that does not use UTC.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small shuffles span multiple tasks, as they would at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def samples():
    """Return the sample data directory, or skip if it is not set. Tests that build their own data still run."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("awkward"), odd_tables.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    if request.param == "empty":
        return odd_tables.write(tmp_path_factory.mktemp("empty"), {})
    return os.path.join(request.getfixturevalue("samples"), request.param)


@pytest.fixture(scope="session")
def duck(data_dir):
    with connect(data_dir) as connection:
        yield connection
