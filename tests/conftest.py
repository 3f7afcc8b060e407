import os

import pytest
from pyspark.sql import SparkSession

from rainfare.session import MOUNTED_CHECKPOINT_SETTINGS, build_session, scoped_settings
from tests.distorted import write_distorted_tables, write_empty_tables
from tests.support import DuckDBTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session with a half-hour UTC offset and DST to expose any dependence on the session time zone."""
    session = build_session(
        "rainfare-tests",
        "local[*]",
        {
            **MOUNTED_CHECKPOINT_SETTINGS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Test inputs are too small to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(
    params=[("UTC", True), ("America/New_York", False), ("Asia/Kolkata", True)], ids=str
)
def any_session(spark, request) -> SparkSession:
    """Parametrize the session over several time zones, with ANSI mode on and off."""
    time_zone, ansi_enabled = request.param
    with scoped_settings(
        spark,
        {
            "spark.sql.session.timeZone": time_zone,
            "spark.sql.ansi.enabled": ansi_enabled,
        },
    ):
        yield spark


def _get_test_tables(scale_factor: str) -> DuckDBTables:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return DuckDBTables(f"{os.environ['TEST_DATA_DIR']}/{scale_factor}")


@pytest.fixture(scope="session")
def small() -> DuckDBTables:
    return _get_test_tables("sf0.001")


@pytest.fixture(scope="session")
def medium() -> DuckDBTables:
    return _get_test_tables("sf0.01")


@pytest.fixture(scope="session")
def large() -> DuckDBTables:
    return _get_test_tables("sf0.1")


@pytest.fixture(scope="session")
def distorted(small, tmp_path_factory) -> DuckDBTables:
    data_dir = str(tmp_path_factory.mktemp("distorted"))
    write_distorted_tables(small.folder, data_dir)
    return DuckDBTables(data_dir)


@pytest.fixture(scope="session")
def empty(small, tmp_path_factory) -> DuckDBTables:
    data_dir = str(tmp_path_factory.mktemp("empty"))
    write_empty_tables(small.folder, data_dir)
    return DuckDBTables(data_dir)


@pytest.fixture(scope="session", params=["medium", "distorted"])
def tables(request) -> DuckDBTables:
    """Parametrize over the regular tables and tables with nulls, duplicates and hot keys."""
    return request.getfixturevalue(request.param)
