"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tallyfit.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY, session_builder
from tests import awkward


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("tallyfit-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "2g")
        .config(
            "spark.driver.extraJavaOptions", "-Xms2g -XX:ReservedCodeCacheSize=512m"
        )
        .config("spark.buffer.pageSize", "1m")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.tables().items():
        awkward.write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def extreme_times_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("extreme-times")
    for name, rows in awkward.make_extreme_timestamp_tables().items():
        awkward.write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in awkward.tables():
        awkward.write_table(data_dir / f"{name}.parquet", name, [])
    return str(data_dir)


@pytest.fixture
def set_limits(spark):
    """Lower the size thresholds so that small tables exercise the large-table code paths."""

    def apply_limits(broadcast_bytes=None, task_rows=None):
        for key, value in (
            (BROADCAST_BYTES_KEY, broadcast_bytes),
            (TASK_ROWS_KEY, task_rows),
        ):
            if value is not None:
                spark.conf.set(key, value)

    yield apply_limits
    spark.conf.unset(BROADCAST_BYTES_KEY)
    spark.conf.unset(TASK_ROWS_KEY)
