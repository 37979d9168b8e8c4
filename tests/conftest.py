"""Shared fixtures for the Spark session and table directories."""

import os
from pathlib import Path

import pytest

from caselake.session import build_session
from tests.awkward_tables import generate_edge_case_rows
from tests.support import session_setting, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Generated code for tiny tables is too short-lived to benefit from the JVM's optimising JIT.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
    }
    session = build_session("caselake-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder with the sample sources")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows())


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes rows to a source directory, leaving all other tables empty."""
    return lambda **rows_by_table: write_tables(tmp_path / "source", **rows_by_table)


@pytest.fixture
def target(tmp_path):
    return tmp_path / "target"


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that joins are planned as they are for large tables."""
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to strings and collects the results."""

    def apply(column_fn, texts):
        df = spark.createDataFrame([(text,) for text in texts], "text string")
        return [row[0] for row in df.select(column_fn(df["text"])).collect()]

    return apply
