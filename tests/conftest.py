"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests.awkward import write_awkward_tables
from tests.support import NO_BROADCASTS, create_session, write_raw_tables
from tillworks.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local SparkSession in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Madrid",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_without_broadcasts(spark):
    """SparkSession with broadcast joins disabled, so joins are planned as for large tables."""
    return create_session(spark, NO_BROADCASTS)


@pytest.fixture
def root(tmp_path) -> str:
    """Root path of a data lake that has not been created yet."""
    return str(tmp_path / "lake")


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    """Directory of sample tables with about 110,000 ticket lines."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def any_tables(request, tmp_path_factory) -> str:
    """Input directory, parametrized over the sample, edge-case and empty datasets."""
    if request.param == "sample":
        return request.getfixturevalue("data_dir")
    write_tables = (
        write_awkward_tables if request.param == "awkward" else write_raw_tables
    )
    return write_tables(tmp_path_factory.mktemp(request.param))
