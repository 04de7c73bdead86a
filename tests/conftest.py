"""Shared fixtures for the Spark session and test data directories."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyworks.session import build_session
from tests import made_tables
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone far from UTC to catch time zone dependencies."""
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small tables with nulls, duplicates, edge cases and skewed keys with a third of the rows."""
    return made_tables.write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Empty input tables."""
    return made_tables.write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def usual_tables() -> str:
    """Sample tables with a few thousand rows each."""
    return data_dir("sf0.01")


@pytest.fixture(scope="module", params=["usual_tables", "odd_tables", "empty_tables"])
def any_tables(request: pytest.FixtureRequest) -> str:
    """Parametrize tests over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
