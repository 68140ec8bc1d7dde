import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import make_edge_case_season
from tests.support.tables import as_arrow, write_tables
from touchline.operators.sizing import MAX_GROUP_ROWS_SETTING
from touchline.runtime import build_session
from touchline.sources.schemas import TABLE_SCHEMAS, as_struct


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """Return a session that treats groups of more than four rows as oversized."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, "4")
    return session


@pytest.fixture(params=["ordinary groups", "oversized groups"])
def either(request, spark, cramped) -> SparkSession:
    """Parametrize a test over the ordinary and oversized group strategies."""
    return spark if request.param == "ordinary groups" else cramped


def get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_season() -> str:
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_season() -> str:
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_season())


@pytest.fixture(scope="session")
def empty_season(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def table(spark):
    """Return a factory that builds an input table from column names and row tuples; kwargs add constant columns."""

    def build_table(name: str, columns: str, rows, **constants):
        records = [
            {"league_id": 1, **constants, **dict(zip(columns.split(), row))}
            for row in rows
        ]
        return spark.createDataFrame(
            as_arrow(name, records), as_struct(TABLE_SCHEMAS[name])
        )

    return build_table
