import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from coinstrata.catalog import QUERIES
from coinstrata.session import build_session
from coinstrata.sources.lake import Lake
from tests.builders import write_rows
from tests.odd_market import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session with one task retry and a non-UTC time zone that must not affect results."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def run_query(spark: SparkSession, tmp_path: Path) -> Callable[..., DataFrame]:
    """Run a named query on bronze rows and any extra tables passed as ``(rows, schema)``."""

    def run(name: str, bronze: list[dict], **tables: tuple) -> DataFrame:
        write_rows(tmp_path / "bronze_prices.parquet", bronze)
        for table, (rows, schema) in tables.items():
            write_rows(tmp_path / f"{table}.parquet", rows, schema)
        return QUERIES[name](spark, str(tmp_path))

    return run


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample dataset of a few hundred coins over a hundred days."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small dataset of mostly edge cases and return its path."""
    data_dir = tmp_path_factory.mktemp("odd_market")
    write_edge_case_dataset(data_dir)
    return str(data_dir)
