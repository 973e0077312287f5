"""Readers for a data directory with one ``<table>.parquet`` file or folder per input."""

from pyspark.sql import DataFrame, SparkSession

from coinstrata import schemas
from coinstrata.sources.landing import read_bronze_rows, read_landing


def dataset_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw history, one row per coin and load."""
    return spark.read.schema(schemas.BRONZE).parquet(
        dataset_path(data_dir, "bronze_prices")
    )


def read_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incoming delivery of bronze rows, including any extra columns."""
    return read_bronze_rows(spark, dataset_path(data_dir, "incoming_prices"))


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed market API responses, one row per request."""
    return read_landing(spark, dataset_path(data_dir, "market_responses"))


def read_stored_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the coin dimension written by a previous run."""
    return spark.read.schema(schemas.DIM_COIN).parquet(
        dataset_path(data_dir, "stored_coins")
    )


def read_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scheduler's log of load attempts by date and layer."""
    return spark.read.schema(schemas.LOAD_LOG).parquet(
        dataset_path(data_dir, "layer_loads")
    )


def read_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved dashboard filters."""
    return spark.read.schema(schemas.SELECTION).parquet(
        dataset_path(data_dir, "report_selections")
    )
