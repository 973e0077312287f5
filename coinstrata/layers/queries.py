"""Layer queries computed directly from a data directory, without materialized tables."""

from pyspark.sql import DataFrame, SparkSession

from coinstrata.layers.gold import build_coin_versions
from coinstrata.layers.silver import clean_quotes, build_snapshots
from coinstrata.sources.datasets import read_bronze


def dim_coin_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each coin's ticker, name and tier."""
    return build_coin_versions(
        clean_quotes(build_snapshots(read_bronze(spark, data_dir)))
    )
