"""One-off runs of the streaming jobs.

Each function streams a table from a data folder into a temporary lake and returns the final output.
"""

from pyspark.sql import DataFrame, SparkSession

from coinstrata import schemas
from coinstrata.sources.datasets import dataset_path, read_stored_coins
from coinstrata.sources.lake import Lake
from coinstrata.sources.landing import stream_files
from coinstrata.streaming import layers, monitors
from coinstrata.streaming.summaries import LiveSummary


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed responses into bronze and return the resulting table."""
    lake = Lake.temporary(spark)
    responses = stream_files(
        spark, dataset_path(data_dir, "market_responses"), schemas.RESPONSE
    )
    layers.follow_responses(lake, responses).awaitTermination()
    return layers.traced_bronze(lake).read()


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all bronze rows into silver and return the resulting table."""
    lake = Lake.temporary(spark)
    layers.follow_silver(lake, _read_bronze_stream(spark, data_dir)).awaitTermination()
    return lake.silver.read()


def stream_dim_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the coin dimension from the bronze stream, with an as-of date for each row."""
    lake = Lake.temporary(spark)
    layers.follow_dim_coin(
        lake, _read_bronze_stream(spark, data_dir)
    ).awaitTermination()
    coins_df = (
        layers.live_dim_coin(lake)
        .read()
        .withColumnRenamed("ingestion_date", "as_of_date")
    )
    return coins_df.select(*schemas.DIM_COIN.names, "as_of_date")


def stream_bronze_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, coins and duplicates per date in the bronze stream."""
    return _run_streaming_summary(monitors.load_counts(), spark, data_dir)


def stream_daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OHLC bars by quote date from the bronze stream."""
    return _run_streaming_summary(monitors.daily_price_bars(), spark, data_dir)


def stream_market_cap_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market cap by tier from the bronze stream and the stored coin dimension."""
    coins_df = read_stored_coins(spark, data_dir)
    return _run_streaming_summary(
        monitors.build_tier_market_cap_summary(lambda: coins_df), spark, data_dir
    )


def stream_new_high_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for streamed prices that reach their all-time high."""
    return _run_streaming_summary(monitors.new_high_alerts(), spark, data_dir)


def _read_bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_files(spark, dataset_path(data_dir, "bronze_prices"), schemas.BRONZE)


def _run_streaming_summary(
    summary: LiveSummary, spark: SparkSession, data_dir: str
) -> DataFrame:
    lake = Lake.temporary(spark)
    summary.follow(lake, _read_bronze_stream(spark, data_dir)).awaitTermination()
    return summary.read(lake)
