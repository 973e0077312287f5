"""Query entry points that fit each model on the bronze data in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from coinstrata.analytics.series import build_coin_series, get_latest_day
from coinstrata.models.anomalies import anomaly_scores
from coinstrata.models.delisting import backtest_delisting
from coinstrata.models.factors import factor_loadings
from coinstrata.models.forecast import backtest_volume
from coinstrata.models.liquidity import fit_liquidity
from coinstrata.models.segments import segment_coins
from coinstrata.operators.dates import build_load_calendar
from coinstrata.sources.datasets import read_bronze


def coin_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coins into five segments by size, liquidity and volatility."""
    return segment_coins(build_coin_series(read_bronze(spark, data_dir)))


def liquidity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress volume on market cap, price change and weekends for each market cap tier."""
    return fit_liquidity(build_coin_series(read_bronze(spark, data_dir)))


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-day volume forecasts and actuals for the last two weeks."""
    bronze_df = read_bronze(spark, data_dir)
    return backtest_volume(
        build_coin_series(bronze_df), get_latest_day(bronze_df)
    ).forecasts


def delisting_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted delisting risk alongside the observed outcome."""
    bronze_df = read_bronze(spark, data_dir)
    return backtest_delisting(
        build_coin_series(bronze_df), get_latest_day(bronze_df)
    ).scores


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's exposure to the dominant market factor."""
    bronze_df = read_bronze(spark, data_dir)
    return factor_loadings(build_coin_series(bronze_df), build_load_calendar(bronze_df))


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score anomalies in each snapshot's price, market cap and volume against the coin's history."""
    return anomaly_scores(build_coin_series(read_bronze(spark, data_dir)))
