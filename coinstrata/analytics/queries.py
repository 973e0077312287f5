"""Analytics queries that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from coinstrata.analytics import (
    aliases,
    comovement,
    concentration,
    listing,
    movement,
    prices,
    sketches,
)
from coinstrata.analytics.series import build_coin_series
from coinstrata.operators.dates import build_load_calendar
from coinstrata.sources.datasets import read_bronze


def price_changes_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-, 7- and 30-day price changes from history, alongside the reported 7-day change."""
    return prices.price_changes(_read_series(spark, data_dir))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving average prices and trailing volatility."""
    return prices.rolling_stats(_read_series(spark, data_dir))


def weekly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly open, high, low and close prices with volume."""
    return prices.weekly_bars(_read_series(spark, data_dir))


def coin_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's maximum drawdown and recovery date."""
    return prices.max_drawdowns(_read_series(spark, data_dir))


def daily_price_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forward-filled daily price series for each coin."""
    return prices.filled_prices(_read_series(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a coin's volume was at least three times its trailing median."""
    return prices.spikes(_read_series(spark, data_dir))


def price_ema_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-period exponential moving averages of each coin's price."""
    return prices.exponential_averages(_read_series(spark, data_dir))


def top_coins_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 coins by market cap per date, with their dominance within that list."""
    return listing.top_list_dominance(_read_series(spark, data_dir))


def top_list_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coins that enter or leave the top 100 between consecutive loads."""
    return listing.top_list_moves(_read_series(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers per date and market cap tier."""
    return listing.top_movers(_read_series(spark, data_dir))


def daily_cap_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all listed coins by market cap on each date."""
    return listing.cap_ranks(
        _read_series(spark, data_dir), _read_calendar(spark, data_dir)
    )


def coin_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's continuous listing periods."""
    return listing.listing_spells(
        read_bronze(spark, data_dir), _read_calendar(spark, data_dir)
    )


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transition matrix between market cap tiers."""
    return listing.tier_transitions(_read_series(spark, data_dir))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market cap concentration metrics."""
    return concentration.concentration(_read_series(spark, data_dir))


def capped_dominance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-cap index weights, capped at five times the equal weight."""
    return concentration.capped_weights(_read_series(spark, data_dir))


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked, cap-weighted price index with a base level of 100."""
    return comovement.market_index(
        _read_series(spark, data_dir), _read_calendar(spark, data_dir)
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the coins advancing, declining and at their all-time high on each date."""
    return movement.breadth(_read_series(spark, data_dir))


def market_cap_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each date's change in total market cap to price, supply, entries and exits."""
    return movement.cap_attribution(
        _read_series(spark, data_dir), _read_calendar(spark, data_dir)
    )


def coin_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's beta and correlation against the market."""
    return comovement.market_betas(_read_series(spark, data_dir))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise daily return correlations for the current top 100 coins."""
    return comovement.top_coin_correlations(read_bronze(spark, data_dir))


def coin_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coins that ever shared a name or ticker."""
    return aliases.alias_groups(read_bronze(spark, data_dir))


def approx_active_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing 7-day, trailing 30-day and cumulative distinct coin counts."""
    return sketches.estimate_active_coins(read_bronze(spark, data_dir))


def approx_daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of market cap, volume and price change."""
    return sketches.daily_quantiles(_read_series(spark, data_dir))


def _read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_coin_series(read_bronze(spark, data_dir))


def _read_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_load_calendar(read_bronze(spark, data_dir))
