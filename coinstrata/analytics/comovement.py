"""Price co-movement analytics: market index, betas and correlations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.analytics.listing import TOP_LIST_SIZE, get_top_coins
from coinstrata.analytics.prices import with_daily_return
from coinstrata.analytics.series import (
    build_coin_series,
    previous_day_value,
    lag_if_date_matches,
)
from coinstrata.functions.numbers import (
    correlation,
    positive_or_null,
    safe_divide,
    relative_change,
    has_variance,
)
from coinstrata.operators.dates import broadcast_join_on_date
from coinstrata.operators.reuse import materialize

MIN_PAIRED_DAYS = 20


def market_index(
    series: DataFrame, calendar: DataFrame, base_level: float = 100
) -> DataFrame:
    """Compute a chain-linked price index weighted by market cap.

    Each period includes only coins priced on both consecutive dates of the load ``calendar``, so
    coins entering or leaving the listing do not affect the index level.
    """
    price = positive_or_null(F.col("current_price"))
    cap = positive_or_null(F.col("market_cap"))
    previous_date = F.col("previous_date")
    returns = broadcast_join_on_date(series, calendar).select(
        "ingestion_date",
        relative_change(price, lag_if_date_matches(previous_date, price)).alias(
            "coin_return"
        ),
        lag_if_date_matches(previous_date, cap).alias("weight"),
    )
    coin_return = F.col("coin_return")
    weight = F.col("weight")
    index_returns = returns.groupBy("ingestion_date").agg(
        F.count(coin_return * weight).alias("constituents"),
        F.coalesce(_weighted_mean(coin_return, weight), F.lit(0.0)).alias(
            "index_return"
        ),
    )
    growth = F.product(1 + F.col("index_return")).over(Window.orderBy("ingestion_date"))
    return index_returns.withColumn("index_level", growth * base_level)


def market_betas(series: DataFrame, min_days: int = MIN_PAIRED_DAYS) -> DataFrame:
    """Compute each coin's beta and correlation against the cap-weighted daily market return."""
    coin_return = F.col("daily_return")
    market_return = F.col("market_return")
    weight = positive_or_null(previous_day_value("market_cap")).alias("weight")
    returns = materialize(
        with_daily_return(series)
        .select("coin_id", "ingestion_date", coin_return, weight)
        .filter(coin_return.isNotNull())
    )
    market_returns = returns.groupBy("ingestion_date").agg(
        _weighted_mean(coin_return, F.col("weight")).alias("market_return")
    )
    return (
        broadcast_join_on_date(
            returns, market_returns.filter(market_return.isNotNull()), "inner"
        )
        .groupBy("coin_id")
        .agg(
            F.count("*").alias("paired_days"),
            F.when(
                has_variance(market_return), F.regr_slope(coin_return, market_return)
            ).alias("beta"),
            correlation(coin_return, market_return).alias("correlation"),
        )
        .filter(F.col("paired_days") >= min_days)
    )


def top_coin_correlations(
    bronze: DataFrame, size: int = TOP_LIST_SIZE, min_days: int = MIN_PAIRED_DAYS
) -> DataFrame:
    """Compute pairwise daily return correlations for the top coins on the latest date.

    The history is filtered to those coins before any shuffle, so the number of pairs depends only
    on ``size`` and the number of dates, not on the number of coins in the market.
    """
    latest_date = bronze.agg(F.max("ingestion_date")).first()[0]
    latest_listing = build_coin_series(
        bronze.filter(F.col("ingestion_date") == F.lit(latest_date))
    )
    top_coin_ids = get_top_coins(latest_listing, size).select(
        F.col("coin_id").alias("id")
    )
    history = build_coin_series(
        bronze.join(F.broadcast(top_coin_ids), "id", "left_semi")
    )
    returns = (
        with_daily_return(history)
        .select("ingestion_date", "coin_id", "daily_return")
        .dropna()
    )

    pairs = returns.toDF("ingestion_date", "coin_a", "return_a").join(
        returns.toDF("ingestion_date", "coin_b", "return_b"), "ingestion_date"
    )
    return (
        pairs.filter(F.col("coin_a") < F.col("coin_b"))
        .groupBy("coin_a", "coin_b")
        .agg(
            F.count("*").alias("shared_days"),
            correlation(F.col("return_a"), F.col("return_b")).alias("correlation"),
        )
        .filter(F.col("shared_days") >= min_days)
    )


def _weighted_mean(value: Column, weight: Column) -> Column:
    effective_weight = F.when(value.isNotNull(), weight.cast("double"))
    return safe_divide(F.sum(value * effective_weight), F.sum(effective_weight))
