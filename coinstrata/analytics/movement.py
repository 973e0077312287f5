"""Market breadth and attribution of market cap changes between consecutive loads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.analytics.series import lag_if_date_matches
from coinstrata.functions.numbers import (
    positive_or_null,
    safe_divide,
    relative_change,
    to_wide_decimal,
)
from coinstrata.operators.dates import broadcast_join_on_date


def breadth(series: DataFrame) -> DataFrame:
    """Count the coins advancing, declining and at their all-time high on each date.

    These counts reveal trends that a few large-cap coins can mask. ``advance_decline_line`` is
    the running total of advancing minus declining coins. ``advancing_volume_pct`` is advancing
    volume as a percentage of advancing plus declining volume.
    """
    change = F.col("price_change_percentage_24h")
    volume = F.col("total_volume").cast("double")
    advancing_volume = F.sum(F.when(change > 0, volume).otherwise(0))
    daily_breadth = series.groupBy("ingestion_date").agg(
        F.count("*").alias("coins"),
        F.count_if(change > 0).alias("advancing"),
        F.count_if(change < 0).alias("declining"),
        F.count_if(F.col("current_price") >= positive_or_null(F.col("ath"))).alias(
            "at_high"
        ),
        (safe_divide(advancing_volume, F.sum(F.when(change != 0, volume))) * 100).alias(
            "advancing_volume_pct"
        ),
    )
    ad_line = F.sum(F.col("advancing") - F.col("declining")).over(
        Window.orderBy("ingestion_date")
    )
    return daily_breadth.withColumn("advance_decline_line", ad_line)


def cap_attribution(series: DataFrame, calendar: DataFrame) -> DataFrame:
    """Decompose the change in total market cap since the previous date in ``calendar``.

    The four effects sum to the total change. ``entries`` and ``exits`` cover coins with a market
    cap on only one of the two dates. For retained coins, ``price_effect`` is the change due to
    price moves, rounded to whole dollars per coin, and ``supply_effect`` is the residual.
    """
    price = positive_or_null(F.col("current_price"))
    cap = positive_or_null(F.col("market_cap"))
    previous_date = F.col("previous_date")
    current_cap = F.col("cap")
    previous_cap = F.col("previous_cap")
    coin_changes = broadcast_join_on_date(series, calendar).select(
        "ingestion_date",
        cap.alias("cap"),
        lag_if_date_matches(previous_date, cap).alias("previous_cap"),
        relative_change(price, lag_if_date_matches(previous_date, price)).alias(
            "coin_return"
        ),
    )
    is_retained = current_cap.isNotNull() & previous_cap.isNotNull()
    daily_totals = coin_changes.groupBy("ingestion_date").agg(
        _sum_or_zero(to_wide_decimal(current_cap)).alias("total"),
        _sum_or_zero(F.when(is_retained, to_wide_decimal(current_cap))).alias(
            "stayed_now"
        ),
        _sum_or_zero(F.when(is_retained, to_wide_decimal(previous_cap))).alias(
            "stayed_before"
        ),
        _sum_or_zero(
            F.when(is_retained, F.rint(previous_cap * F.col("coin_return")))
        ).alias("price_effect"),
    )
    total, retained_cap, previous_retained_cap = map(
        F.col, ("total", "stayed_now", "stayed_before")
    )
    previous_total = F.lag(total, default=0).over(Window.orderBy("ingestion_date"))
    amounts = {
        "total_market_cap": total,
        "change": total - previous_total,
        "price_effect": F.col("price_effect"),
        "supply_effect": retained_cap - previous_retained_cap - F.col("price_effect"),
        "entries": total - retained_cap,
        "exits": previous_retained_cap - previous_total,
    }
    return daily_totals.select(
        "ingestion_date",
        *(amount.cast("double").alias(name) for name, amount in amounts.items())
    )


def _sum_or_zero(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0))
