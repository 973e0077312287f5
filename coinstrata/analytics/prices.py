"""Per-coin price and volume analytics. Every transformation takes a coin series."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.analytics.series import (
    previous_day_value,
    day_range_window,
    coin_date_window,
    sorted_array_median,
    filter_valid_prices,
    cumulative_window,
    trailing_days_window,
    full_history_window,
)
from coinstrata.functions.calendar import week_start
from coinstrata.functions.numbers import (
    clip,
    positive_or_null,
    safe_divide,
    relative_change,
)
from coinstrata.layers.silver import CHANGE_7D

_MAX_EMA_SCALE = 1e30


def price_changes(series: DataFrame, horizons: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Return percentage price changes over exact day horizons, plus the reported 7-day change."""
    price = positive_or_null(F.col("current_price"))
    changes = [
        (
            relative_change(price, F.max(price).over(day_range_window(-days, -days)))
            * 100
        ).alias(f"change_{days}d_pct")
        for days in horizons
    ]
    return series.select(
        "coin_id", "ingestion_date", *changes, F.col(CHANGE_7D).alias("reported_7d_pct")
    )


def with_daily_return(series: DataFrame) -> DataFrame:
    """Filter to valid prices and add ``daily_return``, null without a valid previous-day price."""
    price = F.col("current_price")
    return filter_valid_prices(series).withColumn(
        "daily_return", relative_change(price, previous_day_value(price))
    )


def rolling_stats(series: DataFrame) -> DataFrame:
    """Compute 7- and 30-day moving average prices and the 30-day standard deviation of returns."""
    window_7d = trailing_days_window(7)
    window_30d = trailing_days_window(30)
    return with_daily_return(series).select(
        "coin_id",
        "ingestion_date",
        F.avg("current_price").over(window_7d).alias("avg_price_7d"),
        F.avg("current_price").over(window_30d).alias("avg_price_30d"),
        F.count("daily_return").over(window_30d).alias("returns_30d"),
        F.stddev_samp("daily_return").over(window_30d).alias("volatility_30d"),
    )


def weekly_bars(series: DataFrame) -> DataFrame:
    """Aggregate daily prices into weekly OHLC bars with volume. Weeks start on Monday."""
    week = week_start(F.col("ingestion_date")).alias("week_start")
    return (
        filter_valid_prices(series)
        .groupBy("coin_id", week)
        .agg(
            *ohlc_aggregates("current_price", "ingestion_date"),
            F.count("*").alias("priced_days"),
            F.sum("total_volume").alias("week_volume"),
        )
    )


def ohlc_aggregates(price_col: str, time_col: str) -> list[Column]:
    """Return open, high, low and close aggregates of ``price_col``, ordered by ``time_col``."""
    return [
        F.min_by(price_col, time_col).alias("open_price"),
        F.max(price_col).alias("high_price"),
        F.min(price_col).alias("low_price"),
        F.max_by(price_col, time_col).alias("close_price"),
    ]


def max_drawdowns(series: DataFrame) -> DataFrame:
    """Compute each coin's maximum drawdown, with its peak, trough and recovery dates."""
    price = F.col("current_price")
    date = F.col("ingestion_date")
    tiebreaker = -F.col("day")
    peak = F.max(F.struct(price.alias("price"), tiebreaker, date.alias("date"))).over(
        cumulative_window()
    )
    drawdown_pct = (F.col("peak.price") - price) / F.col("peak.price") * 100
    max_drawdown = F.max(
        F.struct(drawdown_pct.alias("fall"), tiebreaker, date.alias("date"), "peak")
    )

    has_drawdown = F.col("worst.fall") > 0
    has_recovered = (
        has_drawdown
        & (date > F.col("worst.date"))
        & (price >= F.col("worst.peak.price"))
    )
    return (
        filter_valid_prices(series)
        .withColumn("peak", peak)
        .withColumn("worst", max_drawdown.over(full_history_window()))
        .groupBy("coin_id")
        .agg(
            F.max("worst.fall").alias("max_drawdown_pct"),
            F.max(F.when(has_drawdown, F.col("worst.peak.date"))).alias("peak_date"),
            F.max(F.when(has_drawdown, F.col("worst.date"))).alias("trough_date"),
            F.min(F.when(has_recovered, date)).alias("recovery_date"),
        )
    )


def filled_prices(series: DataFrame) -> DataFrame:
    """Forward-fill prices for every day between each coin's first and last valid price."""
    date = F.col("ingestion_date")
    valid_until = F.coalesce(F.date_sub(F.lead(date).over(coin_date_window()), 1), date)
    return (
        filter_valid_prices(series)
        .withColumn("valid_until", valid_until)
        .withColumn("calendar_date", F.explode(F.sequence(date, "valid_until")))
        .select(
            "coin_id",
            "calendar_date",
            F.col("current_price").alias("price"),
            date.alias("price_date"),
            (date < F.col("calendar_date")).alias("is_filled"),
        )
    )


def spikes(
    series: DataFrame, baseline_days: int = 30, min_days: int = 7, factor: float = 3
) -> DataFrame:
    """Return snapshots with volume at least ``factor`` times the median of the preceding days."""
    volume = F.col("total_volume")
    median = F.col("median_volume")
    baseline_volumes = F.collect_list(volume).over(day_range_window(-baseline_days, -1))
    # The generator blocks predicate pushdown, which would repeat the sort in each filter term.
    sorted_volumes = F.explode(F.array(F.sort_array("earlier_volumes")))
    return (
        series.withColumn("earlier_volumes", baseline_volumes)
        .withColumn("baseline", sorted_volumes)
        .select(
            "coin_id",
            "ingestion_date",
            volume,
            F.size("baseline").cast("long").alias("baseline_days"),
            sorted_array_median(F.col("baseline")).alias("median_volume"),
        )
        .filter(
            (F.col("baseline_days") >= min_days)
            & (median > 0)
            & (volume >= median * factor)
        )
        .withColumn("spike_ratio", safe_divide(volume, median))
    )


def exponential_averages(
    series: DataFrame, spans: Sequence[int] = (12, 26)
) -> DataFrame:
    """Compute exponential moving averages (EMAs), seeded with each coin's first price.

    Each valid price is one step. The recurrence is computed as a running sum of prices scaled by
    increasing powers of the inverse decay. To avoid overflow on long histories, the sum resets
    after each block of steps and the final values of earlier blocks are carried forward.
    """
    if min(spans) < 2:
        raise ValueError("a span is at least 2 steps")
    block_size = int(math.log(_MAX_EMA_SCALE) / -math.log(_ema_decay(min(spans))))
    price = F.col("current_price")
    step = F.col("step")
    offset = F.col("step") % block_size
    block_window = Window.partitionBy("coin_id", F.floor(step / block_size)).orderBy(
        "day"
    )
    preceding_window = coin_date_window().rowsBetween(Window.unboundedPreceding, -1)

    def compute_block_ema(span: int) -> Column:
        decay = _ema_decay(span)
        weight = F.when(step == 0, 1.0).otherwise(1 - decay)
        return F.sum(price * weight / F.pow(decay, offset)).over(block_window) * F.pow(
            decay, offset
        )

    def compute_ema(span: int) -> Column:
        decay = _ema_decay(span)
        block_ema = F.col(f"block_{span}")
        block_end_values = F.collect_list(
            F.when(offset == block_size - 1, block_ema)
        ).over(preceding_window)
        carryover = F.aggregate(
            block_end_values, F.lit(0.0), lambda acc, x: acc * decay**block_size + x
        )
        return block_ema + carryover * F.pow(decay, offset + 1)

    indexed_prices = filter_valid_prices(series).withColumns(
        {
            "step": F.row_number().over(cumulative_window()) - 1,
            "lowest": F.min(price).over(cumulative_window()),
            "highest": F.max(price).over(cumulative_window()),
        }
    )
    emas = indexed_prices.withColumns(
        {f"block_{span}": compute_block_ema(span) for span in spans}
    )
    emas = emas.withColumns({f"ema_{span}": compute_ema(span) for span in spans})
    # Clip so that floating-point error cannot push an EMA outside the observed price range.
    clipped_emas = [
        clip(F.col(f"ema_{span}"), F.col("lowest"), F.col("highest")).alias(
            f"ema_{span}"
        )
        for span in spans
    ]
    return emas.select("coin_id", "ingestion_date", *clipped_emas)


def _ema_decay(span: int) -> float:
    return 1 - 2 / (span + 1)
