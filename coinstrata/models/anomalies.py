"""Anomaly detection for quotes that are valid but unusual for their coin."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.analytics.series import (
    previous_day_value,
    day_range_window,
    sorted_array_median,
)
from coinstrata.models.features import safe_log
from coinstrata.operators.reuse import materialize

# Signals that track one column over time. The other two compare columns within a snapshot:
# "consistency" checks market cap against price * supply, and "range" price against its 24h range.
MONITORED_COLUMNS = {
    "price": "current_price",
    "market_cap": "market_cap",
    "volume": "total_volume",
}
SIGNALS = (*MONITORED_COLUMNS, "consistency", "range")
ANOMALY_THRESHOLD = 10.0

# Converts a median absolute deviation (MAD) to a standard deviation, assuming normal noise.
_MAD_SCALE_FACTOR = 1.4826
# Weight of the market-wide prior on dispersion, in equivalent days of a coin's own history.
_MARKET_WEIGHT_DAYS = 5
# Pegged coins have zero dispersion, so apply a floor to avoid flagging a 1% move.
_MIN_SPREAD = 0.01


def anomaly_scores(
    series_df: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute robust z-scores for each snapshot, scaled by the coin's typical daily move.

    Log values are compared with the coin's rolling median over three days on either side, so level
    shifts score low and one-day spikes score high. The scale is estimated per coin from medians,
    which are robust to outliers, and shrunk toward the market-wide scale for short histories.
    ``anomaly_score`` is the maximum score and ``strongest_signal`` is the signal that produced it.
    """
    deviations_df = materialize(_compute_deviations(series_df))
    market_mads = deviations_df.agg(
        *(
            F.percentile_approx(f"{signal}_spread", 0.5, 100).alias(signal)
            for signal in SIGNALS
        )
    ).first()
    scores = {
        f"{signal}_score": _anomaly_score(signal, market_mads[signal] or 0.0)
        for signal in SIGNALS
    }
    max_score = F.coalesce(F.greatest(*scores), F.lit(0.0))
    strongest_signal = F.coalesce(
        *(F.when(F.col(f"{signal}_score") == max_score, signal) for signal in SIGNALS)
    )
    return deviations_df.withColumns(scores).select(
        "coin_id",
        "ingestion_date",
        *scores,
        max_score.alias("anomaly_score"),
        F.when(max_score > 0, strongest_signal).alias("strongest_signal"),
        (max_score >= threshold).alias("is_anomaly"),
    )


def _compute_deviations(series_df: DataFrame) -> DataFrame:
    """Compute each signal's per-snapshot deviation, and its per-coin dispersion and sample size."""
    price = safe_log("current_price")
    low = safe_log("low_24h")
    high = safe_log("high_24h")
    implied_cap = price + safe_log("circulating_supply")
    clipped_price = F.least(
        F.greatest(price, F.least(low, high)), F.greatest(low, high)
    )
    log_values_df = series_df.select(
        "coin_id",
        "ingestion_date",
        "day",
        *(
            safe_log(column).alias(signal)
            for signal, column in MONITORED_COLUMNS.items()
        ),
        F.abs(implied_cap - safe_log("market_cap")).alias("consistency_deviation"),
        F.when(low.isNotNull() & high.isNotNull(), F.abs(price - clipped_price)).alias(
            "range_deviation"
        ),
    )
    columns = {f"{signal}_move": F.col(f"{signal}_deviation") for signal in SIGNALS}
    for signal in MONITORED_COLUMNS:
        value = F.col(signal)
        window_values = F.col(f"{signal}_nearby")
        log_values_df = log_values_df.withColumn(
            f"{signal}_nearby",
            F.sort_array(F.collect_list(value).over(day_range_window(-3, 3))),
        )
        # The median needs at least three values to be robust to one outlier.
        rolling_median = F.when(
            F.size(window_values) >= 3, sorted_array_median(window_values)
        )
        columns[f"{signal}_deviation"] = F.abs(value - rolling_median)
        columns[f"{signal}_move"] = F.abs(value - previous_day_value(value))

    coin_window = Window.partitionBy("coin_id")
    return log_values_df.withColumns(columns).select(
        "coin_id",
        "ingestion_date",
        *(f"{signal}_deviation" for signal in SIGNALS),
        *(
            F.median(f"{signal}_move").over(coin_window).alias(f"{signal}_spread")
            for signal in SIGNALS
        ),
        *(
            F.count(f"{signal}_move").over(coin_window).alias(f"{signal}_days")
            for signal in SIGNALS
        ),
    )


def _anomaly_score(signal: str, market_mad: float) -> Column:
    n_days = F.col(f"{signal}_days")
    coin_scale, market_scale = (
        F.greatest(mad * _MAD_SCALE_FACTOR, F.lit(_MIN_SPREAD))
        for mad in (F.col(f"{signal}_spread"), F.lit(market_mad))
    )
    # Use a weighted geometric mean because the scales can differ by orders of magnitude.
    scale = market_scale * F.pow(
        coin_scale / market_scale, n_days / (n_days + _MARKET_WEIGHT_DAYS)
    )
    return F.col(f"{signal}_deviation") / scale
