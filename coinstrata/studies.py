"""Analyses and models that run on a lake's silver table.

Silver already has one snapshot per coin and date, so no further deduplication is needed. The
loaded dates come from its partition folder names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.analytics import (
    comovement,
    concentration,
    listing,
    movement,
    prices,
    sketches,
)
from coinstrata.analytics.series import to_coin_series, get_latest_day
from coinstrata.models.anomalies import anomaly_scores
from coinstrata.models.delisting import backtest_delisting
from coinstrata.models.factors import factor_loadings
from coinstrata.models.forecast import backtest_volume
from coinstrata.models.liquidity import fit_liquidity
from coinstrata.models.segments import segment_coins
from coinstrata.operators.dates import create_dates_df, build_load_calendar
from coinstrata.sources.lake import Lake

_SERIES_STUDIES = {
    "approx_daily_quantiles": sketches.daily_quantiles,
    "capped_dominance_weights": concentration.capped_weights,
    "coin_market_beta": comovement.market_betas,
    "coin_max_drawdown": prices.max_drawdowns,
    "coin_segments": segment_coins,
    "daily_price_fill": prices.filled_prices,
    "daily_top_movers": listing.top_movers,
    "liquidity_regression": fit_liquidity,
    "market_breadth": movement.breadth,
    "market_concentration": concentration.concentration,
    "price_ema_trend": prices.exponential_averages,
    "quote_anomaly_scores": anomaly_scores,
    "rolling_price_stats": prices.rolling_stats,
    "tier_migration": listing.tier_transitions,
    "top_coins_per_day": listing.top_list_dominance,
    "top_list_turnover": listing.top_list_moves,
    "volume_spikes": prices.spikes,
    "weekly_price_bars": prices.weekly_bars,
}
_CALENDAR_STUDIES = {
    "cap_weighted_index": comovement.market_index,
    "coin_listing_spells": listing.listing_spells,
    "daily_cap_ranks": listing.cap_ranks,
    "market_cap_attribution": movement.cap_attribution,
    "market_factor_loadings": factor_loadings,
}
_LATEST_DAY_STUDIES = {
    "delisting_risk": lambda series_df, day: backtest_delisting(series_df, day).scores,
    "volume_forecast": lambda series_df, day: backtest_volume(series_df, day).forecasts,
}
STUDY_NAMES = (*_SERIES_STUDIES, *_CALENDAR_STUDIES, *_LATEST_DAY_STUDIES)


def run_study(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Run one of ``STUDY_NAMES`` on a snapshot of the silver table in the lake at ``root``.

    Results therefore reflect any corrections and top-list filtering applied to silver. Rows with a
    null ``id`` are excluded, as in gold.
    """
    if name not in STUDY_NAMES:
        raise ValueError(f"{name} is not one of: {', '.join(STUDY_NAMES)}")
    silver = Lake(spark, root).silver
    if not silver.exists():
        raise FileNotFoundError(f"no silver table under {root}")
    dates = silver.dates()
    series_df = to_coin_series(silver.read(dates).filter(F.col("id").isNotNull()))
    if name in _CALENDAR_STUDIES:
        return _CALENDAR_STUDIES[name](
            series_df, build_load_calendar(create_dates_df(spark, dates))
        )
    if name in _LATEST_DAY_STUDIES:
        return _LATEST_DAY_STUDIES[name](
            series_df, get_latest_day(create_dates_df(spark, dates))
        )
    return _SERIES_STUDIES[name](series_df)
