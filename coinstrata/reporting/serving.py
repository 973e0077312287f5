"""Serve named reports from a lake's gold tables."""

from pyspark.sql import DataFrame, SparkSession

from coinstrata.reporting import breakdowns, dashboard, time_intelligence
from coinstrata.reporting.measures import evaluate
from coinstrata.reporting.selections import evaluate_selections
from coinstrata.reporting.star import Star
from coinstrata.sources.lake import Lake

_WHOLE_HISTORY_REPORTS = {
    "ath_by_coin": dashboard.ath_chart,
    "cross_filter_by_name": dashboard.name_clicks,
    "cross_filter_by_tier": dashboard.tier_clicks,
    "headline_cards": evaluate,
    "market_cap_by_tier": dashboard.tier_donut,
}
_DECIMAL_REPORTS = {"cross_filter_by_tier"}
REPORTS = {
    **_WHOLE_HISTORY_REPORTS,
    "avg_price_vs_ath_by_month": breakdowns.monthly_price_vs_ath,
    "closing_market_cap_rollup": breakdowns.closing_market_cap,
    "large_cap_dominance_by_day": breakdowns.daily_large_cap_dominance,
    "large_cap_dominance_by_tier": breakdowns.monthly_large_cap_dominance,
    "measures_calendar_rollup": breakdowns.calendar_rollup,
    "metric_totals": breakdowns.quarterly_metrics,
    "month_over_month_cap": time_intelligence.month_end_market_cap,
    "period_to_date_volume": time_intelligence.volume_to_date,
    "top_coin_by_day_and_tier": breakdowns.daily_top_coin,
    "total_volume_by_week": breakdowns.weekly_volume,
}
REPORTS_BY_SELECTION = {
    "measures_by_selection": evaluate_selections,
    "overview_by_selection": dashboard.overview_by_selection,
}
REPORT_NAMES = (*REPORTS, *REPORTS_BY_SELECTION)


def serve_report(
    spark: SparkSession, root: str, report: str, selections: DataFrame | None = None
) -> DataFrame:
    """Compute one of ``REPORT_NAMES`` from a consistent view of the gold tables under ``root``.

    This is read-only and does not access bronze or silver.
    """
    lake = Lake(spark, root)
    if not lake.dim_date.exists():
        raise FileNotFoundError(f"no gold tables under {root}")
    star = Star.stored(lake)
    if report in _WHOLE_HISTORY_REPORTS:
        return REPORTS[report](star.coin_totals(wide=report in _DECIMAL_REPORTS))
    facts = star.labelled()
    if report in REPORTS:
        return REPORTS[report](facts)
    if selections is None:
        raise ValueError(f"{report} is not a report, or needs saved selections")
    return REPORTS_BY_SELECTION[report](facts, selections)
