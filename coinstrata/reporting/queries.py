"""Report queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.layers.gold import GOLD_COLUMN_MAPPING
from coinstrata.layers.silver import build_shared_snapshots, build_snapshots
from coinstrata.plans.refresh import refresh_downstream_layers, load_delivery
from coinstrata.reporting import breakdowns, dashboard, time_intelligence
from coinstrata.reporting.measures import evaluate
from coinstrata.reporting.selections import evaluate_selections
from coinstrata.reporting.serving import serve_report
from coinstrata.reporting.star import label_snapshots, aggregate_snapshots_by_coin
from coinstrata.schemas import FACT_METRICS
from coinstrata.sources.datasets import read_bronze, read_delivery, read_selections
from coinstrata.sources.lake import Lake


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the gold tables, then publish and return the overview page's four visuals."""
    lake = Lake.temporary(spark, read_bronze(spark, data_dir))
    refresh_downstream_layers(lake)
    dashboard.publish_overview(lake)
    overview = dashboard.union_visuals(dashboard.read_published_overview(lake))
    return overview.orderBy("visual", F.desc("amount"), "label")


def lake_report_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the overview page for every saved filter from refreshed gold tables."""
    lake = Lake.temporary(spark, read_bronze(spark, data_dir))
    refresh_downstream_layers(lake)
    load_delivery(lake, read_delivery(spark, data_dir))
    return serve_report(
        spark, lake.root, "overview_by_selection", read_selections(spark, data_dir)
    )


def headline_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six measures over the full history as a single row."""
    return evaluate(_read_coin_totals(spark, data_dir))


def ath_by_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price relative to the all-time high per coin name, highest first."""
    return dashboard.ath_chart(_read_coin_totals(spark, data_dir))


def market_cap_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total market cap by each coin's current tier, largest first."""
    return dashboard.tier_donut(_read_coin_totals(spark, data_dir))


def cross_filter_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the other overview visuals, cross-filtered by each selectable tier."""
    return dashboard.tier_clicks(_read_coin_totals(spark, data_dir, wide=True))


def cross_filter_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the donut chart and market cap card, cross-filtered by each selectable coin name."""
    return dashboard.name_clicks(_read_coin_totals(spark, data_dir))


def measures_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six measures for every saved filter."""
    return evaluate_selections(
        _read_facts(spark, data_dir), read_selections(spark, data_dir)
    )


def measures_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six measures per year, quarter, month and day, with a grand total."""
    return breakdowns.calendar_rollup(_read_facts(spark, data_dir))


def total_market_cap_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market cap per date, by current tier and by the tier as of that date."""
    return breakdowns.restated_market_cap(_read_snapshots(spark, data_dir))


def total_volume_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traded volume per week, split into weekdays and weekends."""
    return breakdowns.weekly_volume(_read_facts(spark, data_dir))


def avg_price_vs_ath_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price relative to the all-time high per month and current tier."""
    return breakdowns.monthly_price_vs_ath(_read_facts(spark, data_dir))


def top_coin_by_day_and_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coin name with the highest market cap per date and current tier."""
    return breakdowns.daily_top_coin(_read_facts(spark, data_dir))


def avg_change_7d_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean 7-day change per month and current tier, and its bias from zero-filling."""
    return breakdowns.monthly_change_7d(_read_snapshots(spark, data_dir))


def large_cap_dominance_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each date's market cap held by current large-cap coins."""
    return breakdowns.daily_large_cap_dominance(_read_facts(spark, data_dir))


def large_cap_dominance_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return large-cap dominance per month and tier; the numerator ignores the tier grouping."""
    return breakdowns.monthly_large_cap_dominance(_read_facts(spark, data_dir))


def metric_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of each of the twelve fact metrics per quarter and current tier."""
    bronze = read_bronze(spark, data_dir)
    metrics = [
        name
        for name in bronze.columns
        if GOLD_COLUMN_MAPPING.get(name, name) in FACT_METRICS
    ]
    snapshots = build_shared_snapshots(bronze, [*metrics, "ath"])
    return breakdowns.quarterly_metrics(label_snapshots(snapshots))


def closing_market_cap_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market cap of every calendar period as of its last loaded date."""
    return breakdowns.closing_market_cap(_read_snapshots(spark, data_dir))


def period_to_date_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's week-, month- and year-to-date traded volume."""
    return time_intelligence.volume_to_date(_read_snapshots(spark, data_dir))


def month_over_month_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's month-end market cap and its month-over-month change."""
    return time_intelligence.month_end_market_cap(_read_snapshots(spark, data_dir))


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_snapshots(read_bronze(spark, data_dir))


def _read_coin_totals(
    spark: SparkSession, data_dir: str, wide: bool = False
) -> DataFrame:
    return aggregate_snapshots_by_coin(_read_snapshots(spark, data_dir), wide)


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_snapshots(_read_snapshots(spark, data_dir))
