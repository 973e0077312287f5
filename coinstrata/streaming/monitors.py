"""Streaming summaries: load counts, price bars, market cap by tier and all-time-high alerts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.analytics.prices import ohlc_aggregates
from coinstrata.functions.instants import utc_date
from coinstrata.functions.numbers import positive_or_null
from coinstrata.layers.silver import (
    RECENCY_COLUMNS,
    SNAPSHOT_KEY,
    get_latest_quotes,
    with_quote_time,
)
from coinstrata.operators.top import first_per_key
from coinstrata.streaming.summaries import (
    CoinDaySummary,
    DailySummary,
    LiveSummary,
    signed_sum,
)


def load_counts() -> LiveSummary:
    """Build a daily summary of record, coin and duplicate counts and the latest ingestion time."""

    def extract(bronze_df: DataFrame) -> DataFrame:
        return bronze_df.select(
            *SNAPSHOT_KEY, F.lit(1).cast("long").alias("records"), "ingestion_ts"
        )

    def merge_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*SNAPSHOT_KEY).agg(
            F.sum("records").alias("records"),
            F.max("ingestion_ts").alias("ingestion_ts"),
        )

    def summarize(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("ingestion_date").agg(
            F.sum("records").alias("total_records"),
            F.count("*").alias("coins"),
            (F.sum("records") - F.count("*")).alias("surplus_records"),
            F.max("ingestion_ts").alias("last_ingestion_ts"),
        )

    def merge_totals(totals_df: DataFrame) -> DataFrame:
        return totals_df.groupBy("ingestion_date").agg(
            *map(signed_sum, ["total_records", "coins", "surplus_records"]),
            F.max("last_ingestion_ts").alias("last_ingestion_ts"),
        )

    return DailySummary(
        "load_counts", extract, merge_counts, summarize, SNAPSHOT_KEY, merge_totals
    )


def daily_price_bars() -> LiveSummary:
    """Build OHLC bars per coin and UTC quote date, using each quote's last ingested price."""

    def extract(bronze_df: DataFrame) -> DataFrame:
        return with_quote_time(bronze_df.filter(F.col("current_price") > 0)).select(
            F.col("id").alias("coin_id"),
            utc_date(F.col("last_updated")).alias("quote_date"),
            "last_updated",
            "ingestion_ts",
            "current_price",
        )

    def deduplicate(quotes_df: DataFrame) -> DataFrame:
        timestamped_df = quotes_df.filter(F.col("last_updated").isNotNull())
        return first_per_key(
            timestamped_df, ["coin_id", "last_updated"], [F.desc("ingestion_ts")]
        )

    def summarize(quotes_df: DataFrame) -> DataFrame:
        return quotes_df.groupBy("coin_id", "quote_date").agg(
            *ohlc_aggregates("current_price", "last_updated"),
            F.count("*").alias("quotes"),
        )

    return CoinDaySummary(
        "daily_price_bars", extract, deduplicate, summarize, ["coin_id", "quote_date"]
    )


def build_tier_market_cap_summary(read_coins: Callable[[], DataFrame]) -> LiveSummary:
    """Build a daily summary of coin count and market cap by tier. Unknown coins get a null tier.

    Each quote's tier is looked up on arrival in the dimension returned by ``read_coins``.
    """
    group_keys = ["ingestion_date", "market_cap_category"]

    def extract(bronze_df: DataFrame) -> DataFrame:
        tiers_df = read_coins().select(
            F.col("coin_id").alias("id"), "market_cap_category"
        )
        quotes_df = with_quote_time(bronze_df).select(
            *SNAPSHOT_KEY, *RECENCY_COLUMNS, "market_cap"
        )
        return get_latest_quotes(quotes_df).join(tiers_df, "id", "left")

    def deduplicate(quotes_df: DataFrame) -> DataFrame:
        return get_latest_quotes(
            quotes_df, F.asc("market_cap"), F.asc("market_cap_category")
        )

    def summarize(snapshots_df: DataFrame) -> DataFrame:
        return snapshots_df.groupBy(*group_keys).agg(
            F.count("*").alias("coins"),
            F.sum("market_cap").alias("total_market_cap"),
            F.count("market_cap").alias("_valued_coins"),
        )

    def merge_totals(totals_df: DataFrame) -> DataFrame:
        sums = map(signed_sum, ["coins", "total_market_cap", "_valued_coins"])
        tiers_df = totals_df.groupBy(*group_keys).agg(*sums).filter(F.col("coins") > 0)
        total = F.when(F.col("_valued_coins") > 0, F.col("total_market_cap"))
        return tiers_df.withColumn("total_market_cap", total)

    return DailySummary(
        "tier_market_cap", extract, deduplicate, summarize, SNAPSHOT_KEY, merge_totals
    )


def new_high_alerts() -> LiveSummary:
    """Build one alert per coin and date with any ingested price at or above its all-time high."""

    def extract(bronze_df: DataFrame) -> DataFrame:
        return bronze_df.filter(
            F.col("current_price") >= positive_or_null(F.col("ath"))
        ).select(
            F.col("id").alias("coin_id"),
            "ingestion_date",
            "ingestion_ts",
            "current_price",
            "ath",
        )

    def deduplicate(highs_df: DataFrame) -> DataFrame:
        dedup_keys = ["coin_id", "ingestion_date", "ingestion_ts"]
        return first_per_key(
            highs_df, dedup_keys, [F.desc("current_price"), F.asc("ath")]
        )

    def summarize(highs_df: DataFrame) -> DataFrame:
        return highs_df.groupBy("coin_id", "ingestion_date").agg(
            F.min("ingestion_ts").alias("first_hit_ts"),
            F.min_by("current_price", "ingestion_ts").alias("hit_price"),
            F.min_by("ath", "ingestion_ts").alias("hit_ath"),
            F.count("*").alias("hits"),
        )

    keys = ["coin_id", "ingestion_date"]
    return CoinDaySummary("new_high_alerts", extract, deduplicate, summarize, keys)
