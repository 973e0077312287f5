"""Listing analytics: top-N lists, ranks, listing periods and tier transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.analytics.series import lag_if_date_matches, coin_date_window
from coinstrata.functions.market import dominance_pct, market_cap_category
from coinstrata.functions.numbers import safe_divide, to_wide_decimal
from coinstrata.operators.dates import broadcast_join_on_date
from coinstrata.operators.ordered import OrderedGroups
from coinstrata.operators.top import top_n

TOP_LIST_SIZE = 100


def get_top_coins(series: DataFrame, size: int = TOP_LIST_SIZE) -> DataFrame:
    """Return the top ``size`` coins by market cap per date, with their ``list_position``."""
    sort_order = [F.desc_nulls_last("market_cap"), F.asc("coin_id")]
    return top_n(series, ["ingestion_date"], sort_order, size)


def top_list_dominance(series: DataFrame, size: int = TOP_LIST_SIZE) -> DataFrame:
    """Return each date's top list, with each coin's share of that list's total market cap."""
    cap = F.col("market_cap")
    list_total = F.sum(to_wide_decimal(cap)).over(Window.partitionBy("ingestion_date"))
    return get_top_coins(series, size).select(
        "ingestion_date",
        "list_position",
        "coin_id",
        "name",
        cap,
        dominance_pct(cap, list_total).alias("market_dominance_pct"),
    )


def top_list_moves(series: DataFrame, size: int = TOP_LIST_SIZE) -> DataFrame:
    """Return the coins that ``entered`` or ``left`` the top list between consecutive load dates."""
    position_map = F.map_from_entries(
        F.collect_list(F.struct("coin_id", "list_position"))
    )
    top_lists = (
        get_top_coins(series, size)
        .groupBy("ingestion_date")
        .agg(position_map.alias("places"))
    )
    date_window = Window.orderBy("ingestion_date")
    lagged_lists = top_lists.withColumns(
        {
            "previous_date": F.lag("ingestion_date").over(date_window),
            "previous_places": F.lag("places").over(date_window),
        }
    )
    coin_ids = F.array_union(F.map_keys("places"), F.map_keys("previous_places"))
    rank = F.col("places")[F.col("coin_id")]
    previous_rank = F.col("previous_places")[F.col("coin_id")]
    return (
        lagged_lists.withColumn("coin_id", F.explode(coin_ids))
        .filter(rank.isNull() | previous_rank.isNull())
        .select(
            "ingestion_date",
            "coin_id",
            "previous_date",
            F.when(previous_rank.isNull(), "entered")
            .otherwise("left")
            .alias("movement"),
            F.coalesce(rank, previous_rank).alias("list_position"),
        )
    )


def top_movers(series: DataFrame, size: int = 10) -> DataFrame:
    """Return the top 24-hour gainers and losers per date and market cap tier."""
    change = F.col("price_change_percentage_24h")
    group_cols = ["ingestion_date", "market_cap_category", "direction"]
    movers = series.filter(change != 0).select(
        "ingestion_date",
        market_cap_category(F.col("market_cap")).alias("market_cap_category"),
        F.when(change > 0, "gainer").otherwise("loser").alias("direction"),
        "coin_id",
        change,
    )
    ranked_movers = top_n(
        movers, group_cols, [F.abs(change).desc(), F.asc("coin_id")], size
    )
    return ranked_movers.select(*group_cols, "list_position", "coin_id", change)


def cap_ranks(series: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rank coins by market cap per date and compute the rank gain since the previous load.

    ``calendar`` is the load calendar of the same history. Coins without a positive market cap
    have a null rank.
    """
    caps = series.select(
        "ingestion_date",
        "coin_id",
        F.greatest("market_cap", F.lit(0)).alias("cap"),
        F.col("market_cap_rank").alias("source_rank"),
    )
    ordered = OrderedGroups(
        caps, ["ingestion_date"], "cap", spread_by="coin_id", descending=True
    )
    ranked = ordered.with_rank("rank").withColumns(
        {
            "cap_rank": F.when(F.col("cap") > 0, F.col("rank")),
            "day": F.unix_date("ingestion_date"),
        }
    )
    rank_gain = lag_if_date_matches(F.col("previous_date"), "cap_rank") - F.col(
        "cap_rank"
    )
    return broadcast_join_on_date(ranked, calendar).select(
        "ingestion_date",
        "coin_id",
        "cap_rank",
        "source_rank",
        rank_gain.alias("places_gained"),
    )


def listing_spells(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each coin's continuous listing periods from bronze rows or a coin series.

    Dates without a load do not count as gaps.
    """
    coin_dates = (
        rows.withColumnRenamed("id", "coin_id")
        .select("coin_id", "ingestion_date")
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy("coin_id").orderBy("ingestion_date")
    )
    numbered = broadcast_join_on_date(
        coin_dates.withColumn("visit_number", row_number), calendar
    )
    # Gaps and islands: load number minus row number is constant within a listing period.
    return (
        numbered.groupBy(
            "coin_id", (F.col("load_number") - F.col("visit_number")).alias("missed")
        )
        .agg(
            F.min("ingestion_date").alias("first_date"),
            F.max("ingestion_date").alias("last_date"),
            F.count("*").alias("listed_days"),
            F.bool_or(F.col("next_date").isNull()).alias("is_open"),
        )
        .drop("missed")
    )


def tier_transitions(series: DataFrame) -> DataFrame:
    """Compute tier transition counts and probabilities between consecutive coin snapshots."""
    transition_cols = ["from_tier", "to_tier"]
    coin_transitions = (
        series.withColumn("to_tier", market_cap_category(F.col("market_cap")))
        .withColumn("from_tier", F.lag("to_tier").over(coin_date_window()))
        .filter(F.col("from_tier").isNotNull())
        .groupBy("coin_id", *transition_cols)
        .count()
    )
    matrix = coin_transitions.groupBy(*transition_cols).agg(
        F.sum("count").alias("transitions"), F.count("*").alias("coins")
    )
    from_tier_total = F.sum("transitions").over(Window.partitionBy("from_tier"))
    return matrix.withColumn(
        "probability", safe_divide(F.col("transitions"), from_tier_total)
    )
