"""Daily market concentration and index weights for coins with a positive market cap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.numbers import safe_divide, to_wide_decimal
from coinstrata.operators.dates import broadcast_join_on_date
from coinstrata.operators.ordered import OrderedGroups


def concentration(series: DataFrame) -> DataFrame:
    """Compute the daily top-10 share, Herfindahl index, Gini and coin count covering 90% of cap."""
    cap = F.col("market_cap")
    coin_count = F.col("group_size")
    total = F.col("group_total")
    position = F.col("position")
    running_total = F.col("running_total")
    share = safe_divide(cap, total)
    return (
        _order_by_market_cap_desc(series)
        .with_running_total(to_wide_decimal(cap))
        .groupBy("ingestion_date")
        .agg(
            F.count("*").alias("coins"),
            F.max(F.when(position <= 10, safe_divide(running_total, total))).alias(
                "top10_share"
            ),
            F.sum(share * share).alias("hhi"),
            F.sum(share * (coin_count + 1 - 2 * position) / coin_count).alias("gini"),
            F.min(F.when(running_total * 10 >= total * 9, position)).alias(
                "coins_for_90_pct"
            ),
        )
    )


def capped_weights(series: DataFrame, max_weight_multiple: float = 5) -> DataFrame:
    """Compute market-cap index weights, capped at ``max_weight_multiple`` times the equal weight.

    Iteratively redistributing excess weight leaves the largest coins at the maximum weight and
    scales all others by a common factor. Each possible number of capped coins implies a candidate
    factor, and the largest candidate is the solution, so no iteration is needed.
    """
    if max_weight_multiple < 1:
        raise ValueError("weights below the equal weight cannot add up to 1")
    cap = F.col("market_cap")
    total = F.col("group_total")
    max_weight = max_weight_multiple / F.col("group_size")
    remaining_weight = 1 - (F.col("position") - 1) * max_weight
    remaining_cap = total - F.col("running_total") + cap

    ordered = _order_by_market_cap_desc(series)
    daily_factors = (
        ordered.with_running_total(to_wide_decimal(cap))
        .groupBy("ingestion_date")
        .agg(
            F.max(total).cast("double").alias("total"),
            F.max(max_weight).alias("ceiling"),
            F.max(safe_divide(remaining_weight, remaining_cap)).alias(
                "weight_per_dollar"
            ),
        )
    )
    return broadcast_join_on_date(ordered.rows, daily_factors).select(
        "ingestion_date",
        "coin_id",
        safe_divide(cap, F.col("total")).alias("raw_weight"),
        F.least("ceiling", cap * F.col("weight_per_dollar")).alias("capped_weight"),
    )


def _order_by_market_cap_desc(series: DataFrame) -> OrderedGroups:
    caps = series.filter(F.col("market_cap") > 0).select(
        "ingestion_date", "coin_id", "market_cap"
    )
    return OrderedGroups(
        caps, ["ingestion_date"], "market_cap", spread_by="coin_id", descending=True
    )
