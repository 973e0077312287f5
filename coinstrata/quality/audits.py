"""Daily audit summaries for each layer, newest first, and star schema integrity checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.market import (
    DOMINANCE_PLACES,
    PRICE_VS_ATH_PLACES,
    in_billions,
)
from coinstrata.functions.numbers import exact_mean, to_wide_decimal
from coinstrata.reporting.star import Star


def audit_bronze(bronze: DataFrame) -> DataFrame:
    """Count records per date to reveal gaps and duplicate runs."""
    per_date = bronze.groupBy("ingestion_date").agg(F.count("*").alias("total_records"))
    return _sort_by_date_desc(per_date)


def audit_silver(silver: DataFrame) -> DataFrame:
    """Return the coin count, market cap, mean price vs. all-time high and tier count per date."""
    per_date = silver.groupBy("ingestion_date").agg(
        F.count("*").alias("total_coins"),
        _market_cap_in_billions().alias("total_market_cap_usd_bn"),
        _rounded_mean("price_vs_ath_pct", PRICE_VS_ATH_PLACES).alias(
            "avg_price_vs_ath_pct"
        ),
        F.count_distinct("market_cap_category").alias("cap_categories"),
    )
    return _sort_by_date_desc(per_date)


def audit_gold(star: Star) -> DataFrame:
    """Summarize the facts that match both dimensions per date, including mean dominance."""
    per_date = (
        star.matched()
        .groupBy("ingestion_date", "year", "month_name")
        .agg(*_fact_audit_aggregates())
    )
    return _sort_by_date_desc(per_date)


def audit_gold_and_orphans(star: Star) -> DataFrame:
    """Compute the gold audit and count the ``orphan_facts`` it excludes, using a single join."""
    is_orphan = F.col("is_orphan")
    audit_columns = [
        "coin_id",
        "market_cap",
        "price_vs_ath_pct",
        "market_dominance_pct",
    ]
    per_date = (
        star.checked()
        .withColumns({name: F.when(~is_orphan, F.col(name)) for name in audit_columns})
        .groupBy("ingestion_date", "year", "month_name")
        .agg(*_fact_audit_aggregates(), F.count_if(is_orphan).alias("orphan_facts"))
    )
    return _sort_by_date_desc(per_date)


def audit_orphans(facts: DataFrame, coins: DataFrame) -> DataFrame:
    """Summarize facts with no match in ``coins`` per date. The gold audit silently drops them."""
    is_orphan = F.col("_is_known").isNull()
    market_cap = F.col("market_cap")
    market_cap_desc_key = F.struct(
        market_cap.isNull(), F.bitwise_not(market_cap), "coin_id"
    )
    return (
        facts.join(
            coins.select("coin_id", F.lit(True).alias("_is_known")), "coin_id", "left"
        )
        .groupBy("ingestion_date")
        .agg(
            F.count("*").alias("facts"),
            F.count_if(is_orphan).alias("orphan_facts"),
            F.sum(F.when(is_orphan, market_cap)).alias("orphan_market_cap"),
            F.min(F.when(is_orphan, market_cap_desc_key))["coin_id"].alias(
                "largest_orphan"
            ),
        )
    )


def _fact_audit_aggregates() -> list[Column]:
    return [
        F.count_distinct("coin_id").alias("total_coins"),
        _market_cap_in_billions().alias("market_cap_usd_bn"),
        _rounded_mean("price_vs_ath_pct", PRICE_VS_ATH_PLACES).alias("avg_vs_ath_pct"),
        _rounded_mean("market_dominance_pct", DOMINANCE_PLACES).alias(
            "avg_dominance_pct"
        ),
    ]


def _market_cap_in_billions() -> Column:
    return in_billions(F.sum(to_wide_decimal(F.col("market_cap"))))


def _rounded_mean(column: str, places: int) -> Column:
    return F.round(exact_mean(F.col(column), places), places)


def _sort_by_date_desc(per_date: DataFrame) -> DataFrame:
    # One row per date fits in a single partition, which avoids the sampling pass of a global sort.
    return per_date.repartition(1).sortWithinPartitions(F.desc("ingestion_date"))
