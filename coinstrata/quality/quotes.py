"""Freshness and validity checks on snapshots, run before missing values are filled."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.instants import SECONDS_PER_DAY
from coinstrata.functions.numbers import positive_or_null
from coinstrata.operators.dates import broadcast_join_on_date
from coinstrata.operators.ordered import OrderedGroups
from coinstrata.sources.lake import Lake

logger = logging.getLogger(__name__)


def compute_freshness(
    snapshots: DataFrame, load_interval_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Summarize quote age at ingestion per date. Quotes older than one load interval are stale."""
    age = F.col("age")
    ages = snapshots.select(
        "id",
        "ingestion_date",
        ((F.unix_micros("ingestion_ts") - F.unix_micros("last_updated")) / 1e6).alias(
            "age"
        ),
    )
    ordered = OrderedGroups(ages, ["ingestion_date"], "age", spread_by="id")
    counts = ordered.rows.groupBy("ingestion_date").agg(
        F.count("*").alias("coins"),
        F.count_if(age.isNull()).alias("unreadable_quotes"),
        F.count_if(age < 0).alias("future_quotes"),
        F.count_if(age > load_interval_seconds).alias("stale_quotes"),
        F.max(age).alias("max_age_seconds"),
    )
    return broadcast_join_on_date(counts, ordered.median("median_age_seconds")).select(
        *counts.columns[:-1], "median_age_seconds", "max_age_seconds"
    )


def quote_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. A null result is not a violation."""
    price = F.col("current_price")
    return {
        "no_price": positive_or_null(price).isNull(),
        "no_market_cap": positive_or_null(F.col("market_cap")).isNull(),
        "inverted_range": F.col("low_24h") > F.col("high_24h"),
        "above_ath": price > positive_or_null(F.col("ath")),
        "supply_above_max": F.col("circulating_supply")
        > positive_or_null(F.col("max_supply")),
        "bad_timestamp": F.col("last_updated").isNull(),
    }


def with_rule_violations(snapshots: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the names of the rules that each snapshot violates."""
    violations = [
        F.when(is_violated, name).otherwise("")
        for name, is_violated in quote_rules().items()
    ]
    return snapshots.withColumn(
        "broken_rules", F.array_remove(F.array(*violations), "")
    )


def validate_and_store_quotes(lake: Lake, snapshots: DataFrame) -> None:
    """Validate each snapshot and store it as passed or quarantined.

    Both outcomes are partitions of one write, so even a failed run cannot leave a snapshot in both.
    """
    outcome = F.when(F.size("broken_rules") == 0, "passed").otherwise("quarantined")
    validated = with_rule_violations(snapshots).withColumn("outcome", outcome)
    logger.info(
        "%d quotes screened", lake.screened_quotes.overwrite(validated, "outcome")
    )


def read_valid_quotes(lake: Lake) -> DataFrame:
    """Read the snapshots that passed validation."""
    return _read_quotes_by_outcome(lake, "passed").drop("broken_rules")


def read_quarantined_quotes(lake: Lake) -> DataFrame:
    """Read the snapshots that failed validation, with their ``broken_rules``."""
    return _read_quotes_by_outcome(lake, "quarantined")


def _read_quotes_by_outcome(lake: Lake, outcome: str) -> DataFrame:
    return (
        lake.screened_quotes.read().filter(F.col("outcome") == outcome).drop("outcome")
    )
