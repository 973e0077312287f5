"""Entry points that run the audits and data quality checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.layers.bronze import validate_responses
from coinstrata.layers.gold import with_gold_names
from coinstrata.layers.silver import clean_quotes, build_snapshots
from coinstrata.operators.reuse import materialize
from coinstrata.plans.bronze_load import quarantine_responses
from coinstrata.quality import audits, loads, progress, quotes, responses
from coinstrata.reporting.star import Star
from coinstrata.sources.datasets import (
    read_bronze,
    read_delivery,
    read_load_log,
    read_responses,
    read_stored_coins,
)
from coinstrata.sources.lake import Lake


def bronze_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze records per date."""
    return audits.audit_bronze(read_bronze(spark, data_dir))


def silver_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize silver per date: coins, market cap, mean price vs. all-time high and tiers."""
    return audits.audit_silver(
        clean_quotes(build_snapshots(read_bronze(spark, data_dir)))
    )


def gold_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the facts that match both dimensions per date."""
    audit_columns = ["current_price", "ath", "market_cap"]
    return audits.audit_gold(
        Star.from_bronze(read_bronze(spark, data_dir), audit_columns)
    )


def fact_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize facts with no match in the stored coin dimension per date."""
    facts = with_gold_names(build_snapshots(read_bronze(spark, data_dir)))
    return audits.audit_orphans(facts, read_stored_coins(spark, data_dir))


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed response and quarantine the invalid ones in a temporary lake."""
    validated = materialize(
        validate_responses(read_responses(spark, data_dir)).drop("records")
    )
    quarantine_responses(Lake.temporary(spark), validated)
    return validated.select("response_id", "verdict", "record_count", "bad_field")


def ingest_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ingestion run as loaded, skipped or failed."""
    validated = validate_responses(read_responses(spark, data_dir))
    return responses.classify_runs(validated, read_bronze(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and types observed in the source's coin objects over time."""
    return responses.detect_schema_drift(read_responses(spark, data_dir))


def bronze_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what deduplication drops, per coin and date."""
    return loads.duplicate_report(read_bronze(spark, data_dir))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric source field per date."""
    return loads.column_profile(read_bronze(spark, data_dir))


def load_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze load statistics for every calendar day, including missing days."""
    return loads.calendar_gaps(read_bronze(spark, data_dir))


def load_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze dates not yet loaded into silver or gold, according to the load log."""
    return progress.find_pending_loads(
        read_bronze(spark, data_dir), read_load_log(spark, data_dir)
    )


def ignored_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery's late-arriving coins and corrections for dates already loaded."""
    return loads.find_late_records(
        read_bronze(spark, data_dir), read_delivery(spark, data_dir)
    )


def quote_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quote age at ingestion time per date."""
    return quotes.compute_freshness(build_snapshots(read_bronze(spark, data_dir)))


def quote_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid snapshots in a temporary lake and return one row per rule violation."""
    lake = Lake.temporary(spark)
    quotes.validate_and_store_quotes(
        lake, build_snapshots(read_bronze(spark, data_dir))
    )
    return quotes.read_quarantined_quotes(lake).select(
        "id",
        "ingestion_date",
        F.explode("broken_rules").alias("rule_name"),
        "ingestion_ts",
    )
