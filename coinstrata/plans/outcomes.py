"""Post-load audits and summaries, computed by reading back the stored tables."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from coinstrata.operators.dates import is_in_dates
from coinstrata.plans.gold_load import assert_no_orphans
from coinstrata.plans.incremental import LoadReport
from coinstrata.quality.audits import audit_bronze, audit_gold_and_orphans, audit_silver
from coinstrata.reporting.star import Star
from coinstrata.sources.lake import Lake

logger = logging.getLogger(__name__)


def audit_loads(lake: Lake, reports: list[LoadReport]) -> dict[str, list[Row]]:
    """Audit the dates written in ``reports``, logging and returning one row per layer and date.

    The join used for the gold audit also detects orphan facts, which raise ``IntegrityError``.
    """
    dates_by_table = {report.table: report.dates_written for report in reports}
    audits = {"bronze": [], "silver": [], "gold": []}
    if dates := dates_by_table.get("bronze"):
        audits["bronze"] = audit_bronze(lake.bronze.read(dates)).collect()
    if dates := dates_by_table.get("silver"):
        audits["silver"] = audit_silver(lake.silver.read(dates)).collect()
    if dates := dates_by_table.get("fact_prices"):
        audits["gold"] = audit_gold_and_orphans(Star.stored(lake, dates)).collect()
    for layer, rows in audits.items():
        for row in rows:
            metrics = (f"{name}={value}" for name, value in row.asDict().items())
            logger.info("%s audit: %s", layer, " ".join(metrics))
    assert_no_orphans(sum(row.orphan_facts for row in audits["gold"]))
    return audits


def coin_coverage(star: Star, backfilled_dates: list[dt.date]) -> DataFrame:
    """Return the coin dimension with each coin's latest date and total and backfilled day counts."""
    coverage_df = star.facts.groupBy("coin_id").agg(
        F.max("ingestion_date").alias("as_of_date"),
        F.count("*").alias("fact_days"),
        F.count_if(is_in_dates(backfilled_dates)).alias("backfilled_days"),
    )
    return star.coins.join(coverage_df, "coin_id")


def summarize_layers(lake: Lake, reports: list[LoadReport]) -> DataFrame:
    """Return row count and market cap per silver and gold date, flagging the dates just loaded."""
    dates_by_table = {report.table: report.dates_written for report in reports}

    def summarize_layer(layer: str, table_name: str) -> DataFrame:
        is_new = is_in_dates(dates_by_table.get(table_name, ()))
        return (
            lake.layer_tables()[table_name]
            .read()
            .groupBy("ingestion_date")
            .agg(
                F.count("*").alias("row_count"),
                F.sum("market_cap").alias("total_market_cap"),
            )
            .select(
                F.lit(layer).alias("layer"),
                "ingestion_date",
                F.when(is_new, "loaded").otherwise("kept").alias("action"),
                "row_count",
                "total_market_cap",
            )
        )

    return summarize_layer("silver", "silver").unionByName(
        summarize_layer("gold", "fact_prices")
    )
