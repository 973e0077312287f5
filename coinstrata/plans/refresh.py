"""Pipeline entry points that load new data through all layers.

Layers are loaded in order, and any error aborts the run. Completed writes are not rolled back, and
the next run resumes from that point.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from coinstrata.operators.dates import filter_by_dates
from coinstrata.plans.bronze_load import append_delivery, ingest_responses
from coinstrata.plans.gold_load import load_gold, invalidate_dim_coin, store_gold
from coinstrata.plans.incremental import LoadReport
from coinstrata.plans.outcomes import audit_loads
from coinstrata.plans.silver_load import load_silver, rebuild_silver, upsert_silver
from coinstrata.sources.lake import Lake
from coinstrata.sources.landing import read_landing


@dataclass(frozen=True)
class RefreshReport:
    """Per-table load reports and per-layer audit results for the dates written."""

    loads: list[LoadReport]
    audits: dict[str, list[Row]]


def refresh(
    spark: SparkSession,
    landing_path: str,
    lake_root: str,
    *,
    layout: str = "parquet",
    fetched_at: dt.datetime | None = None,
    history: DataFrame | None = None,
    list_size: int | None = None,
) -> RefreshReport:
    """Run the daily load of the responses in ``landing_path`` into the lake at ``lake_root``.

    ``layout`` and ``fetched_at`` are passed to :func:`read_landing`, and ``history`` is passed to
    :class:`Lake`. If ``list_size`` is set, silver and gold keep only that many of the largest coins
    for each new date. The load is idempotent: rerunning it changes no table's rows.
    """
    lake = Lake(spark, lake_root, history)
    responses = read_landing(spark, landing_path, layout, fetched_at)
    reports = [
        ingest_responses(lake, responses),
        load_silver(lake, list_size),
        *store_gold(lake),
    ]
    return RefreshReport(reports, audit_loads(lake, reports))


def refresh_downstream_layers(
    lake: Lake, reread_history: bool = False, list_size: int | None = None
) -> list[LoadReport]:
    """Sync silver and gold with bronze. The gold load runs even if silver is up to date."""
    return [load_silver(lake, list_size), *load_gold(lake, reread_history)]


def load_delivery(
    lake: Lake, delivery: DataFrame, list_size: int | None = None
) -> list[LoadReport]:
    """Load the new dates in a delivery of already typed bronze rows through all layers."""
    return [
        append_delivery(lake, delivery),
        *refresh_downstream_layers(lake, list_size=list_size),
    ]


def backfill(
    lake: Lake, delivery: DataFrame, list_size: int | None = None
) -> list[LoadReport]:
    """Backfill missing dates before bronze's latest date, ignoring the delivery's other rows."""
    latest_date = max(lake.bronze.dates(), default=None)
    return load_delivery(
        lake, delivery.filter(F.col("ingestion_date") < F.lit(latest_date)), list_size
    )


def apply_corrections(
    lake: Lake, delivery: DataFrame, list_size: int | None = None
) -> list[LoadReport]:
    """Load a delivery, upserting rows for loaded dates into silver and gold instead of skipping them.

    Late-arriving rows are also stored raw, so a silver rebuild includes them. Silver is brought up
    to date before the upsert, because a date containing only corrections would appear to be loaded.

    With ``list_size``, a correction can move one coin into the top N and displace another, so the
    corrected dates are rebuilt from all of their raw rows.
    """
    bronze_report = append_delivery(lake, delivery)
    corrections_df = filter_by_dates(delivery, bronze_report.dates_skipped)
    if bronze_report.dates_skipped:
        lake.corrections.append(corrections_df)
    silver_report = load_silver(lake, list_size)
    if list_size is not None and bronze_report.dates_skipped:
        invalidate_dim_coin(lake)
        correction_report = rebuild_silver(lake, bronze_report.dates_skipped, list_size)
    else:
        correction_report = upsert_silver(lake, corrections_df)
    return [bronze_report, silver_report, correction_report, *load_gold(lake)]
