"""Incremental loads, rebuilds and upserts of the silver table."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from coinstrata.layers.silver import SNAPSHOT_KEY, build_silver, merge_silver
from coinstrata.operators.dates import count_rows_by_date
from coinstrata.plans.incremental import LoadReport, log_load_report, find_missing_dates
from coinstrata.sources.lake import Lake
from coinstrata.sources.tables import FEW_DATES, LOAD


def load_silver(lake: Lake, list_size: int | None = None) -> LoadReport:
    """Append the bronze dates missing from silver, including any new bronze columns.

    If ``list_size`` is set, keep only that many of the largest coins per date.
    """
    return rebuild_silver(lake, find_missing_dates(lake.bronze, lake.silver), list_size)


def rebuild_silver(
    lake: Lake, dates: list[dt.date], list_size: int | None = None
) -> LoadReport:
    """Rebuild ``dates`` from raw records in one write, replacing their existing silver rows."""
    if not dates:
        return log_load_report(LoadReport("silver"))
    raw = read_raw_records(lake, dates)
    observation = Observation()
    silver = build_silver(
        raw.observe(observation, F.count("*").alias("rows")), list_size, order=LOAD
    )
    table = lake.silver
    write = table.append if table.dates().isdisjoint(dates) else table.replace_dates
    rows_written = write(silver, rebalance=len(dates) > FEW_DATES)
    rows_unlisted = (
        0
        if list_size is None
        else raw.select(*SNAPSHOT_KEY).distinct().count() - rows_written
    )
    return log_load_report(
        LoadReport(
            "silver",
            observation.get["rows"],
            rows_written,
            dates,
            rows_unlisted=rows_unlisted,
        )
    )


def read_raw_records(lake: Lake, dates: Collection[dt.date]) -> DataFrame:
    """Read bronze rows and corrections for ``dates``. Ordering by ``load`` puts bronze first."""
    bronze = lake.bronze.read(dates).withColumn(LOAD, F.lit(""))
    if lake.corrections.dates().isdisjoint(dates):
        return bronze
    corrections = lake.corrections.read_unsettled(dates)
    return bronze.unionByName(corrections, allowMissingColumns=True).select(
        *bronze.columns
    )


def upsert_silver(lake: Lake, delivery: DataFrame) -> LoadReport:
    """Upsert a delivery of bronze rows into silver.

    Only the affected dates are read and rewritten, in a single write. The schema does not evolve:
    incoming columns that are not in silver are dropped.
    """
    counts_by_date = count_rows_by_date(delivery)
    if not counts_by_date:
        return log_load_report(LoadReport("silver"))
    existing = lake.silver.read(counts_by_date.keys())
    common_columns = [name for name in delivery.columns if name in existing.columns]
    merged = merge_silver(existing, delivery.select(*common_columns))
    rows_written = lake.silver.replace_dates(
        merged, rebalance=len(counts_by_date) > FEW_DATES
    )
    rows_read = existing.count() + sum(counts_by_date.values())
    return log_load_report(
        LoadReport("silver", rows_read, rows_written, sorted(counts_by_date))
    )
