"""Publish gold as external catalog tables backed by plain Parquet folders.

A published folder contains exactly the current rows, so any tool can read it. Published files are
never overwritten: dimensions get a new folder on each publish, and new fact dates are appended to
the latest *version* of the fact table. A new version is created only if a published date was
corrected or partially written. Every step is safe to retry, and the catalog points to a folder only
once it is complete.
"""

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from coinstrata import schemas
from coinstrata.plans.incremental import LoadReport, log_load_report
from coinstrata.reporting.star import Star
from coinstrata.sources.folders import (
    list_names,
    qualify_path,
    to_sql_literal,
    write_file,
)
from coinstrata.sources.lake import Lake
from coinstrata.sources.tables import Table

_DATE_PARTITION_PREFIX = "ingestion_date="
_COMPLETION_MARKER_PREFIX = "_complete-"


def publish_gold(lake: Lake, database: str = "gold") -> list[LoadReport]:
    """Publish ``dim_coin``, ``dim_date`` and then ``fact_prices`` to ``database``.

    Run this between loads. The tables are visible to other sessions that share the same catalog.
    """
    spark = lake.spark
    publish_root = qualify_path(lake.spark, f"{lake.root}/published")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {to_sql_literal(publish_root)}"
    )
    star, reports = Star.stored(lake, dates=()), []
    for name, dim_df in [("dim_coin", star.coins), ("dim_date", star.dates)]:
        published_table = Table(spark, f"{publish_root}/{name}")
        rows_written = published_table.overwrite(dim_df)
        _register_external_table(
            spark, f"`{database}`.{name}", published_table.folders()[0], dim_df.schema
        )
        reports.append(
            log_load_report(
                LoadReport(f"{database}.{name}", rows_written, rows_written)
            )
        )

    fact_state = lake.fact_prices.state()
    versions_root = f"{publish_root}/fact_prices"
    version_path, dates = _resolve_target_version(lake, versions_root)
    facts_df = lake.fact_prices.read(dates)
    facts_df.write.mode("append").partitionBy("ingestion_date").parquet(version_path)
    if (marker := _COMPLETION_MARKER_PREFIX + fact_state) not in list_names(
        spark, version_path
    ):
        write_file(spark, f"{version_path}/{marker}", b"")
    _register_external_table(
        spark,
        f"`{database}`.fact_prices",
        version_path,
        schemas.FACT_PRICES,
        "ingestion_date",
    )
    rows_written = facts_df.count()
    return [
        *reports,
        log_load_report(
            LoadReport(f"{database}.fact_prices", rows_written, rows_written, dates)
        ),
    ]


def _resolve_target_version(
    lake: Lake, versions_root: str
) -> tuple[str, list[dt.date]]:
    """Return the version folder to publish facts to, and the dates missing from it."""
    fact_table = lake.fact_prices
    latest_version = max(map(int, list_names(lake.spark, versions_root)), default=0)
    names = list_names(lake.spark, f"{versions_root}/{latest_version:06d}")
    published_dates = set(
        map(dt.date.fromisoformat, _extract_suffixes(_DATE_PARTITION_PREFIX, names))
    )
    published_states = sorted(
        _extract_suffixes(_COMPLETION_MARKER_PREFIX, names),
        key=lambda state: -int(state.partition(".")[0]),
    )
    is_current = bool(
        published_states
    ) and published_dates <= fact_table.dates() - fact_table.dates_changed_since(
        published_states[0]
    )
    if is_current and "_temporary" not in names:
        return f"{versions_root}/{latest_version:06d}", sorted(
            fact_table.dates() - published_dates
        )
    return f"{versions_root}/{latest_version + 1:06d}", sorted(fact_table.dates())


def _extract_suffixes(prefix: str, names: list[str]) -> list[str]:
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def _register_external_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    partition_by: str | None = None,
) -> None:
    """Create or update the external table ``name`` so that it points to ``location``."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not a published table")
        metadata = {
            row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        if not partition_by:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {to_sql_literal(location)}")
        elif qualify_path(spark, metadata["Location"]) != location:
            # Partitions keep their own locations, so recreate the table for a new version.
            spark.sql(f"DROP TABLE {name}")
    partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet {partition_clause} "
        f"LOCATION {to_sql_literal(location)}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
