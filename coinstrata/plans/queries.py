"""Trial runs of the load jobs.

Each function runs a job on a data folder and returns the job's output. Jobs run in a temporary lake
whose bronze table is seeded with the folder's raw history.
"""

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata import schemas
from coinstrata.analytics.listing import TOP_LIST_SIZE
from coinstrata.layers.gold import COIN_ATTRIBUTES, build_dim_date, dim_coin_from_bronze
from coinstrata.layers.silver import with_merge_action
from coinstrata.operators.dates import distinct_dates, is_in_dates
from coinstrata.plans.bronze_load import append_delivery, ingest_responses
from coinstrata.plans.gold_load import load_gold, overwrite_dimension, upsert_dim_coin
from coinstrata.plans.outcomes import coin_coverage
from coinstrata.plans.publish import publish_gold
from coinstrata.plans.refresh import (
    backfill,
    refresh_downstream_layers,
    apply_corrections,
    load_delivery,
    refresh,
)
from coinstrata.plans.silver_load import load_silver, upsert_silver
from coinstrata.reporting.star import Star
from coinstrata.sources import datasets
from coinstrata.sources.lake import Lake
from coinstrata.sources.tables import add_missing_columns


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh on landed responses and return all facts with current names and tiers."""
    history = datasets.read_bronze(spark, data_dir)
    lake = Lake.temporary(spark, history)
    refresh_downstream_layers(lake)
    refresh(
        spark,
        datasets.dataset_path(data_dir, "market_responses"),
        lake.root,
        history=history,
    )
    dimension_cols = [
        "coin_id",
        "ingestion_date",
        "date_id",
        "name",
        "market_cap_category",
    ]
    return Star.stored(lake).labelled().select(*dimension_cols, *schemas.FACT_METRICS)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed responses and return the rows added to bronze."""
    lake = _create_lake_from_history(spark, data_dir)
    report = ingest_responses(lake, datasets.read_responses(spark, data_dir))
    return lake.bronze.read(report.dates_written)


def bronze_append_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivery's new dates, including its new column, and return all of bronze."""
    lake = _create_lake_from_history(spark, data_dir)
    delivery = datasets.read_delivery(spark, data_dir)
    append_delivery(lake, delivery)
    return add_missing_columns(lake.bronze.read(), delivery.schema)


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table from all of bronze and return it."""
    lake = _create_lake_from_history(spark, data_dir)
    load_silver(lake)
    return lake.silver.read()


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load a delivery that adds a column and return all of silver."""
    lake = _create_lake_from_history(spark, data_dir)
    load_silver(lake)
    delivery = datasets.read_delivery(spark, data_dir)
    append_delivery(lake, delivery)
    load_silver(lake)
    return add_missing_columns(lake.silver.read(), delivery.schema)


def silver_correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery into silver and return the rows for its dates with their merge actions."""
    lake = _create_lake_from_history(spark, data_dir)
    load_silver(lake)
    delivery = datasets.read_delivery(spark, data_dir)
    dates = distinct_dates(delivery)
    before_df = lake.silver.read(dates)
    upsert_silver(lake, delivery)
    return with_merge_action(lake.silver.read(dates), before_df)


def gold_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the stored silver table and return its fact table."""
    lake = _create_lake_from_history(spark, data_dir)
    load_silver(lake)
    load_gold(lake)
    return lake.fact_prices.read()


def gold_dim_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the coin dimension and return it sorted by rank."""
    table = Lake.temporary(spark).dim_coin
    overwrite_dimension(
        "dim_coin", table, dim_coin_from_bronze(datasets.read_bronze(spark, data_dir))
    )
    return table.read().orderBy("current_rank", "coin_id")


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the date dimension and return it in ascending date order."""
    table = Lake.temporary(spark).dim_date
    overwrite_dimension(
        "dim_date", table, build_dim_date(datasets.read_bronze(spark, data_dir))
    )
    return table.read().orderBy("ingestion_date")


def dim_coin_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest attributes into the coin dimension and return it with merge actions."""
    lake = Lake.temporary(spark)
    lake.dim_coin.overwrite(datasets.read_stored_coins(spark, data_dir))
    merge_actions = upsert_dim_coin(
        lake, dim_coin_from_bronze(datasets.read_bronze(spark, data_dir))
    )
    return lake.dim_coin.read().join(merge_actions, "coin_id")


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing past dates and return the coin dimension with each coin's day counts."""
    lake = _create_lake_from_history(spark, data_dir)
    refresh_downstream_layers(lake)
    bronze_report, *_ = backfill(lake, datasets.read_delivery(spark, data_dir))
    return coin_coverage(Star.stored(lake), bronze_report.dates_written)


def refresh_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same delivery twice and return each table's row counts and status per run."""
    lake = _create_lake_from_history(spark, data_dir)
    refresh_downstream_layers(lake)
    delivery = datasets.read_delivery(spark, data_dir)
    tables = lake.layer_tables()
    counts = [
        (
            run_number,
            report.table,
            report.rows_written,
            tables[report.table].read().count(),
            report.status,
        )
        for run_number in (1, 2)
        for report in load_delivery(lake, delivery)
    ]
    return spark.createDataFrame(
        counts,
        "run_number int, table_name string, rows_written bigint, rows_after bigint, status string",
    )


def gold_correction_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery and return all facts with coin attributes and a ``restated`` flag."""
    lake = _create_lake_from_history(spark, data_dir)
    refresh_downstream_layers(lake)
    *_, fact_report = apply_corrections(lake, datasets.read_delivery(spark, data_dir))
    return _read_facts_with_coins(lake).withColumn(
        "restated", is_in_dates(fact_report.dates_written)
    )


def top_list_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facts with coin attributes after two loads limited to each date's top 100 coins."""
    lake = _create_lake_from_history(spark, data_dir)
    refresh_downstream_layers(lake, list_size=TOP_LIST_SIZE)
    load_delivery(lake, datasets.read_delivery(spark, data_dir), TOP_LIST_SIZE)
    return _read_facts_with_coins(lake)


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish before and after loading the delivery, and return the union of the catalog tables."""
    lake = _create_lake_from_history(spark, data_dir)
    database = f"trial_{uuid.uuid4().hex}"
    refresh_downstream_layers(lake)
    publish_gold(lake, database)
    load_delivery(lake, datasets.read_delivery(spark, data_dir))
    publish_gold(lake, database)
    tables = (
        spark.table(f"{database}.{name}").select(
            F.lit(name).alias("table_name"), *schema.names
        )
        for name, schema in [
            ("fact_prices", schemas.FACT_PRICES),
            ("dim_coin", schemas.DIM_COIN),
            ("dim_date", schemas.DIM_DATE),
        ]
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def _read_facts_with_coins(lake: Lake) -> DataFrame:
    return (
        Star.stored(lake)
        .labelled()
        .select(*schemas.FACT_PRICES.names, *COIN_ATTRIBUTES)
    )


def _create_lake_from_history(spark: SparkSession, data_dir: str) -> Lake:
    return Lake.temporary(spark, datasets.read_bronze(spark, data_dir))
