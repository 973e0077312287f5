"""Gold layer: a star schema with a daily price fact table and coin and date dimensions.

Silver rows with a null id count towards their date's market dominance, but are excluded from gold
because they have no dimension key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinstrata import schemas
from coinstrata.functions.calendar import calendar_attributes
from coinstrata.layers import silver as silver_layer
from coinstrata.operators.dates import broadcast_join_on_date

# Silver columns that are renamed in gold.
GOLD_COLUMN_MAPPING = {
    "id": "coin_id",
    "market_cap_rank": "current_rank",
    silver_layer.CHANGE_7D: "price_change_pct_7d",
    silver_layer.CHANGE_30D: "price_change_pct_30d",
}
COIN_ATTRIBUTES = [name for name in schemas.DIM_COIN.names if name != "coin_id"]
VERSIONED_ATTRIBUTES = ["symbol", "name", "market_cap_category"]


def with_gold_names(silver_df: DataFrame) -> DataFrame:
    """Drop silver rows with a null id and apply the gold column names."""
    return silver_df.filter(F.col("id").isNotNull()).withColumnsRenamed(
        GOLD_COLUMN_MAPPING
    )


def get_latest_per_coin(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return the ``attributes`` of each coin's most recent row on its latest ingestion date.

    Ties are broken by the greatest attribute values, so the result is independent of row order.
    """
    values = F.struct(*attributes).alias("values")
    latest = F.max(F.struct("ingestion_date", *silver_layer.RECENCY_COLUMNS, values))[
        "values"
    ]
    return (
        df.groupBy("coin_id").agg(latest.alias("latest")).select("coin_id", "latest.*")
    )


def build_dim_coin(silver_df: DataFrame) -> DataFrame:
    """Build the SCD Type 1 coin dimension from every coin's latest attributes, including nulls."""
    return get_latest_per_coin(with_gold_names(silver_df), COIN_ATTRIBUTES)


def dim_coin_from_bronze(bronze_df: DataFrame) -> DataFrame:
    """Build the coin dimension directly from bronze, shuffling by coin instead of by snapshot."""
    return build_dim_coin(
        silver_layer.clean_quotes(silver_layer.with_quote_time(bronze_df))
    )


def build_dim_date(df: DataFrame) -> DataFrame:
    """Build the date dimension from the distinct ingestion dates, without filling gaps."""
    dates_df = df.select("ingestion_date").distinct()
    return dates_df.withColumns(calendar_attributes(F.col("ingestion_date")))


def build_facts(silver_df: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """Build one fact row per snapshot, with both dimension keys and the twelve metrics."""
    joined_df = broadcast_join_on_date(
        with_gold_names(silver_df), dim_date_df.select("ingestion_date", "date_id")
    )
    return joined_df.select(*schemas.FACT_PRICES.names)


def merge_coins(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert rows into the coin dimension, overwriting all attributes of matched coins.

    ``merge_action`` is ``inserted`` for a new coin, ``kept`` for a coin absent from ``updates_df``,
    and otherwise ``updated`` or ``unchanged``.
    """
    old, new = F.col("_old"), F.col("_new")
    attributes = F.struct(*COIN_ATTRIBUTES)
    joined_df = existing_df.select("coin_id", attributes.alias("_old")).join(
        updates_df.select("coin_id", attributes.alias("_new")), "coin_id", "full"
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return joined_df.withColumn("_merged", F.coalesce(new, old)).select(
        "coin_id", "_merged.*", action.alias("merge_action")
    )


def build_coin_versions(silver_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each coin's ticker, name and tier.

    The Type 1 dimension overwrites these attributes. Here, a version starts whenever one of them
    differs from the coin's previous snapshot, and is valid until the next version starts.
    """
    coin_window = Window.partitionBy("coin_id").orderBy("ingestion_date")
    attributes = F.struct(*VERSIONED_ATTRIBUTES)
    valid_to = F.lead("ingestion_date").over(coin_window)
    return (
        with_gold_names(silver_df)
        .withColumn(
            "_is_same", attributes.eqNullSafe(F.lag(attributes).over(coin_window))
        )
        .filter(~F.col("_is_same"))
        .select(
            "coin_id",
            F.row_number().over(coin_window).alias("version_number"),
            *VERSIONED_ATTRIBUTES,
            F.col("ingestion_date").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )
