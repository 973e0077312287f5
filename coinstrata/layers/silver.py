"""Silver layer: one cleaned snapshot per coin and date, enriched with the coin metrics."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata import schemas
from coinstrata.functions import market
from coinstrata.functions.instants import parse_instant
from coinstrata.functions.numbers import to_wide_decimal
from coinstrata.operators.top import first_per_key, top_n

SNAPSHOT_KEY = ["id", "ingestion_date"]
# Sort columns that determine a coin's latest row. Unparseable quote times sort as oldest.
RECENCY_COLUMNS = ["last_updated", "ingestion_ts"]

CHANGE_7D = "price_change_percentage_7d_in_currency"
CHANGE_30D = "price_change_percentage_30d_in_currency"

# Columns whose nulls are filled with 0 in silver.
ZERO_FILL_COLUMNS = ["total_supply", "max_supply", CHANGE_7D, CHANGE_30D]

_DERIVED_COLUMNS = [
    name for name in schemas.SILVER.names if name not in schemas.BRONZE.names
]


def with_quote_time(bronze_df: DataFrame) -> DataFrame:
    """Parse ``last_updated`` as a timestamp. Malformed values become null."""
    return bronze_df.withColumn("last_updated", parse_instant(F.col("last_updated")))


def get_latest_quotes(quotes_df: DataFrame, *tie_breakers: Column) -> DataFrame:
    """Return the latest quote for each coin and date. Quote times must already be parsed."""
    order = [*map(F.desc_nulls_last, RECENCY_COLUMNS), *tie_breakers]
    return first_per_key(quotes_df, [_numeric_snapshot_key(), *SNAPSHOT_KEY], order)


def build_snapshots(bronze_df: DataFrame) -> DataFrame:
    """Parse quote times and keep the latest row for each coin and date, without filling nulls.

    Each coin has at most one row per date, so a per-coin window is bounded by the number of dates
    regardless of polling frequency.
    """
    return get_latest_quotes(with_quote_time(bronze_df))


def build_shared_snapshots(bronze_df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Build snapshots for a query that references them more than once.

    Only ``columns`` and the key and recency columns are populated; the rest are null.

    Column pruning and predicate pushdown would make Spark scan and shuffle bronze separately for
    each reference. Ranking rows as a single struct prevents both, so one shuffle is reused.
    """
    required_columns = list(dict.fromkeys([*RECENCY_COLUMNS, *SNAPSHOT_KEY, *columns]))
    packed_df = with_quote_time(bronze_df).select(
        _numeric_snapshot_key().alias("number"),
        F.struct(*SNAPSHOT_KEY).alias("key"),
        F.struct(*required_columns).alias("quote"),
    )
    null_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in bronze_df.dtypes
        if name not in required_columns
    }
    latest_df = first_per_key(packed_df, ["number", "key"], [F.desc("quote")])
    return latest_df.select("quote.*").withColumns(null_columns)


def deduplicate_quotes(quotes_df: DataFrame, *tie_breakers: str) -> DataFrame:
    """Keep the latest quotes, breaking ties by ``tie_breakers`` and then by the other columns.

    The result is deterministic even if one load contains conflicting quotes for a coin.
    """
    ranking_columns = {*SNAPSHOT_KEY, *RECENCY_COLUMNS, *tie_breakers}
    value_columns = [
        name
        for name, dtype in quotes_df.dtypes
        if name not in ranking_columns and "map<" not in dtype
    ]
    return get_latest_quotes(
        quotes_df, *map(F.asc_nulls_last, [*tie_breakers, *value_columns])
    ).drop(*tie_breakers)


def clean_quotes(quotes_df: DataFrame) -> DataFrame:
    """Zero-fill null supplies and price changes, normalize the ticker and add per-row metrics."""
    market_cap = F.col("market_cap")
    return quotes_df.fillna(0.0, ZERO_FILL_COLUMNS).withColumns(
        {
            "symbol": market.normalize_symbol(F.col("symbol")),
            "price_vs_ath_pct": market.price_vs_ath_pct(
                F.col("current_price"), F.col("ath")
            ),
            "volume_to_market_cap_ratio": market.volume_to_market_cap_ratio(
                F.col("total_volume"), market_cap
            ),
            "market_cap_category": market.market_cap_category(market_cap),
        }
    )


def enrich_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Convert snapshots of complete dates to silver rows, for queries that use only some columns.

    Spark computes the daily totals only if the query uses market dominance.
    """
    return _clean_and_add_dominance(
        snapshots_df, F.col("ingestion_date") == F.col("_date")
    )


def build_silver(
    bronze_df: DataFrame, list_size: int | None = None, order: str | None = None
) -> DataFrame:
    """Build the silver rows to store. ``bronze_df`` must contain all rows for each of its dates.

    If ``list_size`` is set, each date keeps only that many coins, ranked by market cap, and
    dominance is relative to that subset. Recency ties go to the lowest value of column ``order``.
    """
    snapshots_df = deduplicate_quotes(
        with_quote_time(bronze_df), *([order] if order else [])
    )
    if list_size is not None:
        if list_size < 1:
            raise ValueError("a top list holds at least one coin")
        market_cap_order = [F.desc_nulls_last("market_cap"), F.asc_nulls_last("id")]
        snapshots_df = top_n(
            snapshots_df, ["ingestion_date"], market_cap_order, list_size, "_place"
        ).drop("_place")
    return _enrich_for_storage(snapshots_df)


def resettle(silver: DataFrame, order: str) -> DataFrame:
    """Deduplicate silver rows built in separate batches and recompute metrics over complete dates.

    ``order`` names the batch sequence column, which breaks recency ties.
    """
    return _enrich_for_storage(
        deduplicate_quotes(silver.drop(*_DERIVED_COLUMNS), order)
    )


def merge_silver(existing_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Upsert bronze rows into the existing silver rows for their dates and recompute dominance.

    An incoming row replaces an existing one only if it is more recent, so the merge is idempotent.
    """
    candidates_df = (
        existing_df.drop(*_DERIVED_COLUMNS)
        .withColumn("_is_delivered", F.lit(False))
        .unionByName(
            with_quote_time(bronze_df).withColumn("_is_delivered", F.lit(True)),
            allowMissingColumns=True,
        )
    )
    return _enrich_for_storage(deduplicate_quotes(candidates_df, "_is_delivered"))


def with_merge_action(after_df: DataFrame, before_df: DataFrame) -> DataFrame:
    """Add ``merge_action``, labeling each silver row as ``inserted``, ``updated`` or ``kept``."""
    version = F.struct(*RECENCY_COLUMNS)
    previous_versions_df = before_df.select(*SNAPSHOT_KEY, version.alias("_earlier"))
    action = (
        F.when(F.col("_earlier").isNull(), "inserted")
        .when(F.col("_earlier") == version, "kept")
        .otherwise("updated")
    )
    return after_df.join(previous_versions_df, SNAPSHOT_KEY, "left").select(
        *after_df.columns, action.alias("merge_action")
    )


def _numeric_snapshot_key() -> Column:
    # Spark sorts fastest when the leading sort key is numeric and distinguishes the groups.
    return F.shiftleft(F.hash("id").cast("long"), 31) + F.unix_date("ingestion_date")


def _enrich_for_storage(snapshots_df: DataFrame) -> DataFrame:
    # Spark infers no filters from a null-safe join, so rows and totals reuse the same shuffle.
    return _clean_and_add_dominance(
        snapshots_df, F.col("ingestion_date").eqNullSafe(F.col("_date"))
    )


def _clean_and_add_dominance(
    snapshots_df: DataFrame, join_condition: Column
) -> DataFrame:
    """Clean snapshots and add market dominance. Columns outside the silver schema come last.

    The daily totals are broadcast, so no single task has to hold all rows for a date.
    """
    market_cap = F.col("market_cap")
    totals_df = snapshots_df.groupBy(F.col("ingestion_date").alias("_date")).agg(
        F.sum(to_wide_decimal(market_cap)).alias("_total")
    )
    extra_columns = [
        name for name in snapshots_df.columns if name not in schemas.SILVER.names
    ]
    return (
        clean_quotes(snapshots_df.join(F.broadcast(totals_df), join_condition, "left"))
        .withColumn(
            "market_dominance_pct", market.dominance_pct(market_cap, F.col("_total"))
        )
        .select(*schemas.SILVER.names, *extra_columns)
    )
