"""Streaming ingestion into bronze, silver and the coin dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from coinstrata import schemas
from coinstrata.layers import bronze, gold, silver
from coinstrata.operators.reuse import cached
from coinstrata.sources.feeds import publish_append_notifications
from coinstrata.sources.lake import Lake
from coinstrata.sources.tables import DatedTable, Table
from coinstrata.streaming.batches import Source, append_batch, for_each_batch

TRACED_BRONZE = StructType([schemas.RESPONSE["response_id"], *schemas.BRONZE])
LIVE_DIM_COIN = schemas.build_schema(
    schemas.DIM_COIN,
    ingestion_date=schemas.DATE,
    last_updated=schemas.TIMESTAMP,
    ingestion_ts=schemas.TIMESTAMP,
)


def traced_bronze(lake: Lake) -> DatedTable:
    """Return the bronze table with the ``response_id`` lineage column of streamed rows."""
    return DatedTable(lake.spark, lake.bronze.path, TRACED_BRONZE)


def follow_responses(
    lake: Lake, responses: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append valid responses to bronze and quarantine invalid ones, exactly once.

    Unlike the daily job, this never skips a run or date.
    """
    table = traced_bronze(lake)

    def ingest(batch_df: DataFrame, batch_id: str) -> None:
        with cached(bronze.validate_responses(batch_df)) as validated_df:
            is_valid = F.col("verdict") == bronze.OK
            has_valid, has_invalid = validated_df.agg(
                F.bool_or(is_valid), F.bool_or(~is_valid)
            ).first()
            if has_invalid:
                append_batch(
                    lake.rejected_responses,
                    bronze.rejected_responses(validated_df),
                    batch_id,
                )
            if has_valid:
                append_batch(
                    table,
                    bronze.build_bronze(validated_df, lineage=["response_id"]),
                    batch_id,
                )
                publish_append_notifications(table)

    return for_each_batch(lake, "bronze", responses, ingest, interval)


def follow_silver(
    lake: Lake, rows: Source, interval: str | None = None
) -> StreamingQuery:
    """Upsert streamed bronze rows into silver.

    Each micro-batch appends only its own latest records. Until a partition is compacted, reads
    deduplicate across batches and recompute market dominance.
    """

    def upsert(batch_df: DataFrame, batch_id: str) -> None:
        if not batch_df.isEmpty():
            shared_columns = [
                name for name in lake.silver.schema().names if name in batch_df.columns
            ]
            append_batch(
                lake.silver,
                silver.build_silver(batch_df.select(*shared_columns)),
                batch_id,
            )

    return for_each_batch(lake, "silver", rows, upsert, interval)


def live_dim_coin(lake: Lake) -> Table:
    """Return the coin dimension with timestamps that distinguish updates from late arrivals."""
    return Table(
        lake.spark, f"{lake.root}/live/dim_coin", LIVE_DIM_COIN, settle=_latest_coins
    )


def follow_dim_coin(
    lake: Lake, rows: Source, interval: str | None = None
) -> StreamingQuery:
    """Upsert streamed bronze rows into :func:`live_dim_coin`, writing only each batch's coins."""
    table = live_dim_coin(lake)

    def upsert(batch_df: DataFrame, batch_id: str) -> None:
        updates_df = gold.with_gold_names(
            silver.clean_quotes(silver.with_quote_time(batch_df))
        )
        if not updates_df.isEmpty():
            table.append(_latest_coins(updates_df), batch_id)
            table.compact()

    return for_each_batch(lake, "dim_coin", rows, upsert, interval)


def _latest_coins(df: DataFrame) -> DataFrame:
    attributes = [name for name in LIVE_DIM_COIN.names if name != "coin_id"]
    return gold.get_latest_per_coin(df, attributes)
