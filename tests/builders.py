"""Builders for synthetic coins, quotes and API responses used in tests."""

import datetime as dt
import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coinstrata import schemas

FIRST_DAY = dt.date(2024, 12, 29)
BILLION = 1_000_000_000


def day(offset: int) -> dt.date:
    """Return a date offset from Sunday 2024-12-29, so short ranges cross week and year ends."""
    return FIRST_DAY + dt.timedelta(days=offset)


def timestamp_at(day_offset: int, hour: float = 6) -> dt.datetime:
    midnight = dt.datetime.combine(day(day_offset), dt.time(), dt.timezone.utc)
    return midnight + dt.timedelta(hours=hour)


def coin(coin_id: str | None, **fields: object) -> dict:
    """Build a coin object in the API format, with every payload field present."""
    return dict.fromkeys(schemas.PAYLOAD.names) | {"id": coin_id} | fields


def make_quote(
    coin_id: str | None, day_offset: int, hour: float = 6, **fields: object
) -> dict:
    """Build a bronze row. ``last_updated`` defaults to one minute before ingestion."""
    ingestion_ts = timestamp_at(day_offset, hour)
    lineage = {
        "ingestion_ts": ingestion_ts,
        "ingestion_date": day(day_offset),
        "source": "markets_api",
    }
    last_updated = (ingestion_ts - dt.timedelta(minutes=1)).isoformat()
    return coin(coin_id, last_updated=last_updated) | lineage | fields


def make_response(
    response_id: int,
    body: object,
    day_offset: int = 0,
    hour: float = 6,
    status: int | None = 200,
) -> dict:
    """Build a raw API response row. The body is JSON-encoded unless it is a string or None."""
    return {
        "response_id": response_id,
        "ingestion_ts": timestamp_at(day_offset, hour),
        "page": 1,
        "http_status": status,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = schemas.BRONZE
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_rows(
    path: Path, rows: Iterable[dict], schema: StructType = schemas.BRONZE
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def two_day_market() -> list[dict]:
    """Build two days of quotes with tier boundaries, duplicates, exits, renames and name clashes."""
    columns = (
        "name",
        "current_price",
        "ath",
        "market_cap",
        "market_cap_rank",
        "total_volume",
        "price_change_percentage_7d_in_currency",
    )
    rows = [
        (0, "alpha", "Alpha", 50.0, 100.0, 10_000_000_000, 1, 500_000_000, 2.0),
        (0, "beta", "Beta", 2.0, 8.0, 9_000_000_000, 2, 900_000_000, None),
        (0, "beta", "Beta", 2.0, 8.0, 9_000_000_000, 2, 900_000_000, None),
        (0, "gamma", "Gamma", 1.0, 0.0, 1_000_000_000, 3, 2, -4.0),
        (1, "beta", "Beta", 3.0, 8.0, 12_000_000_000, 1, 600_000_000, 10.0),
        (1, "alpha", "Alpha Prime", 39.0, 100.0, 7_850_000_000, 2, 785_000_000, -6.0),
        (1, "delta", "Twin", 0.5, 2.0, 100_000_000, 3, 4, 1.0),
        (1, "eps", "Twin", 0.1, 1.0, 50_000_000, 4, 1_000_000, 5.0),
        (1, "zeta", "Zeta", None, 4.0, None, None, None, None),
    ]
    return [
        make_quote(
            coin_id,
            offset,
            symbol=coin_id[:3],
            **dict(zip(columns, values, strict=True)),
        )
        for offset, coin_id, *values in rows
    ]


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
