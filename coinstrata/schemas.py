"""Schema definitions for the inputs and stored tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build an all-nullable schema from ``base``, overriding or adding the given ``columns``."""
    types = {field.name: field.dataType for field in base or ()} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Fields extracted from each coin object returned by the market API, in storage order.
PAYLOAD = build_schema(
    id=STRING,
    symbol=STRING,
    name=STRING,
    current_price=DOUBLE,
    market_cap=LONG,
    market_cap_rank=INT,
    total_volume=LONG,
    high_24h=DOUBLE,
    low_24h=DOUBLE,
    price_change_24h=DOUBLE,
    price_change_percentage_24h=DOUBLE,
    price_change_percentage_7d_in_currency=DOUBLE,
    price_change_percentage_30d_in_currency=DOUBLE,
    circulating_supply=DOUBLE,
    total_supply=DOUBLE,
    max_supply=DOUBLE,
    ath=DOUBLE,
    last_updated=STRING,
)

RESPONSE = build_schema(
    response_id=LONG, ingestion_ts=TIMESTAMP, page=INT, http_status=INT, body=STRING
)

REJECTED_RESPONSE = build_schema(
    RESPONSE, ingestion_date=DATE, verdict=STRING, record_count=INT, bad_field=STRING
)

BRONZE = build_schema(
    PAYLOAD, ingestion_ts=TIMESTAMP, ingestion_date=DATE, source=STRING
)

SILVER = build_schema(
    BRONZE,
    last_updated=TIMESTAMP,
    price_vs_ath_pct=DOUBLE,
    volume_to_market_cap_ratio=DOUBLE,
    market_dominance_pct=DOUBLE,
    market_cap_category=STRING,
)

DIM_COIN = build_schema(
    coin_id=STRING,
    symbol=STRING,
    name=STRING,
    current_rank=INT,
    market_cap_category=STRING,
    ath=DOUBLE,
    circulating_supply=DOUBLE,
    max_supply=DOUBLE,
    total_supply=DOUBLE,
)

DIM_DATE = build_schema(
    ingestion_date=DATE,
    date_id=INT,
    year=INT,
    quarter=INT,
    month=INT,
    month_name=STRING,
    week_of_year=INT,
    day_of_week=INT,
    day_name=STRING,
    is_weekend=BOOLEAN,
)

FACT_METRICS = {
    "current_price": DOUBLE,
    "market_cap": LONG,
    "total_volume": LONG,
    "high_24h": DOUBLE,
    "low_24h": DOUBLE,
    "price_change_24h": DOUBLE,
    "price_change_percentage_24h": DOUBLE,
    "price_change_pct_7d": DOUBLE,
    "price_change_pct_30d": DOUBLE,
    "price_vs_ath_pct": DOUBLE,
    "volume_to_market_cap_ratio": DOUBLE,
    "market_dominance_pct": DOUBLE,
}

FACT_PRICES = build_schema(
    coin_id=STRING, date_id=INT, ingestion_date=DATE, **FACT_METRICS
)

LOAD_LOG = build_schema(
    load_id=LONG,
    layer=STRING,
    ingestion_date=DATE,
    status=STRING,
    started_at=TIMESTAMP,
    error_text=STRING,
)

SELECTION = build_schema(
    selection_id=LONG,
    coin_names=ArrayType(STRING),
    tiers=ArrayType(STRING),
    date_from=DATE,
    date_to=DATE,
    is_weekend=BOOLEAN,
)
