"""Checks on landed responses: ingestion run outcomes and payload schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinstrata import schemas
from coinstrata.functions import json_bodies
from coinstrata.functions.instants import utc_date
from coinstrata.layers.bronze import OK, is_successful_response
from coinstrata.operators.dates import broadcast_join_on_date


def classify_runs(validated_responses: DataFrame, bronze: DataFrame) -> DataFrame:
    """Classify each ingestion run by whether it would load its date into ``bronze``.

    A run is ``FAILED`` if it has no valid response, ``LOADED`` if it is the first successful run
    for a date missing from bronze, and ``SKIPPED`` otherwise.
    """
    is_valid = F.col("verdict") == OK
    runs = validated_responses.groupBy("ingestion_ts", "ingestion_date").agg(
        F.count("*").alias("responses"),
        F.count_if(is_valid).alias("good_responses"),
        F.sum(F.when(is_valid, F.col("record_count")).otherwise(0)).alias(
            "records_fetched"
        ),
    )
    loaded_dates = (
        bronze.select("ingestion_date").distinct().withColumn("_is_stored", F.lit(True))
    )
    succeeded = F.col("good_responses") > 0
    first_success_ts = F.min(F.when(succeeded, F.col("ingestion_ts"))).over(
        Window.partitionBy("ingestion_date")
    )
    outcome = (
        F.when(~succeeded, "FAILED")
        .when(
            F.col("_is_stored").isNull() & (F.col("ingestion_ts") == first_success_ts),
            "LOADED",
        )
        .otherwise("SKIPPED")
    )
    records_written = F.when(
        F.col("outcome") == "LOADED", F.col("records_fetched")
    ).otherwise(0)
    return (
        broadcast_join_on_date(runs, loaded_dates)
        .select(*runs.columns, outcome.alias("outcome"))
        .withColumn("records_written", records_written)
    )


def detect_schema_drift(
    responses: DataFrame, payload_schema: StructType = schemas.PAYLOAD
) -> DataFrame:
    """Report the count and date range of each top-level key and JSON type in the coin objects.

    An added key has a late first date, a removed key has an early last date, and an inconsistent
    key has multiple types.
    """
    parsed = json_bodies.parse_body(F.col("body"), json_bodies.mark_strings)
    return (
        responses.filter(is_successful_response())
        .select(utc_date(F.col("ingestion_ts")).alias("date"), parsed.alias("parsed"))
        .select(
            "date",
            F.explode(json_bodies.extract_objects(F.col("parsed"))).alias("coin"),
        )
        .select("date", F.explode("coin"))
        .groupBy(
            json_bodies.strip_string_marker(F.col("key")).alias("field_name"),
            json_bodies.json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("occurrences"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .withColumn("is_kept", F.col("field_name").isin(payload_schema.names))
    )
