"""Bronze load jobs. Each date is appended once: dates with any rows in bronze are skipped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinstrata import schemas
from coinstrata.layers import bronze
from coinstrata.operators.dates import (
    distinct_dates,
    is_in_dates,
    filter_by_dates,
    count_rows_by_date,
)
from coinstrata.operators.reuse import cached
from coinstrata.plans.incremental import LoadReport, log_load_report
from coinstrata.sources.feeds import publish_append_notifications
from coinstrata.sources.lake import Lake


def ingest_responses(
    lake: Lake, responses: DataFrame, payload_schema: StructType = schemas.PAYLOAD
) -> LoadReport:
    """Load each new date from its first valid run, and quarantine invalid responses."""
    loaded_dates = lake.bronze.dates()
    validated_df = bronze.validate_responses(responses, payload_schema)
    # Dates already loaded only need validation results and counts, so don't cache their records.
    with cached(
        validated_df.withColumn(
            "records", F.when(~is_in_dates(loaded_dates), validated_df.records)
        )
    ) as cached_df:
        validation_summary = (
            cached_df.groupBy("verdict")
            .agg(
                F.count("*").alias("responses"),
                F.sum("record_count").alias("records"),
                F.collect_set("ingestion_date").alias("dates"),
            )
            .collect()
        )
        rejected_counts = {
            row.verdict: row.responses
            for row in validation_summary
            if row.verdict != bronze.OK
        }
        if rejected_counts:
            quarantine_responses(lake, cached_df)

        valid_stats = next(
            (row for row in validation_summary if row.verdict == bronze.OK), None
        )
        rows_read, incoming_dates = (
            (valid_stats.records, set(valid_stats.dates)) if valid_stats else (0, set())
        )
        new_dates = incoming_dates - loaded_dates
        bronze_df = bronze.build_bronze(
            bronze.select_first_valid_runs(filter_by_dates(cached_df, new_dates)),
            payload_schema,
        )
        rows_written = lake.bronze.append(bronze_df) if new_dates else 0
    publish_append_notifications(lake.bronze)
    return log_load_report(
        LoadReport(
            "bronze",
            rows_read,
            rows_written,
            sorted(new_dates),
            sorted(incoming_dates - new_dates),
            rejected_counts,
        )
    )


def quarantine_responses(lake: Lake, validated_df: DataFrame) -> int:
    """Append rejected responses that are not yet quarantined, and return the number written."""
    rejected_df = bronze.rejected_responses(validated_df)
    if lake.rejected_responses.exists():
        quarantined_df = lake.rejected_responses.read(distinct_dates(rejected_df))
        rejected_df = rejected_df.join(
            quarantined_df, ["response_id", "ingestion_ts"], "left_anti"
        )
    return 0 if rejected_df.isEmpty() else lake.rejected_responses.append(rejected_df)


def append_delivery(lake: Lake, delivery: DataFrame) -> LoadReport:
    """Append already typed rows for dates not yet in bronze. New columns are allowed."""
    counts_by_date = count_rows_by_date(delivery)
    new_dates = counts_by_date.keys() - lake.bronze.dates()
    rows_written = (
        lake.bronze.append(filter_by_dates(delivery, new_dates)) if new_dates else 0
    )
    publish_append_notifications(lake.bronze)
    skipped_dates = counts_by_date.keys() - new_dates
    return log_load_report(
        LoadReport(
            "bronze",
            sum(counts_by_date.values()),
            rows_written,
            sorted(new_dates),
            sorted(skipped_dates),
        )
    )
