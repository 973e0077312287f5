"""Load progress checks: the backlog from the load log, and reconciliation between layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata import schemas
from coinstrata.functions.calendar import calendar_attributes
from coinstrata.layers.gold import GOLD_COLUMN_MAPPING, with_gold_names
from coinstrata.layers.silver import build_silver
from coinstrata.plans.silver_load import read_raw_records
from coinstrata.sources.lake import Lake
from coinstrata.sources.tables import LOAD

DERIVED_LAYERS = ["silver", "gold"]


def find_pending_loads(bronze: DataFrame, load_log: DataFrame) -> DataFrame:
    """Return each layer's unloaded bronze dates, with the attempt count and latest attempt."""
    expected_loads = (
        bronze.groupBy("ingestion_date")
        .agg(F.count("*").alias("waiting_records"))
        .withColumn("layer", F.explode(F.lit(DERIVED_LAYERS)))
    )
    latest_attempt = F.max(F.struct("started_at", "load_id", "status", "error_text"))
    attempts = load_log.groupBy("layer", "ingestion_date").agg(
        F.count("*").alias("attempts"),
        F.bool_or(F.col("status") == "Succeeded").alias("is_loaded"),
        latest_attempt.alias("last"),
    )
    return (
        expected_loads.join(attempts, ["layer", "ingestion_date"], "left")
        .filter(~F.col("is_loaded").eqNullSafe(True))
        .select(
            "layer",
            "ingestion_date",
            "waiting_records",
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
            F.col("last.started_at").alias("last_started_at"),
            F.col("last.status").alias("last_status"),
            F.col("last.error_text").alias("last_error"),
        )
    )


def reconcile(lake: Lake, list_size: int | None = None) -> DataFrame:
    """Reconcile silver against bronze and its corrections, and the facts against silver, per date.

    A layer's status is ``missing`` if it lacks the date, ``differs`` if any row or column deviates
    from what the upstream layer would produce, and ``agrees`` otherwise. Comparing checksums
    avoids a row-level join. ``list_size`` must match the value used to load silver.
    """
    expected_silver = build_silver(
        read_raw_records(lake, lake.bronze.dates()), list_size, order=LOAD
    )
    date_id = calendar_attributes(F.col("ingestion_date"))["date_id"]
    actual_silver = with_gold_names(lake.silver.read()).withColumn("date_id", date_id)
    silver_columns = [
        GOLD_COLUMN_MAPPING.get(name, name) for name in schemas.SILVER.names
    ]
    fact_columns = schemas.FACT_PRICES.names
    layers = ("bronze", "silver", "gold")
    return (
        _compute_daily_checksums(
            with_gold_names(expected_silver), bronze=silver_columns
        )
        .join(
            _compute_daily_checksums(
                actual_silver, silver=silver_columns, due_facts=fact_columns
            ),
            "ingestion_date",
            "full",
        )
        .join(
            _compute_daily_checksums(lake.fact_prices.read(), gold=fact_columns),
            "ingestion_date",
            "full",
        )
        .select(
            "ingestion_date",
            *(
                F.coalesce(f"{layer}.coins", F.lit(0)).alias(f"{layer}_coins")
                for layer in layers
            ),
            _reconciliation_status("silver", "bronze").alias("silver_state"),
            _reconciliation_status("gold", "due_facts").alias("gold_state"),
        )
    )


def _compute_daily_checksums(df: DataFrame, **column_groups: list[str]) -> DataFrame:
    """Compute a row count and checksum per date for each named group of columns."""

    def count_and_checksum(columns: list[str]) -> Column:
        # xxhash64 skips nulls, so hash each column's null flag as well.
        checksum = F.bit_xor(F.xxhash64(*columns, *map(F.isnull, columns)))
        return F.struct(F.count("*").alias("coins"), checksum.alias("checksum"))

    return df.groupBy("ingestion_date").agg(
        *(
            count_and_checksum(columns).alias(label)
            for label, columns in column_groups.items()
        )
    )


def _reconciliation_status(layer: str, source: str) -> Column:
    return (
        F.when(F.col(layer).isNull(), "missing")
        .when(F.col(layer) == F.col(source), "agrees")
        .otherwise("differs")
    )
