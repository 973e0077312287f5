"""Bronze data quality checks: duplicates, column profiles, date gaps and late-arriving rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField

from coinstrata.functions.numbers import safe_divide
from coinstrata.layers.silver import SNAPSHOT_KEY, build_snapshots, with_quote_time
from coinstrata.operators.dates import (
    distinct_dates,
    broadcast_join_on_date,
    build_load_calendar,
    filter_by_dates,
)


def duplicate_report(bronze: DataFrame) -> DataFrame:
    """Report each coin and date with duplicates, and the row silver keeps after deduplication.

    A ``load_count`` of 1 means exact duplicates only; a higher count means loads may conflict.
    """
    loads = (
        with_quote_time(bronze)
        .groupBy(*SNAPSHOT_KEY, "ingestion_ts")
        .agg(
            F.count("*").alias("copies"),
            F.max("last_updated").alias("last_updated"),
            F.max("current_price").alias("price"),
        )
    )
    latest_record = F.max(F.struct("last_updated", "ingestion_ts", "price"))
    return (
        loads.groupBy(*SNAPSHOT_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("load_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            latest_record["ingestion_ts"].alias("kept_ingestion_ts"),
            latest_record["price"].alias("kept_price"),
        )
        .filter(F.col("row_count") > 1)
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each numeric column per date: null, zero and distinct counts, min and max.

    Pre-aggregating by value distributes a large date across all tasks and reduces a heavily
    skewed value to one row.
    """
    numeric_fields = [
        field for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    unpivoted = F.stack(
        F.lit(len(numeric_fields)), *_build_profile_structs(numeric_fields)
    ).alias("column_number", "whole", "value")
    value_counts = (
        df.select("ingestion_date", unpivoted)
        .groupBy("ingestion_date", "column_number", "whole", "value")
        .count()
    )
    value = F.col("value")
    profile = value_counts.groupBy("ingestion_date", "column_number").agg(
        F.sum("count").alias("row_count"),
        _sum_counts_where(value.isNull()).alias("null_count"),
        _sum_counts_where(value == 0).alias("zero_count"),
        F.count(value).alias("distinct_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    column_name = F.lit([field.name for field in numeric_fields])[
        F.col("column_number")
    ]
    return profile.withColumn("column_number", column_name).withColumnRenamed(
        "column_number", "column_name"
    )


def calendar_gaps(bronze: DataFrame) -> DataFrame:
    """Return load statistics for every calendar day in the history, including missing days.

    ``coverage_pct`` is the percentage of the previous load's coins that are still present, which
    reveals partial loads. It is 0 on a missing day.
    """
    calendar = build_load_calendar(bronze)
    daily_coin_counts = bronze.groupBy(*SNAPSHOT_KEY).count()
    previous_seen_date = F.lag("ingestion_date").over(
        Window.partitionBy("id").orderBy("ingestion_date")
    )
    load_stats = (
        broadcast_join_on_date(
            daily_coin_counts.withColumn("seen_before", previous_seen_date), calendar
        )
        .groupBy("ingestion_date", "previous_date", "next_date")
        .agg(
            F.sum("count").alias("total_records"),
            F.count("*").alias("coins"),
            F.count_if(F.col("seen_before") == F.col("previous_date")).alias("stayed"),
        )
        .withColumn(
            "coins_before", F.lag("coins").over(Window.orderBy("ingestion_date"))
        )
    )
    date = F.col("ingestion_date")
    dates_until_next_load = F.sequence(
        date, F.coalesce(F.date_sub("next_date", 1), date)
    )
    is_missing = F.col("calendar_date") > date
    coverage = safe_divide(F.col("stayed") * 100, F.col("coins_before"))
    return load_stats.withColumn(
        "calendar_date", F.explode(dates_until_next_load)
    ).select(
        "calendar_date",
        F.when(is_missing, 0).otherwise(F.col("total_records")).alias("total_records"),
        F.when(is_missing, 0).otherwise(F.col("coins")).alias("coins"),
        is_missing.alias("is_missing"),
        F.when(is_missing, date)
        .otherwise(F.col("previous_date"))
        .alias("previous_loaded_date"),
        F.when(is_missing, 0.0).otherwise(coverage).alias("coverage_pct"),
    )


def find_late_records(bronze: DataFrame, delivery: DataFrame) -> DataFrame:
    """Return new or changed snapshots that are skipped because their date is already loaded.

    ``finding`` is ``missing_coin`` if the coin is absent from the stored date, and
    ``other_values`` if its price or market cap differs.
    """
    overlap = filter_by_dates(bronze, distinct_dates(delivery))
    loaded_dates = overlap.select("ingestion_date").distinct()
    late = _select_snapshot_values(
        build_snapshots(broadcast_join_on_date(delivery, loaded_dates, "left_semi")),
        "late",
    )
    stored = _select_snapshot_values(build_snapshots(overlap), "stored")
    finding = F.when(F.col("stored").isNull(), "missing_coin").otherwise("other_values")
    return (
        late.join(stored, SNAPSHOT_KEY, "left")
        .filter(~F.col("late").eqNullSafe(F.col("stored")))
        .select(
            *SNAPSHOT_KEY,
            finding.alias("finding"),
            F.col("stored.current_price").alias("stored_price"),
            F.col("late.current_price").alias("late_price"),
            F.col("stored.market_cap").alias("stored_market_cap"),
            F.col("late.market_cap").alias("late_market_cap"),
        )
    )


def _build_profile_structs(fields: list[StructField]) -> list[Column]:
    """Return each field's index, long and double value. Longs keep large integers distinct."""
    stack_args = []
    for index, field in enumerate(fields):
        value = F.col(field.name)
        integer_value = (
            value if isinstance(field.dataType, IntegralType) else F.lit(None)
        )
        stack_args += [F.lit(index), integer_value.cast("long"), value.cast("double")]
    return stack_args


def _sum_counts_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def _select_snapshot_values(snapshots: DataFrame, alias: str) -> DataFrame:
    return snapshots.select(
        *SNAPSHOT_KEY, F.struct("current_price", "market_cap").alias(alias)
    )
