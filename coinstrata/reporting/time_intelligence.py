"""Period-to-date and period-over-period metrics per coin."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.functions.numbers import relative_change

# Maps each running total to the period at which it resets. Weeks start on Monday.
TO_DATE_PERIODS = {"volume_wtd": "week", "volume_mtd": "month", "volume_ytd": "year"}


def volume_to_date(snapshots: DataFrame) -> DataFrame:
    """Compute the week-, month- and year-to-date traded volume for each snapshot."""

    def running_total(period: str) -> Column:
        period_window = Window.partitionBy("coin_id", F.trunc("ingestion_date", period))
        return F.sum("total_volume").over(period_window.orderBy("ingestion_date"))

    volumes = _repartition_by_coin(snapshots).select(
        "coin_id", "ingestion_date", "total_volume"
    )
    return volumes.withColumns(
        {name: running_total(period) for name, period in TO_DATE_PERIODS.items()}
    )


def month_end_market_cap(snapshots: DataFrame) -> DataFrame:
    """Compute each coin's last non-null market cap per month and its month-over-month change.

    Market cap is semi-additive, so each month uses its closing value rather than a sum.
    """
    month_ends = (
        _repartition_by_coin(snapshots.filter(F.col("market_cap").isNotNull()))
        .groupBy("coin_id", F.trunc("ingestion_date", "month").alias("month_start"))
        .agg(
            F.max("ingestion_date").alias("closing_date"),
            F.max_by("market_cap", "ingestion_date").alias("closing_market_cap"),
        )
    )
    coin_window = Window.partitionBy("coin_id").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(coin_window) == F.add_months(
        "month_start", -1
    )
    previous_cap = F.when(is_consecutive, F.lag("closing_market_cap").over(coin_window))
    change_pct = (
        relative_change(F.col("closing_market_cap"), F.col("previous_market_cap")) * 100
    )
    return month_ends.withColumn("previous_market_cap", previous_cap).withColumn(
        "change_pct", change_pct
    )


def _repartition_by_coin(snapshots: DataFrame) -> DataFrame:
    """Repartition by coin so that all groupings by coin and period share one shuffle."""
    return snapshots.withColumnRenamed("id", "coin_id").repartition("coin_id")
