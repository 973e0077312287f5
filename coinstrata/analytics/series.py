"""Per-coin time series helpers and window specs.

Each coin has at most one snapshot per date, so the number of dates bounds window partition size.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coinstrata.layers.silver import build_snapshots


def build_coin_series(bronze: DataFrame) -> DataFrame:
    """Build a per-coin series of daily snapshots from bronze rows."""
    return to_coin_series(build_snapshots(bronze))


def to_coin_series(snapshots: DataFrame) -> DataFrame:
    """Rename ``id`` to ``coin_id`` and add ``day``, the ingestion date in days since the epoch."""
    return snapshots.withColumnRenamed("id", "coin_id").withColumn(
        "day", F.unix_date("ingestion_date")
    )


def get_latest_day(bronze: DataFrame) -> int:
    """Return the latest ingestion date in days since the epoch, or 0 for empty input."""
    return bronze.agg(F.unix_date(F.max("ingestion_date"))).first()[0] or 0


def filter_valid_prices(series: DataFrame) -> DataFrame:
    """Return the snapshots with a positive price."""
    return series.filter(F.col("current_price") > 0)


def coin_date_window() -> WindowSpec:
    """Return a window partitioned by coin and ordered by ascending date."""
    return Window.partitionBy("coin_id").orderBy("day")


def cumulative_window() -> WindowSpec:
    """Return a per-coin window from the first row through the current row."""
    return coin_date_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_history_window() -> WindowSpec:
    """Return an unbounded window over all of a coin's snapshots."""
    return coin_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-coin window between inclusive calendar-day offsets from the current row."""
    return coin_date_window().rangeBetween(start_offset, end_offset)


def trailing_days_window(days: int) -> WindowSpec:
    """Return a per-coin window of ``days`` calendar days ending on the current row's date."""
    return day_range_window(1 - days, 0)


def lag_if_date_matches(date: Column, value: str | Column) -> Column:
    """Return ``value`` from the coin's previous snapshot if it is dated ``date``, else null."""
    previous_day = F.lag("day").over(coin_date_window())
    return F.when(
        previous_day == F.unix_date(date), F.lag(value).over(coin_date_window())
    )


def previous_day_value(value: str | Column) -> Column:
    """Return the coin's ``value`` on the previous calendar day, or null if it has no snapshot."""
    return lag_if_date_matches(F.date_sub("ingestion_date", 1), value)


def sorted_array_median(values: Column) -> Column:
    """Return the median of a sorted array as a double, or null if the array is empty."""
    size = F.size(values)
    low, high = (F.get(values, F.shiftright(size - offset, 1)) for offset in (1, 0))
    return (low.cast("double") + high.cast("double")) / 2
