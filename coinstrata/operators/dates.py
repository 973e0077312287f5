"""Operators for filtering, counting and joining by date.

A table with one row per date stays small: a century is under 40,000 rows regardless of the number
of coins. These are the tables that this library broadcasts, collects or sorts in a single task.
"""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def distinct_dates(df: DataFrame, date_col: str = "ingestion_date") -> set[dt.date]:
    """Return the distinct dates in ``df``."""
    return set(count_rows_by_date(df, date_col))


def count_rows_by_date(
    df: DataFrame, date_col: str = "ingestion_date"
) -> dict[dt.date, int]:
    """Return the row count per date. Raises ``ValueError`` if any date is null."""
    counts = dict(df.groupBy(date_col).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} rows have no {date_col}")
    return counts


def create_dates_df(spark: SparkSession, dates: Collection[dt.date]) -> DataFrame:
    """Create a DataFrame with the given dates in an ``ingestion_date`` column."""
    date_array = F.expr(f"array({_format_date_literals(dates)})").cast("array<date>")
    return spark.range(0, 1, numPartitions=1).select(
        F.explode(date_array).alias("ingestion_date")
    )


def is_in_dates(dates: Collection[dt.date], date_col: str = "ingestion_date") -> Column:
    """Build an IN predicate on ``dates``, using literals for partition and row group pruning."""
    return (
        F.expr(f"`{date_col}` IN ({_format_date_literals(dates)})")
        if dates
        else F.lit(False)
    )


def filter_by_dates(
    df: DataFrame, dates: Collection[dt.date], date_col: str = "ingestion_date"
) -> DataFrame:
    """Filter ``df`` to the given dates."""
    return df.filter(is_in_dates(dates, date_col))


def broadcast_join_on_date(
    df: DataFrame, per_date_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Broadcast join a table with one row per ``ingestion_date`` to avoid shuffling ``df``."""
    return df.join(F.broadcast(per_date_df), "ingestion_date", how)


def build_load_calendar(df: DataFrame) -> DataFrame:
    """Return each loaded date with its 1-based ``load_number``, ``previous_date`` and ``next_date``."""
    date_window = Window.orderBy("ingestion_date")
    dates_df = df.select("ingestion_date").distinct()
    return dates_df.withColumns(
        {
            "load_number": F.row_number().over(date_window),
            "previous_date": F.lag("ingestion_date").over(date_window),
            "next_date": F.lead("ingestion_date").over(date_window),
        }
    )


def _format_date_literals(dates: Collection[dt.date]) -> str:
    return ", ".join(f"DATE '{date.isoformat()}'" for date in sorted(dates))
