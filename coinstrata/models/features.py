"""Feature engineering helpers shared across models."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.analytics.series import day_range_window
from coinstrata.functions.numbers import positive_or_null, safe_divide


def safe_log(column: str) -> Column:
    """Return the natural log of a column, or null where the value is null or non-positive."""
    return F.log(positive_or_null(F.col(column)))


def rolling_mean(value: Column, start: int, end: int) -> Column:
    """Compute a per-coin rolling mean over the inclusive day offsets ``start`` to ``end``.

    Subtracts two cumulative sums, because a sliding window re-aggregates its whole frame for every
    row. This is precise enough for log values, which have similar magnitudes.
    """
    through_end, before_start = (
        day_range_window(Window.unboundedPreceding, bound) for bound in (end, start - 1)
    )
    total = F.sum(value).over(through_end) - F.coalesce(
        F.sum(value).over(before_start), F.lit(0.0)
    )
    return safe_divide(
        total, F.count(value).over(through_end) - F.count(value).over(before_start)
    )


def build_trading_features(series_df: DataFrame) -> DataFrame:
    """Add log market cap, log volume and absolute price change, dropping rows missing any."""
    features = {
        "log_cap": safe_log("market_cap"),
        "log_volume": safe_log("total_volume"),
        "abs_change": F.abs("price_change_percentage_24h"),
    }
    return series_df.withColumns(features).dropna(subset=list(features))


def with_feature_vector(
    df: DataFrame, feature_cols: Iterable[str | Column]
) -> DataFrame:
    """Add the ``features`` vector column expected by Spark ML estimators."""
    return df.withColumn("features", array_to_vector(F.array(*feature_cols)))


def linear_score(
    feature_cols: Iterable[str], weights: Iterable[float], intercept: float
) -> Column:
    """Build a column expression for a fitted linear model, to avoid serializing it to executors."""
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, weights, strict=True)
    )
    return reduce(add, terms, F.lit(intercept))
