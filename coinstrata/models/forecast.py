"""Next-day trading volume forecasts per coin, backtested on the most recent days."""

import logging
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.analytics.series import previous_day_value, coin_date_window
from coinstrata.functions.calendar import is_weekend
from coinstrata.functions.numbers import clip
from coinstrata.models.features import (
    linear_score,
    safe_log,
    rolling_mean,
    with_feature_vector,
)
from coinstrata.operators.reuse import materialize

logger = logging.getLogger(__name__)

# A small L2 penalty keeps the solution unique when a short history makes features collinear.
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class VolumeBacktest:
    """Volume forecasts with the RMSE of the model and of a naive previous-day baseline."""

    forecasts: DataFrame
    model_error: float | None
    repeat_error: float | None


def backtest_volume(
    series_df: DataFrame, latest_day: int, test_days: int = 14
) -> VolumeBacktest:
    """Forecast the ``test_days`` days ending on ``latest_day``, training only on earlier data.

    A linear model predicts the day-over-day change in log volume. If the training set is empty,
    the predicted change is 0.
    """
    actual = F.col("actual_log_volume")
    previous = F.col("previous_log_volume")
    features = _build_features(actual, F.col("log_cap"))
    examples_df = materialize(
        series_df.withColumn("actual_log_volume", safe_log("total_volume"))
        .withColumn("log_cap", safe_log("market_cap"))
        .filter(actual.isNotNull())
        .withColumns({"previous_log_volume": previous_day_value(actual), **features})
        .filter(previous.isNotNull())
        .select("coin_id", "ingestion_date", actual, previous, *features)
    )
    is_test = F.unix_date("ingestion_date") > latest_day - test_days
    train_df = examples_df.filter(~is_test).withColumn("label", actual - previous)
    predicted = previous + _fit_volume_change_model(train_df, list(features))
    forecasts_df = examples_df.filter(is_test).select(
        "coin_id",
        "ingestion_date",
        actual,
        previous,
        predicted.alias("predicted_log_volume"),
    )
    errors = forecasts_df.agg(
        _root_mean_square(actual - F.col("predicted_log_volume")),
        _root_mean_square(actual - previous),
    ).first()
    logger.info(
        "volume forecast: error %s, against %s for repeating the day before", *errors
    )
    return VolumeBacktest(forecasts_df, *errors)


def _fit_volume_change_model(train_df: DataFrame, feature_cols: list[str]) -> Column:
    if train_df.isEmpty():
        return F.lit(0.0)
    estimator = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
    model = estimator.fit(with_feature_vector(train_df, feature_cols))
    return linear_score(feature_cols, model.coefficients, model.intercept)


def _build_features(log_volume: Column, log_cap: Column) -> dict[str, Column]:
    """Build features known as of the previous day, capturing mean reversion and weekend dips."""

    def lag(value: Column, offset: int = 1) -> Column:
        return F.lag(value, offset).over(coin_date_window())

    features = {
        "is_weekend": is_weekend(F.col("ingestion_date")),
        "was_weekend": is_weekend(F.date_sub("ingestion_date", 1)),
        "gap_to_day_before": lag(log_volume, 2) - lag(log_volume),
        "gap_to_week": rolling_mean(log_volume, -7, -1) - lag(log_volume),
        "gap_to_month": rolling_mean(log_volume, -28, -1) - lag(log_volume),
        "cap_drift": clip(lag(log_cap) - rolling_mean(log_cap, -28, -1), -1.0, 1.0),
        "price_move": clip(lag(F.abs("price_change_percentage_24h")), 0.0, 50.0),
    }
    return {
        name: F.coalesce(value.cast("double"), F.lit(0.0))
        for name, value in features.items()
    }


def _root_mean_square(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))
