"""Delisting risk prediction, backtested on known outcomes."""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.analytics.series import day_range_window, coin_date_window
from coinstrata.functions.numbers import clip, safe_divide
from coinstrata.models.features import (
    linear_score,
    safe_log,
    rolling_mean,
    with_feature_vector,
)
from coinstrata.operators.ordered import OrderedGroups
from coinstrata.operators.reuse import materialize

logger = logging.getLogger(__name__)

# A coin is labelled as delisted if it has no rows in this inclusive range of days ahead.
OUTCOME_DAYS = (8, 14)
SCORED_DAYS = 14
MIN_PRIOR_SNAPSHOTS = 7

_RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class DelistingBacktest:
    """Scored snapshots and their ROC AUC, which is None unless both classes are present."""

    scores: DataFrame
    area_under_roc: float | None


def backtest_delisting(series_df: DataFrame, latest_day: int) -> DelistingBacktest:
    """Backtest a logistic regression on the most recent days with labels known by ``latest_day``.

    To prevent leakage, training uses only examples with labels known before the first test day.
    """
    last_test_day = latest_day - OUTCOME_DAYS[1]
    first_test_day = last_test_day - SCORED_DAYS + 1
    day = F.unix_date("ingestion_date")
    is_test = day.between(first_test_day, last_test_day)
    is_train = day + OUTCOME_DAYS[1] < first_test_day

    features = _build_features()
    labelled_df = _with_log_columns(series_df).withColumns(
        {
            **features,
            "earlier_snapshots": F.row_number().over(coin_date_window()) - 1,
            "dropped_out": F.count("*").over(day_range_window(*OUTCOME_DAYS)) == 0,
        }
    )
    examples_df = materialize(
        labelled_df.filter(F.col("earlier_snapshots") >= MIN_PRIOR_SNAPSHOTS)
        .filter(is_train | is_test)
        .select("coin_id", "ingestion_date", "dropped_out", *features)
    )
    risk = _fit_risk_model(examples_df.filter(is_train), list(features)).alias("risk")
    scores_df = examples_df.filter(is_test).select(
        "coin_id", "ingestion_date", "dropped_out", risk
    )
    auc = area_under_roc(scores_df)
    logger.info("delisting risk: area under the ROC curve %s", auc)
    return DelistingBacktest(scores_df, auc)


def area_under_roc(scores_df: DataFrame) -> float | None:
    """Compute the ROC AUC of ``risk`` against ``dropped_out``, counting tied pairs as 0.5."""
    positives = F.col("dropped")
    negatives = F.col("stayed")
    class_counts_df = scores_df.groupBy("risk").agg(
        F.count_if("dropped_out").cast("double").alias("dropped"),
        F.count_if(~F.col("dropped_out")).cast("double").alias("stayed"),
    )
    return (
        OrderedGroups(class_counts_df, [], "risk", spread_by="risk")
        .with_running_total(negatives)
        .withColumn("pairs_won", positives * (F.col("running_total") - negatives / 2))
        .agg(safe_divide(F.sum("pairs_won"), F.sum(positives) * F.sum(negatives)))
        .first()[0]
    )


def _with_log_columns(series_df: DataFrame) -> DataFrame:
    return series_df.withColumns(
        {
            "log_volume": F.log1p("total_volume"),
            "log_cap": safe_log("market_cap"),
            "log_price": safe_log("current_price"),
        }
    )


def _build_features() -> dict[str, Column]:
    """Build point-in-time features that capture declining volume and price."""
    volume = F.col("log_volume")
    cap = F.col("log_cap")
    price = F.col("log_price")
    avg_volume_3d, avg_volume_7d, avg_volume_28d = (
        rolling_mean(volume, 1 - days, 0) for days in (3, 7, 28)
    )
    features = {
        "recent_volume_trend": clip(avg_volume_3d - avg_volume_28d, -3, 3),
        "long_volume_trend": clip(
            avg_volume_7d - F.avg(volume).over(coin_date_window()), -3, 3
        ),
        "price_trend": clip(price - rolling_mean(price, -27, 0), -1, 1),
        "share_of_ath": clip(safe_divide(F.col("current_price"), F.col("ath")), 0, 1),
        "turnover": clip(avg_volume_7d - cap, -10, 2),
        "size": cap,
        "size_is_unknown": cap.isNull(),
    }
    return {
        name: F.coalesce(value.cast("double"), F.lit(0.0))
        for name, value in features.items()
    }


def _fit_risk_model(train_df: DataFrame, feature_cols: list[str]) -> Column:
    n_examples, n_delisted = train_df.agg(
        F.count("*"), F.count_if("dropped_out")
    ).first()
    if n_delisted in (0, n_examples):
        # Fitting requires both classes, so fall back to the Laplace-smoothed base rate.
        return F.lit((n_delisted + 1) / (n_examples + 2))
    labelled_df = train_df.withColumn("label", F.col("dropped_out").cast("double"))
    estimator = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4)
    model = estimator.fit(with_feature_vector(labelled_df, feature_cols))
    return 1 / (
        1 + F.exp(-linear_score(feature_cols, model.coefficients, model.intercept))
    )
