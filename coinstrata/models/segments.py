"""Coin clustering by size, liquidity and volatility, as an alternative to the fixed tiers."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.numbers import ROUNDING_TOLERANCE
from coinstrata.models.features import build_trading_features, with_feature_vector
from coinstrata.operators.reuse import materialize

logger = logging.getLogger(__name__)

FEATURES = ("log_cap", "log_turnover", "abs_change")
# K-means has converged when no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.005
# A higher unexplained variance ratio may indicate poor initialization, so retry with another seed.
_GOOD_FIT_THRESHOLD = 0.45
_MAX_INITIALIZATIONS = 6


def coin_profiles(series_df: DataFrame, min_days: int = 10) -> DataFrame:
    """Average log cap, log turnover and absolute change per coin traded for ``min_days`` or more."""
    return (
        build_trading_features(series_df)
        .withColumn("log_turnover", F.log(F.col("total_volume") / F.col("market_cap")))
        .groupBy("coin_id")
        .agg(
            F.count("*").alias("days"), *(F.avg(name).alias(name) for name in FEATURES)
        )
        .filter(F.col("days") >= min_days)
        .drop("days")
    )


def segment_coins(
    series_df: DataFrame, n_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each coin's profile and its ``segment``, using k-means on standardized features."""
    profiles_df = materialize(coin_profiles(series_df))
    features = _standardize_features(profiles_df)
    if not features:
        return profiles_df.withColumn("segment", F.lit(0))
    features_df = with_feature_vector(profiles_df, features)
    total_sum_of_squares = profiles_df.count() * len(features)

    def evaluate_fit(model: KMeansModel) -> tuple[int, float]:
        """Return the number of empty clusters and the unexplained variance ratio."""
        n_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return (
            n_clusters - n_nonempty,
            model.summary.trainingCost / total_sum_of_squares,
        )

    models = []
    for init_seed in range(seed, seed + _MAX_INITIALIZATIONS):
        models.append(
            KMeans(k=n_clusters, seed=init_seed, tol=_TOLERANCE, maxIter=200).fit(
                features_df
            )
        )
        n_empty, unexplained_ratio = evaluate_fit(models[-1])
        if unexplained_ratio <= (
            ROUNDING_TOLERANCE if n_empty else _GOOD_FIT_THRESHOLD
        ):
            break
    best_model = min(models, key=evaluate_fit)
    _, unexplained_ratio = evaluate_fit(best_model)
    logger.info(
        "coin segments leave %.0f%% of the variation unexplained",
        100 * unexplained_ratio,
    )
    return best_model.transform(features_df).select(
        *profiles_df.columns, F.col("prediction").alias("segment")
    )


def _standardize_features(profiles_df: DataFrame) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping constant features."""
    moments = profiles_df.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    return [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, moments, strict=True)
        if stddev and stddev > abs(mean) * ROUNDING_TOLERANCE
    ]
