"""Regression of trading volume on market cap, price change and weekends, per market cap tier."""

from functools import reduce
from itertools import combinations_with_replacement
from operator import add, and_, mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.calendar import is_weekend
from coinstrata.functions.market import market_cap_category
from coinstrata.functions.numbers import safe_divide, has_variance
from coinstrata.models.features import build_trading_features

_TARGET = "log_volume"
_COEFFICIENTS = {
    "log_cap": "cap_slope",
    "abs_change": "move_slope",
    "weekend": "weekend_effect",
}
# Treat regressors as numerically collinear if their correlation matrix has a smaller determinant.
_MIN_DETERMINANT = 1e-10


def fit_liquidity(series_df: DataFrame) -> DataFrame:
    """Fit a per-tier OLS regression of log volume on log cap, absolute 24h change and weekend.

    A single aggregation computes each tier's means and covariances, which are used to solve the
    normal equations. Coefficients are null where the solution is not unique.
    """
    regressors = list(_COEFFICIENTS)
    variables = [*regressors, _TARGET]
    moments_df = (
        build_trading_features(series_df)
        .withColumn("weekend", is_weekend(F.col("ingestion_date")).cast("double"))
        .groupBy(market_cap_category(F.col("market_cap")).alias("market_cap_category"))
        .agg(
            F.count("*").alias("observations"),
            *(F.avg(name).alias(f"mean_{name}") for name in variables),
            *(has_variance(F.col(name)).alias(f"varies_{name}") for name in variables),
            *(
                F.covar_pop(*pair).alias(_covariance_name(*pair))
                for pair in combinations_with_replacement(variables, 2)
            ),
        )
    )

    determinant = _covariance_determinant(regressors, regressors)
    variance_product = reduce(mul, (_covariance(name, name) for name in regressors))
    all_have_variance = reduce(and_, (F.col(f"varies_{name}") for name in regressors))
    is_full_rank = all_have_variance & (
        safe_divide(determinant, variance_product) > _MIN_DETERMINANT
    )
    slopes = {
        coefficient: safe_divide(
            _covariance_determinant(
                regressors,
                [_TARGET if other == name else other for other in regressors],
            ),
            F.col("determinant"),
        )
        for name, coefficient in _COEFFICIENTS.items()
    }
    fitted_mean = reduce(
        add, (F.col(b) * F.col(f"mean_{x}") for x, b in _COEFFICIENTS.items())
    )
    explained_var = reduce(
        add, (F.col(b) * _covariance(x, _TARGET) for x, b in _COEFFICIENTS.items())
    )
    r_squared = F.when(
        F.col(f"varies_{_TARGET}"),
        safe_divide(explained_var, _covariance(_TARGET, _TARGET)),
    )
    return (
        moments_df.withColumn("determinant", F.when(is_full_rank, determinant))
        .withColumns(slopes)
        .select(
            "market_cap_category",
            "observations",
            (F.col(f"mean_{_TARGET}") - fitted_mean).alias("intercept"),
            *slopes,
            r_squared.alias("r_squared"),
        )
    )


def _covariance_name(col1: str, col2: str) -> str:
    return "_by_".join(sorted([col1, col2]))


def _covariance(col1: str, col2: str) -> Column:
    return F.col(_covariance_name(col1, col2))


def _covariance_determinant(rows: list[str], columns: list[str]) -> Column:
    """Compute the determinant of the ``rows`` x ``columns`` covariance matrix for Cramer's rule."""
    if len(rows) == 1:
        return _covariance(rows[0], columns[0])
    terms = (
        _covariance(rows[0], column)
        * _covariance_determinant(rows[1:], columns[:index] + columns[index + 1 :])
        for index, column in enumerate(columns)
    )
    return reduce(
        add, (-term if index % 2 else term for index, term in enumerate(terms))
    )
