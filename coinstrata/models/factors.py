"""Estimate the dominant market factor in coin returns and each coin's exposure to it."""

from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.analytics.series import previous_day_value, filter_valid_prices
from coinstrata.functions.numbers import clip
from coinstrata.operators.dates import broadcast_join_on_date
from coinstrata.operators.reuse import materialize

MAX_LOG_RETURN = 0.25


def factor_loadings(series_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Compute each coin's loading on the first singular vector of the coin-by-date return matrix.

    The matrix holds clipped daily log returns, with missing values filled with 0. It stays
    distributed by coin, with one column per load date in ``calendar_df``. The factor's sign is
    chosen so that the sum of the loadings is non-negative.
    """
    price = F.col("current_price")
    log_return = clip(
        F.log(price / previous_day_value(price)), -MAX_LOG_RETURN, MAX_LOG_RETURN
    )
    returns_df = (
        filter_valid_prices(series_df)
        .withColumn("value", log_return)
        .filter(F.col("value").isNotNull())
    )
    coin_returns_df = materialize(
        broadcast_join_on_date(returns_df, calendar_df)
        .groupBy("coin_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("load_number", "value"))).alias(
                "returns"
            )
        )
    )

    last_load_number = F.element_at("returns.load_number", -1)
    has_nonzero = F.exists("returns.value", lambda value: value != 0)
    n_dates, any_nonzero = coin_returns_df.agg(
        F.max(last_load_number), F.bool_or(has_nonzero)
    ).first()
    factor = (
        _first_singular_vector(coin_returns_df, n_dates)
        if any_nonzero
        else [0.0] * (n_dates or 1)
    )
    weights = F.lit(factor)
    loading = F.aggregate(
        "returns",
        F.lit(0.0),
        lambda acc, entry: acc + entry["value"] * weights[entry["load_number"] - 1],
    )
    sign = -1 if (coin_returns_df.agg(F.sum(loading)).first()[0] or 0) < 0 else 1
    return coin_returns_df.select(
        "coin_id",
        F.size("returns").cast("long").alias("return_days"),
        (loading * sign).alias("loading"),
    )


def _first_singular_vector(coin_returns_df: DataFrame, n_dates: int) -> list[float]:
    vectors_df = coin_returns_df.select(
        array_to_vector(_to_dense_array(F.col("returns"), n_dates)).alias("returns")
    )
    matrix = RowMatrix(MLUtils.convertVectorColumnsFromML(vectors_df))
    return matrix.computeSVD(1).V.toArray()[:, 0].tolist()


def _to_dense_array(returns: Column, n_dates: int) -> Column:
    """Convert sorted (load_number, value) entries to a zero-filled array of length ``n_dates``."""

    def left_pad_entry(entry: Column, index: Column) -> Column:
        previous_load_number = F.coalesce(
            F.get(returns, index - 1)["load_number"], F.lit(0)
        )
        padding = F.array_repeat(
            F.lit(0.0), entry["load_number"] - previous_load_number - 1
        )
        return F.array_append(padding, entry["value"])

    trailing_zeros = F.array_repeat(
        F.lit(0.0), n_dates - F.element_at(returns, -1)["load_number"]
    )
    return F.concat(F.flatten(F.transform(returns, left_pad_entry)), trailing_zeros)
