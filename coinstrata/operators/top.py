"""Top-N rows per group.

Spark applies the per-group limit in each map task before the shuffle, so even a heavily skewed key
shuffles only a few rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.operators.skew import salt, get_shuffle_partitions


def first_per_key(
    df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``."""
    return _limit_per_key(df, keys, order, 1, "_position").drop("_position")


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    position_col: str = "list_position",
) -> DataFrame:
    """Return the first ``n`` rows per key in ``order``, numbered from 1 in ``position_col``."""
    spark = df.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        # Spark skips the map-side limit above this threshold, so limit each salt bucket first.
        salt_col = salt(df.columns, get_shuffle_partitions(spark))
        df = _limit_per_key(df, [*keys, salt_col], order, n, position_col)
    return _limit_per_key(df, keys, order, n, position_col)


def _limit_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[Column],
    n: int,
    position_col: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(position_col, row_number).filter(F.col(position_col) <= n)
