"""Approximate daily metrics computed with fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUANTILE_METRICS = ("market_cap", "total_volume", "price_change_percentage_24h")
PERCENTILES = (5, 25, 50, 75, 95)

# 2**14 registers give a standard error of 0.8 percent in 8 KB.
_HLL_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def estimate_active_coins(bronze: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day, trailing 30-day and cumulative distinct coin counts.

    A single scan builds one HyperLogLog sketch per date; longer periods merge those sketches.
    """
    # Hash the ids because HLL sketches ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("id"), _HLL_REGISTER_BITS)
    daily_sketches = bronze.groupBy("ingestion_date").agg(sketch.alias("sketch"))

    def estimate_distinct_since(start_offset: int) -> Column:
        window = Window.orderBy(F.unix_date("ingestion_date")).rangeBetween(
            start_offset, 0
        )
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))

    return daily_sketches.select(
        "ingestion_date",
        F.hll_sketch_estimate("sketch").alias("coins_1d"),
        estimate_distinct_since(-6).alias("coins_7d"),
        estimate_distinct_since(-29).alias("coins_30d"),
        estimate_distinct_since(Window.unboundedPreceding).alias("coins_to_date"),
    )


def daily_quantiles(
    snapshots: DataFrame,
    metrics: Sequence[str] = QUANTILE_METRICS,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of each metric per date. Estimates are observed, not interpolated."""
    quantiles = [percentile / 100 for percentile in percentiles]
    summaries = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.count(metric).alias("value_count"),
            F.percentile_approx(
                F.col(metric).cast("double"), quantiles, _QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        for metric in metrics
    ]
    return (
        snapshots.groupBy("ingestion_date")
        .agg(F.array(*summaries).alias("summaries"))
        .select("ingestion_date", F.inline("summaries"))
        .select("*", F.posexplode("estimates").alias("level_index", "estimate"))
        .select(
            "ingestion_date",
            "metric",
            F.lit(list(percentiles))[F.col("level_index")].alias("percent_level"),
            "value_count",
            "estimate",
        )
    )
