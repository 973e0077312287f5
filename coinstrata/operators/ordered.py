"""Exact ranks, running totals and medians for groups that are too large for one task.

A window function sorts a whole group in a single task. This module first range-partitions the
values into buckets by quantile, sorts each bucket independently, and then adds the totals of the
preceding buckets as offsets. The range bounds only affect load balancing: results are always exact.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coinstrata.operators.reuse import materialize
from coinstrata.operators.skew import salt, get_shuffle_partitions

_MIN_RANGES = 32
_SAMPLES_PER_RANGE = 40


class OrderedGroups:
    """Window operations on ``rows``, grouped by ``keys`` and ordered by numeric column ``value``.

    Keys must not be null, and rows with a null value are excluded from the results. Rows with a
    very frequent value are also salted by the ``spread_by`` column. The input is materialized once
    and remains available, unfiltered, as ``rows``.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        value: str,
        *,
        spread_by: str,
        descending: bool = False,
    ):
        self.rows = materialize(rows)
        self._keys = list(keys)
        self._value = value
        self._order = F.desc(value) if descending else F.asc(value)
        self._piece = [*keys, "_range", "_salt"]
        non_null_df = self.rows.filter(F.col(value).isNotNull())
        self._split = _split(
            non_null_df,
            F.col(value),
            _estimate_range_bounds(non_null_df, value),
            spread_by,
        )
        if descending:
            self._split = self._split.withColumn("_range", -F.col("_range"))

    def with_rank(self, output_col: str) -> DataFrame:
        """Add each row's 1-based rank within its group. Ties share a rank."""
        preceding_ranges = (
            self._group().orderBy("_range").rangeBetween(Window.unboundedPreceding, -1)
        )
        bucket_offsets = self._pieces().select(
            *self._piece, _window_sum("_rows", preceding_ranges).alias("_rows_before")
        )
        return (
            self._split.withColumn("_rank", F.rank().over(self._within_piece()))
            .join(bucket_offsets, self._piece)
            .select(
                *self.rows.columns,
                (F.col("_rows_before") + F.col("_rank")).alias(output_col),
            )
        )

    def with_running_total(self, amount: Column) -> DataFrame:
        """Add ``position``, ``running_total`` of ``amount``, ``group_size`` and ``group_total``.

        Ties get consecutive positions in arbitrary order.
        """
        bucket_offsets = self._pieces(F.sum(amount).alias("_amount")).select(
            *self._piece,
            _window_sum("_rows", self._earlier_pieces()).alias("_rows_before"),
            _window_sum("_amount", self._earlier_pieces()).alias("_amount_before"),
            _window_sum("_rows", self._group()).alias("group_size"),
            _window_sum("_amount", self._group()).alias("group_total"),
        )
        running_window = self._within_piece().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        numbered_df = self._split.withColumns(
            {
                "_number": F.row_number().over(running_window),
                "_so_far": _window_sum(amount, running_window),
            }
        )
        return numbered_df.join(bucket_offsets, self._piece).select(
            *self.rows.columns,
            (F.col("_rows_before") + F.col("_number")).alias("position"),
            (F.col("_amount_before") + F.col("_so_far")).alias("running_total"),
            "group_size",
            "group_total",
        )

    def median(self, output_col: str) -> DataFrame:
        """Return the median of each group, sorting only the buckets that contain the middle rows."""
        offset = F.col("_rows_before")
        low = F.col("_low")
        high = F.col("_high")
        median_position = (_window_sum("_rows", self._group()) + 1) / 2
        median_buckets = (
            self._pieces()
            .withColumns(
                {
                    "_rows_before": _window_sum("_rows", self._earlier_pieces()),
                    "_low": F.floor(median_position),
                    "_high": F.ceil(median_position),
                }
            )
            .filter((offset < high) & (offset + F.col("_rows") >= low))
        )
        return (
            self._split.join(median_buckets, self._piece)
            .withColumn("_position", offset + F.row_number().over(self._within_piece()))
            .filter(F.col("_position").between(low, high))
            .groupBy(*self._keys)
            .agg(F.avg(self._value).alias(output_col))
        )

    def piece_sizes(self) -> DataFrame:
        """Return each bucket's row count as ``rows``, for diagnosing skew."""
        return self._pieces().select(*self._keys, F.col("_rows").alias("rows"))

    def _pieces(self, *aggregates: Column) -> DataFrame:
        """Aggregate to one row per bucket. With n range bounds, a group has at most 2n + 1."""
        return self._split.groupBy(*self._piece).agg(
            F.count("*").alias("_rows"), *aggregates
        )

    def _group(self) -> WindowSpec:
        return Window.partitionBy(*self._keys)

    def _earlier_pieces(self) -> WindowSpec:
        return (
            self._group()
            .orderBy("_range", "_salt")
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def _within_piece(self) -> WindowSpec:
        return Window.partitionBy(*self._piece).orderBy(self._order)


def _window_sum(column: str | Column, window: WindowSpec) -> Column:
    return F.coalesce(F.sum(column).over(window), F.lit(0))


def _estimate_range_bounds(rows: DataFrame, value: str) -> list[float]:
    """Estimate ascending bounds that split ``rows`` into one range per shuffle partition.

    Bounds may repeat. The sample size per range is fixed, regardless of the input size.
    """
    num_ranges = max(get_shuffle_partitions(rows.sparkSession), _MIN_RANGES)
    fraction = min(num_ranges * _SAMPLES_PER_RANGE / max(rows.count(), 1), 1.0)
    samples = sorted(
        row[0] for row in rows.select(value).sample(fraction, seed=0).collect()
    )
    return (
        [samples[len(samples) * i // num_ranges] for i in range(1, num_ranges)]
        if samples
        else [0]
    )


def _split(
    rows: DataFrame, value: Column, bounds: Sequence[float], spread_by: str
) -> DataFrame:
    """Assign each row to a bucket by adding its value's ``_range`` and a ``_salt`` within it.

    A value equal to a bound gets its own range, with one salt per occurrence of that bound.
    """
    bound_counts = Counter(bounds)
    distinct_bounds = F.lit(list(bound_counts))
    bound_index = F.col("_cuts_below")
    # Binary search with one projection per step, so it compiles into the scan's generated code.
    rows = rows.withColumn("_cuts_below", F.lit(0))
    for power in reversed(range(len(bound_counts).bit_length())):
        exceeds_bound = F.get(distinct_bounds, bound_index + (2**power - 1)) < value
        rows = rows.withColumn(
            "_cuts_below", bound_index + F.when(exceeds_bound, 2**power).otherwise(0)
        )
    equals_bound = F.get(distinct_bounds, bound_index).eqNullSafe(value)
    bound_salt = F.when(
        equals_bound,
        salt([spread_by], F.get(F.lit(list(bound_counts.values())), bound_index)),
    )
    return rows.withColumns(
        {
            "_range": bound_index * 2 + equals_bound.cast("int"),
            "_salt": F.coalesce(bound_salt, F.lit(0)),
        }
    )
