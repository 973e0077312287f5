"""Salting for aggregations and joins on skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LARGEST_UNSPLIT_GROUP = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which caps the useful number of salts for a hot key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salt(columns: Sequence[str], num_buckets: int | Column) -> Column:
    """Hash ``columns`` to a deterministic salt, so a retried task assigns the same bucket."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets))


def with_group_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    name: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    *,
    spread_by: Sequence[str],
    largest_group: int | None = None,
) -> DataFrame:
    """Add ``agg_func`` of ``value`` over each row's group, like a window aggregate.

    ``agg_func`` must be able to combine its own partial results, as min and sum can, and keys must
    not be null. Groups are salted by ``spread_by`` so that only partial aggregates are combined in
    a single task. Salting is skipped if ``largest_group`` shows that every group is small enough.
    """
    group_window = Window.partitionBy(*keys)
    if largest_group is not None and largest_group <= LARGEST_UNSPLIT_GROUP:
        return rows.withColumn(name, agg_func(value).over(group_window))
    salted_df = rows.withColumn(
        "_salt", salt(spread_by, get_shuffle_partitions(rows.sparkSession))
    )
    partial_aggs = salted_df.groupBy(*keys, "_salt").agg(agg_func(value).alias(name))
    final_aggs = partial_aggs.withColumn(name, agg_func(F.col(name)).over(group_window))
    return salted_df.join(final_aggs, [*keys, "_salt"]).select(*rows.columns, name)


def join_skewed(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner join ``rows`` to a much smaller ``lookup_df`` on a possibly skewed key.

    Broadcasts the lookup table if its estimated size is at most ``max_broadcast_bytes``. Otherwise,
    salts ``rows`` by ``spread_by`` and replicates each key's lookup rows across its salt buckets.
    """
    lookup_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if lookup_bytes <= max_broadcast_bytes:
        return rows.join(F.broadcast(lookup_df), key)
    return join_salted(rows, lookup_df, [key], spread_by)


def join_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join with ``rows`` salted by ``spread_by``.

    Lookup rows are replicated only to non-empty salt buckets. ``rows`` is read twice.
    """
    salted_df = rows.withColumn(
        "_salt", salt(spread_by, get_shuffle_partitions(rows.sparkSession))
    )
    replicated_lookup = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
