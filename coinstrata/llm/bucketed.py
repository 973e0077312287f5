"""Bucketed, sorted Parquet datasets that Spark can join and group by key without a shuffle.

Spark reads bucketing metadata only from its catalog, so each call temporarily registers the
directory as an external table. Dropping that table does not delete the files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from coinstrata.sources.folders import to_sql_literal


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Write ``df`` to a new directory, bucketed and sorted by ``keys``, and read it back."""
    with _temporary_table(df.sparkSession) as table_name:
        writer = df.write.format("parquet").options(path=path, compression="zstd")
        writer.bucketBy(num_buckets, *keys).sortBy(*keys).saveAsTable(table_name)
        return df.sparkSession.table(table_name)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read a dataset written by ``write_bucketed``. The keys and bucket count must match."""
    columns = ", ".join(keys)
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY ({columns}) "
            f"SORTED BY ({columns}) INTO {num_buckets} BUCKETS LOCATION {to_sql_literal(path)}"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"coinstrata_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
