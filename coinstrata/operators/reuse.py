"""Materialization and caching helpers that avoid recomputation. All tolerate executor loss."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from coinstrata.sources.folders import create_scratch_folder, short_lived_folder

Materializer = Callable[[DataFrame], DataFrame]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics.
    """
    return _write_and_read_back(df, f"{create_scratch_folder(df.sparkSession)}/rows")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose output is deleted when the ``with`` block exits."""
    counter = itertools.count()
    with short_lived_folder(spark) as folder:
        yield lambda df: _write_and_read_back(df, f"{folder}/{next(counter)}")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
