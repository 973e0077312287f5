"""Stream each committed append to a table exactly once.

Streaming the table's data files directly would also pick up files from failed writes. Instead, the
writer publishes a small notification file next to the table for each committed append, and the
stream reads those notifications.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from coinstrata.sources.folders import list_names, write_file
from coinstrata.sources.tables import HistoryBackedTable, DatedTable

APPENDS_PER_BATCH = 16


class Feed(NamedTuple):
    """A ``stream`` of notifications and a function that reads a micro-batch's appended rows."""

    stream: DataFrame
    rows_of: Callable[[DataFrame], DataFrame]


def publish_append_notifications(table: DatedTable) -> None:
    """Publish missing notifications for committed appends, including those of interrupted runs."""
    folder = _notifications_path(table)
    published_versions = set(list_names(table.spark, folder))
    for version in map(str, table.appends()):
        if version not in published_versions:
            write_file(table.spark, f"{folder}/{version}", version.encode())


def create_append_feed(table: DatedTable, appends_per_batch: int | None = None) -> Feed:
    """Create a feed of the rows appended to ``table``, starting from its first append."""
    if isinstance(table, HistoryBackedTable):
        raise ValueError(
            f"a stream of {table.path} would miss the history that it continues"
        )
    publish_append_notifications(table)
    max_files = appends_per_batch or APPENDS_PER_BATCH
    # A glob pattern lets the stream start before the folder exists.
    pattern = f"{_notifications_path(table)}*"
    stream = table.spark.readStream.option("maxFilesPerTrigger", max_files).text(
        pattern
    )
    return Feed(
        stream,
        lambda batch: table.read_appends({int(row[0]) for row in batch.collect()}),
    )


def _notifications_path(table: DatedTable) -> str:
    return f"{table.path}-appends"
