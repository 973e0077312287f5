"""Helpers for processing a stream's micro-batches with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coinstrata.sources.feeds import Feed
from coinstrata.sources.lake import Lake
from coinstrata.sources.tables import DatedTable

Source = DataFrame | Feed


def for_each_batch(
    lake: Lake,
    job_name: str,
    source: Source,
    handler: Callable[[DataFrame, str], object],
    interval: str | None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and a batch ID that is stable across replays.

    With a trigger ``interval`` such as ``"1 minute"``, the job runs until stopped. Without one, it
    processes the available data and exits. Checkpoints are stored in the lake under ``job_name``.
    """
    stream, read_batch = (
        source if isinstance(source, Feed) else (source, lambda batch_df: batch_df)
    )

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(read_batch(batch_df), f"{query_id}-{epoch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{lake.root}/checkpoints/{job_name}")
        .trigger(**trigger)
        .start()
    )


def append_batch(table: DatedTable, df: DataFrame, batch_id: str) -> None:
    """Append a micro-batch idempotently, then compact the affected partitions if needed."""
    version = table.version()
    table.append(df, batch_id)
    table.compact(table.dates_written_after(version))
