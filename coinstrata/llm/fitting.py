"""Shared training utilities for partitioning labelled texts and summing vectors across tasks."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.llm.batches import Batches, prepare_workers
from coinstrata.operators.reuse import cached

SLICES_SCHEMA = "start long, values binary"

_SLICE_SIZE = 2**15
_SLICES_PER_TASK = 32
_PART_BYTES = 8 * 2**20
_PARTS_PER_TASK = 8
_MIN_TASKS = 4
_ID_AND_LABEL_BYTES = 16


class PartitionedTexts:
    """Rows with a ``text`` column, split into ``count`` parts, each within one Spark partition."""

    def __init__(self, rows: DataFrame, count: int):
        self._rows = rows
        self.count = count

    def sum(
        self,
        func: Callable[[pa.Table, np.ndarray], np.ndarray],
        state: np.ndarray,
        out: np.ndarray | None = None,
    ) -> np.ndarray:
        """Sum ``func(part, state)`` over all parts, returning an array shaped like ``state``.

        The result is written to ``out`` if given, which may be ``state`` itself. Each task
        processes its parts one at a time and emits a single partial sum.
        """
        state_bc = self._rows.sparkSession.sparkContext.broadcast(
            state.astype(np.float32, copy=False)
        )

        def sum_partition(batches: Batches) -> Batches:
            results = (
                func(part, state_bc.value) for part in _group_batches_by_part(batches)
            )
            first = next(results, None)
            if first is not None:
                yield slice_vector(sum(results, first))

        try:
            slices = self._rows.mapInArrow(sum_partition, SLICES_SCHEMA)
            return collect_sum(
                slices, np.empty(state.shape, np.float32) if out is None else out
            )
        finally:
            state_bc.destroy()


@contextmanager
def dealt_into_parts(
    documents: DataFrame, labels: DataFrame, part_bytes: int = _PART_BYTES
) -> Iterator[PartitionedTexts]:
    """Yield the ``text`` and ``label`` of every labelled document as ``PartitionedTexts``.

    The result is cached for the duration of the ``with`` block. Rows are hash-partitioned by
    ``doc_id``, so the join reuses the shuffle that creates the parts. Duplicate ``doc_id`` values
    are reduced to one text, and their labels are averaged.
    """
    prepare_workers(documents.sparkSession)
    id_type = (
        documents.select("doc_id").union(labels.select("doc_id")).schema[0].dataType
    )
    texts = documents.select(F.col("doc_id").cast(id_type), "text").dropna(
        subset="doc_id"
    )
    labels = labels.select(F.col("doc_id").cast(id_type), "label")
    shuffle_bytes, labelled_bytes = _measure_text_bytes(texts, labels)
    # Unlabelled texts are normally shuffled and then dropped by the join. Filter them out first if
    # they would make tasks too large.
    if shuffle_bytes > _PARTS_PER_TASK * labelled_bytes:
        texts = texts.join(labels, "doc_id", "left_semi")
        shuffle_bytes = labelled_bytes
    num_parts = max(math.ceil(labelled_bytes / part_bytes), 1)
    # Always use several tasks: Spark may reshuffle a single partition for the join, which would
    # split a part across partitions.
    num_tasks = max(
        math.ceil(shuffle_bytes / (_PARTS_PER_TASK * part_bytes)), _MIN_TASKS
    )
    part = F.pmod(F.xxhash64("doc_id"), F.lit(num_parts)).cast("int")
    keys = ["part", "doc_id"]

    def aggregate_by_doc(rows: DataFrame, expr: Column) -> DataFrame:
        return (
            rows.withColumn("part", part)
            .repartitionById(num_tasks, "part")
            .groupBy(keys)
            .agg(expr)
        )

    means = aggregate_by_doc(labels, F.avg("label").alias("label"))
    joined = aggregate_by_doc(texts, F.max("text").alias("text")).join(
        means.hint("merge"), keys
    )
    ordered = joined.drop("doc_id").sortWithinPartitions(
        "part", F.xxhash64("text", "label")
    )
    with cached(ordered) as parts:
        yield PartitionedTexts(parts, num_parts)


def slice_vector(vector: np.ndarray) -> pa.RecordBatch:
    """Split a task's partial sum into rows matching ``SLICES_SCHEMA``."""
    values = vector.astype(np.float32).ravel()
    starts = range(0, len(values), _SLICE_SIZE)
    slices = [values[start : start + _SLICE_SIZE].tobytes() for start in starts]
    return pa.record_batch({"start": pa.array(starts, pa.int64()), "values": slices})


def collect_sum(slices: DataFrame, out: np.ndarray) -> np.ndarray:
    """Sum ``slice_vector`` outputs on the executors and stream the total into ``out``."""
    total = out.reshape(-1)
    total[:] = 0
    num_tasks = math.ceil(len(total) / (_SLICE_SIZE * _SLICES_PER_TASK))
    partitioned = slices.repartitionById(
        num_tasks, (F.col("start") / _SLICE_SIZE).cast("int")
    )
    sums = partitioned.mapInArrow(_sum_slices, SLICES_SCHEMA)
    for start, values in sums.toLocalIterator(prefetchPartitions=True):
        total[start : start + _SLICE_SIZE] = np.frombuffer(values, np.float32)
    return out


def _measure_text_bytes(texts: DataFrame, labels: DataFrame) -> tuple[int, int]:
    """Return the total bytes of all ``texts`` and of the longest row per labelled ``doc_id``."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + _ID_AND_LABEL_BYTES
    sizes = texts.groupBy("doc_id").agg(
        F.sum(size).alias("bytes"), F.max(size).alias("longest")
    )
    labelled_ids = (
        labels.select("doc_id").distinct().withColumn("is_labelled", F.lit(True))
    )
    total_bytes, labelled_bytes = (
        sizes.join(labelled_ids.hint("merge"), "doc_id", "left")
        .agg(F.sum("bytes"), F.sum(F.when(F.col("is_labelled"), F.col("longest"))))
        .first()
    )
    return total_bytes or 0, labelled_bytes or 0


def _group_batches_by_part(batches: Batches) -> Iterator[pa.Table]:
    """Yield one table per ``part``. The batches must already be sorted by ``part``."""
    chunks = (
        batch.filter(pc.equal(batch["part"], part))
        for batch in batches
        for part in batch["part"].unique()
    )
    for _, part_chunks in groupby(chunks, lambda chunk: chunk["part"][0].as_py()):
        yield pa.Table.from_batches(part_chunks)


def _sum_slices(batches: Batches) -> Batches:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for start, values in zip(
            batch["start"].to_pylist(), batch["values"].to_pylist()
        ):
            totals[start] = totals.get(start, 0) + np.frombuffer(
                values, np.float32
            ).astype(float)
    for start, total in totals.items():
        yield pa.record_batch(
            {"start": [start], "values": [total.astype(np.float32).tobytes()]}
        )
