"""Helpers for running NumPy code over Arrow batches of text with bounded memory."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coinstrata.sources.folders import create_scratch_folder, write_file

BATCH_BYTES = 2**20

_ARCHIVE = "coinstrata.zip"
_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_MAX_BYTES = 4 * 2**20

Batches = Iterator[pa.RecordBatch]


def map_batches(
    rows: DataFrame,
    function: Callable[[Batches], Iterable[pa.RecordBatch]],
    schema: str | StructType,
    text: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` over batches containing about ``batch_bytes`` of the ``text`` column.

    Batches are never empty, and a text value is never split across batches.
    """
    prepare_workers(rows.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from function(
            chunk
            for batch in batches
            for chunk in split_batch(batch, text, batch_bytes)
        )

    return rows.mapInArrow(process_partition, schema)


def split_batch(
    batch: pa.RecordBatch, text: str, batch_bytes: int = BATCH_BYTES
) -> Batches:
    """Yield consecutive slices of ``batch``, each with about ``batch_bytes`` of column ``text``."""
    sizes = text_sizes(batch[text])
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // batch_bytes, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def rows_to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert tuples to an Arrow record batch with the given schema."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def text_sizes(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each string, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and limit Arrow batches to a few megabytes.

    By default a batch has 10,000 rows, and both the JVM and Python keep several off-heap copies.
    A byte limit already configured on the session is not overridden.
    """
    if spark.conf.get(_ARROW_MAX_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_MAX_BYTES_CONF, _ARROW_MAX_BYTES)
    if not any(file.endswith(_ARCHIVE) for file in spark.sparkContext.listFiles):
        archive_path = f"{create_scratch_folder(spark)}/{_ARCHIVE}"
        write_file(spark, archive_path, _zip_library())
        spark.sparkContext.addPyFile(archive_path)


def _zip_library() -> bytes:
    package_dir = Path(__file__).parent.parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
