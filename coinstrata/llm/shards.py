"""Detection of repeated word windows (n-grams) across a corpus without shuffling its text.

Documents are written once, in shards of a few megabytes. Each shard emits its distinct window keys,
Spark groups them by key range, and the results for repeated keys are shuffled back to their shards.
Keys are packed into four bytes each for the shuffle, and a window takes one entry per shard
regardless of its frequency.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.llm.batches import Batches, map_batches, text_sizes
from coinstrata.llm.bucketed import write_bucketed
from coinstrata.llm.words import is_run_start
from coinstrata.operators.skew import get_shuffle_partitions
from coinstrata.sources.folders import create_scratch_folder

SHARD_BYTES = 4 * 2**20
COUNTS_SCHEMA = "shard long, key_range int, keys binary, counts binary"

_FREQUENCIES_SCHEMA = "shard long, key_range int, keys binary, frequencies binary"
_SHARDS_PER_KEY_RANGE = 2


class Shards:
    """Stores ``rows`` with a ``text`` column, adding a ``shard`` ID and a unique ``row`` ID.

    A shard contains about ``shard_bytes`` of text, or a single longer text. A window's key is its
    64-bit hash shifted right by ``key_shift``. Key width grows with the corpus, so each key range
    contains about as many keys as two shards and hash collisions stay rare.
    """

    def __init__(self, rows: DataFrame, shard_bytes: int = SHARD_BYTES):
        spark = rows.sparkSession
        schema = rows.withColumn("shard", F.lit(None).cast("long")).schema
        sharded = map_batches(
            rows,
            lambda batches: _assign_shard_and_row_ids(batches, shard_bytes),
            schema,
        )
        self.rows = write_bucketed(
            sharded.withColumns(
                {
                    "row": F.monotonically_increasing_id(),
                    "bytes": F.octet_length("text"),
                }
            ),
            f"{create_scratch_folder(spark)}/shards",
            ["shard"],
            get_shuffle_partitions(spark),
        )
        total_bytes = self.rows.agg(F.sum("bytes")).first()[0] or 0
        self.key_shift = (
            32 - (total_bytes // (_SHARDS_PER_KEY_RANGE * shard_bytes)).bit_length()
        )

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each shard's ``shard``, ``row``, ``doc_id`` and ``text`` columns."""
        return self._grouped().applyInArrow(lambda shard: func(shard), schema)

    def apply_with(
        self,
        other: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like ``apply``, but cogrouped with ``other`` by shard. Only ``other`` is shuffled."""
        cogrouped = self._grouped().cogroup(other.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda shard, other_rows: func(shard, other_rows), schema
        )

    def _grouped(self):
        columns = ["shard", "row", "doc_id", "text"]
        return self.rows.select(*(F.col(name).alias(name) for name in columns)).groupBy(
            "shard"
        )


def count_keys(shard: pa.Table, keys: np.ndarray) -> pa.Table:
    """Count each key's occurrences in a shard, capped at 255, and return ``COUNTS_SCHEMA`` rows."""
    distinct_keys, counts = np.unique(keys, return_counts=True)
    shard_ids = np.full(len(distinct_keys), shard["shard"][0].as_py())
    return pack(
        shard_ids, distinct_keys, counts=np.minimum(counts, 255).astype(np.uint8)
    )


def find_repeated_keys(counts: DataFrame) -> DataFrame:
    """Return each shard's keys that occur more than once in the corpus."""
    return counts.groupBy("key_range").applyInArrow(
        _find_repeated_in_range, _FREQUENCIES_SCHEMA
    )


def lookup_frequencies(keys: np.ndarray, repeated_keys: pa.Table) -> np.ndarray:
    """Return each key's log-scaled frequency, consistent across shards, or 0 if not repeated."""
    frequencies = np.append(unpack(repeated_keys, "frequencies", np.uint8), np.uint8(0))
    return frequencies[lookup_positions(keys, unpack_keys(repeated_keys)[1])]


def lookup_positions(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def pack(shard_ids: np.ndarray, keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Pack each run of entries with the same shard and key range into one row."""
    key_ranges = (keys >> np.uint64(32)).astype(np.int32)
    starts = np.flatnonzero(is_run_start(shard_ids, key_ranges))
    bounds = np.append(starts, len(keys))

    def pack_column(values: np.ndarray) -> pa.Array:
        offsets = (bounds * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
        return pa.Array.from_buffers(pa.binary(), len(starts), buffers)

    entries = {"keys": keys.astype(np.uint32), **columns}
    return pa.table(
        {"shard": shard_ids[starts], "key_range": key_ranges[starts]}
        | {name: pack_column(values) for name, values in entries.items()}
    )


def unpack_keys(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard ID and key of every entry in the packed rows."""
    entry_counts = pc.binary_length(rows["keys"]).to_numpy() // 4
    high_bits = rows["key_range"].to_numpy().astype(np.uint64) << np.uint64(32)
    keys = np.repeat(high_bits, entry_counts) | unpack(rows, "keys", np.uint32)
    return np.repeat(rows["shard"].to_numpy(), entry_counts), keys


def unpack(rows: pa.Table, column: str, dtype: type) -> np.ndarray:
    """Decode a packed binary column into an array with one value per entry."""
    return np.frombuffer(b"".join(rows[column].to_pylist()), dtype)


def _assign_shard_and_row_ids(batches: Batches, shard_bytes: int) -> Batches:
    first_shard_id = TaskContext.get().partitionId() << 32
    byte_offset = 0
    for batch in batches:
        # A fixed per-row overhead bounds a shard's row count even when the texts are empty.
        sizes = text_sizes(batch["text"]) + 16
        shard_ids = (
            first_shard_id + (byte_offset + np.cumsum(sizes) - sizes) // shard_bytes
        )
        byte_offset += sizes.sum()
        yield batch.append_column("shard", pa.array(shard_ids))


def _find_repeated_in_range(counts: pa.Table) -> pa.Table:
    shard_ids, keys = unpack_keys(counts)
    codes = pa.array(keys.astype(np.uint32)).dictionary_encode().indices.to_numpy()
    totals = np.bincount(codes, unpack(counts, "counts", np.uint8))[codes]
    is_repeated = totals > 1
    frequencies = (4 * np.log2(totals[is_repeated])).astype(np.uint8)
    return pack(shard_ids[is_repeated], keys[is_repeated], frequencies=frequencies)
