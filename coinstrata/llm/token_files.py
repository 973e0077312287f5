"""Read and write token ids as Parquet list columns, optimized for selective reads.

    <path>/tokens    doc_id, shard, offset, n_tokens, token_ids: one file per doc_id range
    <path>/manifest  one row per shard, with the global offset of its first token

Ascending columns use delta encoding, and token ids use dictionary or delta encoding. Row groups and
pages are small and indexed, so predicate pushdown on ``doc_id`` reads only a few pages, and column
pruning skips ``token_ids`` when unused. The manifest is written last as a completion marker.
"""

import functools
import os
import zlib
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinstrata.llm.batches import Batches, map_batches, prepare_workers
from coinstrata.llm.encoding import Encoder

_TOKENS_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, token_ids array<int>"
)
_MANIFEST_SCHEMA = "shard int, first_doc_id long, last_doc_id long, documents long, tokens long, shard_start long"
_ENCODE_BATCH_BYTES = 4 * 2**20

# Cache one encoder per Python worker so that its word cache is reused across tasks.
_get_cached_encoder = functools.lru_cache(maxsize=1)(Encoder)


@dataclass(frozen=True)
class TokenLayout:
    """Sharding and encoding settings. If ``shards`` is unset, Spark chooses the partition count."""

    dictionary: bool = True
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256
    shards: int | None = None

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return Parquet writer options. Format v2 delta encodes non-dictionary integer columns."""
        return {
            "compression": "snappy",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.dictionary,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 8,
        }


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer definition in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def write_tokens(
    documents_df: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int = 0,
    layout: TokenLayout = TokenLayout(),
) -> None:
    """Tokenize each row, append ``eos_id``, and write to a new directory, sorted by ``doc_id``.

    The tokenizer file is read once and broadcast. Null or empty text produces only the EOS token.
    Duplicate rows are kept, ties on ``doc_id`` are broken by text hash, and a null ``doc_id`` sorts
    first. Empty input produces an empty but readable dataset.
    """
    spark = documents_df.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    df = documents_df.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie")
    )
    sort_keys = ["doc_id", "tie"]
    partitioned_df = df.repartitionByRange(
        *([layout.shards] if layout.shards else []), *sort_keys
    )
    sharded_df = partitioned_df.sortWithinPartitions(*sort_keys).withColumn(
        "shard", F.spark_partition_id()
    )
    tokens_df = map_batches(
        sharded_df,
        lambda batches: _encode_shard(batches, tokenizer_bc.value, eos_id),
        _TOKENS_SCHEMA,
        batch_bytes=_ENCODE_BATCH_BYTES,
    )
    tokens_df.write.options(**layout.writer_options()).parquet(f"{path}/tokens")
    _build_manifest(_read_stored_tokens(spark, path)).write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read each shard's ``doc_id`` range, document and token counts, and ``shard_start`` offset."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``token_ids``.

    Supports predicate pushdown on ``doc_id`` and column pruning. The manifest has only one row per
    file, so it is broadcast.
    """
    shard_starts_df = F.broadcast(
        read_manifest(spark, path).select("shard", "shard_start")
    )
    global_offset = (F.col("shard_start") + F.col("offset")).alias("start")
    tokens_df = _read_stored_tokens(spark, path).join(shard_starts_df, "shard")
    return tokens_df.select("doc_id", global_offset, "n_tokens", "token_ids")


def with_checksums(tokens_df: DataFrame) -> DataFrame:
    """Replace ``token_ids`` with ``ids_crc32``, their CRC-32 as little-endian 32-bit integers."""
    prepare_workers(tokens_df.sparkSession)
    schema = (
        tokens_df.drop("token_ids")
        .withColumn("ids_crc32", F.lit(None).cast("long"))
        .schema
    )
    return tokens_df.mapInArrow(_compute_checksums, schema)


def _encode_shard(batches: Batches, tokenizer_definition: str, eos_id: int) -> Batches:
    tokens_written = 0
    for batch in batches:
        token_ids = _get_cached_encoder(tokenizer_definition).encode(
            batch["text"], eos_id
        )
        offsets = token_ids.offsets.to_numpy().astype("int64") + tokens_written
        tokens_written = offsets[-1]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "offset": offsets[:-1],
                "n_tokens": offsets[1:] - offsets[:-1],
                "token_ids": token_ids,
            }
        )


def _read_stored_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")


def _build_manifest(tokens_df: DataFrame) -> DataFrame:
    shard_stats_df = tokens_df.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
    )
    cumulative_tokens = F.sum("tokens").over(Window.orderBy("shard"))
    return shard_stats_df.withColumn("shard_start", cumulative_tokens - F.col("tokens"))


def _compute_checksums(batches: Batches) -> Batches:
    for batch in batches:
        token_lists = batch["token_ids"]
        flat_ids, offsets = (
            token_lists.values.to_numpy().astype("<u4"),
            token_lists.offsets.to_pylist(),
        )
        checksums = [
            zlib.crc32(flat_ids[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        yield batch.drop_columns("token_ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
