"""Inputs and production settings shared by the named queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession

from coinstrata.llm.mixing import round_robin_weights, plan_mix
from coinstrata.llm.token_files import read_tokens, tokenizer_file, write_tokens
from coinstrata.sources.datasets import dataset_path
from coinstrata.sources.folders import create_scratch_folder

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_COPIES = 2
TOKENIZER = "byte_bpe_50k.json"
END_ID = 0


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table from ``data_dir``."""
    return spark.read.parquet(dataset_path(data_dir, table))


def plan_training_mix(documents: DataFrame) -> DataFrame:
    """Plan the training mix, assigning ``SOURCE_WEIGHTS`` to the sources round-robin."""
    return plan_mix(
        documents, round_robin_weights(SOURCE_WEIGHTS), MIX_BUDGET, MAX_COPIES
    )


def encode(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Write token files to the new folder ``path``, or a shared scratch one, and read them back."""
    spark = documents.sparkSession
    path = path or create_scratch_folder(spark)
    write_tokens(documents, path, tokenizer_file(TOKENIZER), END_ID)
    return read_tokens(spark, path)
