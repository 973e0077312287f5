"""Synthetic test documents, including edge cases."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ka lo mi ne su ta ri vo pe du ä ño".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\n\n",
    "one",
    "ONE\n",
    "Été été ÉTÉ  \U0001f600 a\x00b \x85 ",
    "x" * 5000 + " " + "x" * 4999,
    "same " * 40,
]

# Column names that the operators also use internally.
_CONFLICTING_COLUMNS = (
    "row shard bytes size host document line lines key position group piece draw copies rate "
    "target kept score label part weight tie offset range place original hash_high _salt input_0"
).split()


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n_words))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with random vocabulary words."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = rng.choice(VOCABULARY)
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a 3-partition DataFrame from ``(doc_id, text[, source])``, with conflicting columns."""
    fields = pa.struct(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_struct_array(
        pa.array([(*row, "web")[:3] for row in rows], fields)
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, F.lit("extra")))
