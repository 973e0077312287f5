"""Line deduplication against an LSM-style index of line hashes, using built-in Spark functions.

A run is a Parquet folder of line hashes and document counts, bucketed and sorted by hash. A
sort-merge anti join removes from each batch the hashes already frequent in an existing run, and the
rest is written as a new run. A full level is compacted into one run of the next level, so a hash is
rewritten a logarithmic number of times and the runs are never shuffled.
"""

import re
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.llm.bucketed import read_bucketed, write_bucketed
from coinstrata.llm.columns import (
    ASCII_WHITESPACE,
    fingerprint,
    let,
    lower_ascii,
    text_or_empty,
)
from coinstrata.operators.reuse import materialize
from coinstrata.operators.skew import join_salted, salt, get_shuffle_partitions
from coinstrata.sources.folders import is_file, list_names, create_scratch_folder

_HASH_COLUMNS = ["hash_high", "hash_low"]
_RUN_SCHEMA = "hash_high long, hash_low long, documents long"
_RUN_NAME_PATTERN = re.compile(r"level(\d+)-batches(\d+)-(\d+)-buckets(\d+)-\w+")


class IndexRun(NamedTuple):
    """A sorted run with the counts for batches ``first`` to ``last``, stored in folder ``name``."""

    level: int
    first: int
    last: int
    buckets: int
    name: str


class LineIndex:
    """An incremental index of each line's document frequency, persisted in ``folder``.

    A line's key is the line with whitespace trimmed and A-Z lowercased. It is frequent once seen in
    ``min_documents`` documents; since counting stops there, do not reopen an index with a higher
    threshold. ``fanout`` runs of one level are compacted into one. Concurrent writers are not
    supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_documents: int = 10, fanout: int = 3
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._min_documents = min_documents
        self._fanout = fanout

    def runs(self) -> list[IndexRun]:
        """Return the active runs, oldest first, skipping incomplete and superseded ones."""
        matches = map(
            _RUN_NAME_PATTERN.fullmatch, list_names(self._spark, self._folder)
        )
        all_runs = [
            IndexRun(*map(int, match.groups()), match[0]) for match in matches if match
        ]
        active_runs: list[IndexRun] = []
        for run in sorted(all_runs, key=lambda run: (run.first, -run.last)):
            is_superseded = bool(active_runs) and run.last <= active_runs[-1].last
            if not is_superseded and is_file(
                self._spark, f"{self._folder}/{run.name}/_SUCCESS"
            ):
                active_runs.append(run)
        return active_runs

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``line_hashes`` to the index. A document must be in only one batch."""
        runs = self.runs()
        batch_id = runs[-1].last + 1 if runs else 0
        buckets = runs[-1].buckets if runs else get_shuffle_partitions(self._spark)
        postings = lines.select(*_HASH_COLUMNS, "doc_id").distinct()
        counts = postings.groupBy(*_HASH_COLUMNS).agg(F.count("*").alias("documents"))
        counts = counts.repartition(buckets, *_HASH_COLUMNS)
        for run in runs:
            frequent_hashes = self._read(run).filter(
                F.col("documents") >= self._min_documents
            )
            counts = counts.join(
                frequent_hashes.hint("merge"), _HASH_COLUMNS, "left_anti"
            )
        self._write(counts, 0, batch_id, batch_id, buckets)
        self._compact()

    def frequent(self) -> DataFrame:
        """Return the hashes of the line keys seen in at least ``min_documents`` documents."""
        counts = self._merged(self.runs())
        return counts.filter(F.col("documents") >= self._min_documents).select(
            *_HASH_COLUMNS
        )

    def strip(self, documents: DataFrame, lines: DataFrame) -> DataFrame:
        """Remove the currently frequent lines from ``documents``, given their ``line_hashes``.

        Returns ``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` for every row.
        """
        dropped_lines = (
            join_salted(
                lines,
                self.frequent().hint("merge"),
                _HASH_COLUMNS,
                ["row_hash", "position"],
            )
            .groupBy(
                F.col("doc_id").alias("owner"), F.col("row_hash").alias("owner_hash")
            )
            .agg(F.collect_set("position").alias("positions"))
        )
        join_condition = F.col("doc_id").eqNullSafe(F.col("owner")) & (
            F.col("row_hash") == F.col("owner_hash")
        )
        dropped_positions = F.coalesce("positions", F.array().cast("array<int>"))

        def join_remaining_lines(all_lines):
            kept_positions = F.array_except(
                F.sequence(F.lit(0), F.size(all_lines) - 1), dropped_positions
            )
            return F.array_join(
                F.transform(kept_positions, lambda i: F.get(all_lines, i)), "\n"
            )

        return (
            _select_with_row_hash(documents)
            .join(dropped_lines, join_condition, "left")
            .select(
                "doc_id",
                F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
                F.size(dropped_positions).cast("long").alias("n_dropped"),
                let(F.split("text", "\n"), join_remaining_lines).alias("text"),
            )
        )

    def _compact(self) -> None:
        while True:
            latest_runs = self.runs()[-self._fanout :]
            first_run = latest_runs[0]
            if (
                len(latest_runs) < self._fanout
                or first_run.level > latest_runs[-1].level
            ):
                return
            merged = self._merged(latest_runs)
            self._write(
                merged,
                first_run.level + 1,
                first_run.first,
                latest_runs[-1].last,
                first_run.buckets,
            )

    def _merged(self, runs: list[IndexRun]) -> DataFrame:
        if not runs:
            return self._spark.createDataFrame([], _RUN_SCHEMA)
        # Spark 4.1 plans a union of unfiltered scans as if it preserved bucketing, but does not
        # execute it that way. With a filter, it does read the same bucket of all runs in one task.
        scans = (self._read(run).filter(F.col("documents") > 0) for run in runs)
        counts = reduce(DataFrame.union, scans)
        return counts.groupBy(*_HASH_COLUMNS).agg(F.sum("documents").alias("documents"))

    def _read(self, run: IndexRun) -> DataFrame:
        path = f"{self._folder}/{run.name}"
        return read_bucketed(self._spark, path, _RUN_SCHEMA, _HASH_COLUMNS, run.buckets)

    def _write(
        self, counts: DataFrame, level: int, first: int, last: int, buckets: int
    ) -> None:
        name = f"level{level}-batches{first}-{last}-buckets{buckets}-{uuid.uuid4().hex[:8]}"
        write_bucketed(counts, f"{self._folder}/{name}", _HASH_COLUMNS, buckets)


def line_hashes(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its document, ``position`` and key hash."""
    lines = _select_with_row_hash(documents).select(
        "doc_id",
        "row_hash",
        F.posexplode(F.split("text", "\n")).alias("position", "line"),
    )
    return (
        lines.filter(F.col("line").rlike(r"\S"))
        .withColumn("stripped", F.btrim("line", F.lit(ASCII_WHITESPACE)))
        .withColumn("key", lower_ascii(F.col("stripped")))
        .select("doc_id", "row_hash", "position", *fingerprint(F.col("key")))
    )


def remove_frequent_lines(
    documents: DataFrame, min_documents: int = 10, batches: int = 4
) -> DataFrame:
    """Remove every line that appears in at least ``min_documents`` documents.

    The corpus is added to a new index in ``batches`` batches, and lines are removed only after all
    are indexed, so the result does not depend on the batch count. Returns ``doc_id``, ``n_lines``,
    ``n_dropped`` and the remaining ``text`` for every row.

    A null or empty text counts as one empty line, and blank lines are always kept. Rows that share
    a ``doc_id``, including null, count as one document, but each gets the result for its own text.
    """
    spark = documents.sparkSession
    index = LineIndex(spark, create_scratch_folder(spark), min_documents)
    lines = materialize(line_hashes(documents))
    for batch_id in range(batches):
        index.add(lines.filter(salt(["doc_id"], batches) == batch_id))
    return index.strip(documents, lines)


def _select_with_row_hash(documents: DataFrame) -> DataFrame:
    text = text_or_empty()
    return documents.select(
        "doc_id", text.alias("text"), F.xxhash64(text).alias("row_hash")
    )
