"""Quality rules: remove per-host boilerplate and reject documents with too little remaining text.

Menus, notices and signatures are detected by each line's document frequency within a host. Only
line hashes are shuffled to find them, and everything runs in built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.llm.columns import (
    WORD_PATTERN,
    null_safe_key,
    let,
    text_or_empty,
    word_count,
)
from coinstrata.operators.reuse import materialize
from coinstrata.operators.skew import join_salted, join_skewed

_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate and rejecting documents.

    A line is boilerplate for a host if it appears in more than ``line_documents`` of the host's
    documents and in more than the fraction ``line_share`` of them. A document fails the base checks
    if it has fewer than ``min_words`` words, or if over ``max_repeat_pct`` percent of its words are
    in ``repeat_window``-word windows repeated within it. It is also rejected if boilerplate removal
    leaves fewer than ``min_words`` words, or under ``min_left_pct`` percent of the original words.
    """

    line_documents: int = 10
    line_share: float = 0.005
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_pct: int = 30
    min_left_pct: int = 30


def assess_quality(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Compute metrics, remove boilerplate and apply quality checks to every row of ``documents``.

    Returns ``doc_id``; the metrics ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` of the original text; the flags ``base_failed`` and ``kept``;
    ``n_boilerplate_lines``, ``n_words_left`` and ``clean_text``; and the full input row as the
    struct ``document``.

    Null or empty text has no words and fails. A null host is treated as its own host. Blank lines
    are never boilerplate. Rows with identical text count as one document per host, so a heavily
    duplicated article is not mistaken for boilerplate; each row still gets its own result.
    """
    rows = documents.select(
        F.struct("*").alias("document"),
        "doc_id",
        text_or_empty().alias("text"),
        null_safe_key(F.col(host_col)).alias("host"),
    )
    boilerplate = materialize(_boilerplate_by_host(rows, thresholds))
    text = F.col("text")
    with_metrics = join_skewed(rows, boilerplate, "host", spread_by=["doc_id"]).select(
        "document",
        "doc_id",
        # Emit the metrics from a generator so that filtering on them does not recompute them.
        F.inline(
            F.array(
                F.struct(
                    _quality_metrics(text, thresholds.repeat_window).alias("base"),
                    _remove_boilerplate_lines(text, F.col("boilerplate")).alias(
                        "cleaned"
                    ),
                )
            )
        ),
    )
    n_words = F.col("base.n_words")
    n_words_left = n_words - F.col("cleaned.n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("base.n_repeat_words") > thresholds.max_repeat_pct * n_words
    )
    too_few_words_left = (n_words_left < thresholds.min_words) | (
        100 * n_words_left < thresholds.min_left_pct * n_words
    )
    return with_metrics.select(
        "doc_id",
        "base.*",
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_words_left).alias("kept"),
        F.col("cleaned.n_lines").alias("n_boilerplate_lines"),
        n_words_left.alias("n_words_left"),
        F.col("cleaned.text").alias("clean_text"),
        "document",
    )


def _line_hash(line: Column) -> Column:
    """Hash a line after normalising case, whitespace and numbers. Return null for a blank line."""
    collapsed = F.trim(F.regexp_replace(line, r"\s{2,}|[\x09-\x0D]", " "))
    return F.when(
        line.rlike(WORD_PATTERN),
        F.xxhash64(F.lower(F.regexp_replace(collapsed, "[0-9]+", "0"))),
    )


def _boilerplate_by_host(rows: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return one row per host with the hashes of its ``boilerplate`` lines.

    Regardless of host size, the array is shorter than its mean lines per document / ``line_share``.
    """
    hashes = F.transform(F.split("text", "\n"), _line_hash)
    # Append a null sentinel to every document so that its count gives the host's document count.
    distinct_hashes = F.array_distinct(F.array_append(hashes, F.lit(None).cast("long")))
    is_sentinel = F.col("line").isNull()
    line_counts = materialize(
        rows.select(
            "host", F.xxhash64("text").alias("content"), distinct_hashes.alias("lines")
        )
        .select("host", "content", F.explode_outer("lines").alias("line"))
        .groupBy("host", "line")
        .agg(F.count_distinct("content").alias("documents"))
        .filter(is_sentinel | (F.col("documents") > thresholds.line_documents))
    )
    host_sizes = line_counts.filter(is_sentinel).select(
        "host", F.col("documents").alias("host_size")
    )
    is_frequent = F.col("documents") > thresholds.line_share * F.col("host_size")
    return (
        join_salted(line_counts, host_sizes, ["host"], spread_by=["line"])
        .groupBy("host")
        .agg(F.collect_list(F.when(is_frequent, F.col("line"))).alias("boilerplate"))
    )


def _remove_boilerplate_lines(text: Column, boilerplate: Column) -> Column:
    """Return a struct of the cleaned ``text`` and the ``n_lines`` and ``n_words`` removed."""

    def flag_line(line: Column) -> Column:
        is_boilerplate = F.array_contains(boilerplate, _line_hash(line)).eqNullSafe(
            True
        )
        return F.struct(line.alias("line"), is_boilerplate.alias("goes"))

    def build_result(lines: Column) -> Column:
        removed_lines = F.filter(lines, lambda entry: entry["goes"])["line"]
        retained_lines = F.filter(lines, lambda entry: ~entry["goes"])["line"]
        return F.struct(
            F.array_join(retained_lines, "\n").alias("text"),
            F.size(removed_lines).cast("long").alias("n_lines"),
            word_count(F.array_join(removed_lines, "\n")).alias("n_words"),
        )

    return let(F.transform(F.split(text, "\n"), flag_line), build_result)


def _quality_metrics(text: Column, window: int) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_metrics(words: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words, window),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_metrics)


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column, window: int) -> Column:
    """Count the words covered by n-grams of length ``window`` that repeat within the text.

    Most texts short-circuit because all their n-gram hashes are distinct. For the rest, the
    n-grams are sorted as strings to find exact duplicates.
    """
    starts = F.sequence(F.lit(0), F.size(words) - window)

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(window)]

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_repeated_starts(ngrams: Column) -> Column:
        def has_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = F.get(ngrams, i - 1)
            next_entry = F.get(ngrams, i + 1)
            return (entry["words"] == prev_entry["words"]) | (
                entry["words"] == next_entry["words"]
            )

        return F.sort_array(F.filter(ngrams, has_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        span_lengths = F.transform(
            repeated_starts,
            lambda start, i: F.least(
                F.get(repeated_starts, i + 1) - start, F.lit(window)
            ),
        )
        return F.aggregate(span_lengths, F.lit(0), lambda acc, length: acc + length)

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    sorted_ngrams = F.sort_array(F.transform(starts, build_ngram_struct))
    return (
        F.when(F.size(words) <= window, 0)
        .when(let(hashes, _count_duplicates) == 0, 0)
        .otherwise(let(let(sorted_ngrams, find_repeated_starts), count_covered_words))
    )
