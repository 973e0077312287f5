import math
import random

import pytest

from coinstrata.llm.substring_dedup import find_longest_repeats, remove_repeats
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    random_text,
    words_of,
)


def brute_force_substring_dedup(rows, window):
    def get_ngrams(text):
        words = words_of(text)
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    ranks = [math.inf if doc_id is None else doc_id for doc_id, _ in rows]
    min_ranks = {}
    for rank, (_, text) in zip(ranks, rows):
        min_ranks |= {
            ngram: min(rank, min_ranks.get(ngram, rank)) for ngram in get_ngrams(text)
        }
    for rank, (doc_id, text) in zip(ranks, rows):
        starts = [
            i for i, ngram in enumerate(get_ngrams(text)) if min_ranks[ngram] < rank
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        kept_words = [
            word for i, word in enumerate(words_of(text)) if i not in removed_indices
        ]
        yield doc_id, len(kept_words) + len(removed_indices), len(
            removed_indices
        ), " ".join(kept_words)


@pytest.mark.parametrize("window", [2, 13, 40])
def test_remove_repeats_matches_brute_force_across_shards(spark, window):
    rng = random.Random(window)
    passages = [random_text(rng, size) for size in (4, 12, 13, 14, 39, 40, 90)]
    texts = [
        "\n".join(
            [*rng.choices(passages, k=3), random_text(rng, 9)][:: rng.choice([1, -1])]
        )
        for _ in range(60)
    ]
    long_text = random_text(rng, 30_000)
    texts += [replace_random_words(rng, text, 2) for text in texts[:20]] + [
        long_text,
        replace_random_words(rng, long_text, 900),
    ]
    texts += EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-50, 2**40), len(texts)), texts))
    rows += [rows[0], rows[1], (None, texts[2]), (None, random_text(rng, 50))]
    deduped_df = remove_repeats(make_documents(spark, rows), window, shard_bytes=4000)
    assert_rows(deduped_df.drop("removed"), brute_force_substring_dedup(rows, window))


def test_reports_removed_ranges_without_shuffling_text(spark):
    rows = [(1, "a b c d"), (2, "b c d x a b c"), (3, "a b c d"), (4, "p q r p q r")]
    deduped_df = remove_repeats(make_documents(spark, rows), window=3)
    removed_ranges = {
        row.doc_id: list(map(tuple, row.removed)) for row in deduped_df.collect()
    }
    assert removed_ranges == {1: [], 2: [(0, 3), (4, 7)], 3: [(0, 4)], 4: []}
    plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_longest_repeats_doubles_window_until_no_candidates_remain(spark):
    words = [f"w{i}" for i in range(40)]
    rows = [
        (doc_id, " ".join(words[:size]))
        for doc_id, size in enumerate([40, 3, 7, 8, 20])
    ]
    assert_rows(
        find_longest_repeats(make_documents(spark, rows)), [(2, 4), (3, 8), (4, 16)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "nothing here is said twice")]])
def test_removes_nothing_from_corpus_without_repeats(spark, rows):
    assert_rows(
        remove_repeats(make_documents(spark, rows)).drop("removed"),
        brute_force_substring_dedup(rows, 13),
    )
