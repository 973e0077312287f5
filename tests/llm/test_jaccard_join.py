import random

import numpy as np
import pytest

from coinstrata.llm import jaccard_blocks
from coinstrata.llm.divide_skip import InvertedLists
from coinstrata.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    jaccard_groups,
)
from coinstrata.llm.words import counts_to_offsets
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    random_text,
    words_of,
)


def brute_force_jaccard_join(rows):
    shingles = []
    for _, text in rows:
        words = [word.encode().lower() for word in words_of(text)]
        shingles.append(
            {
                tuple(words[pos : pos + 5])
                for pos in range(max(len(words) - 4, 1))
                if words
            }
        )
    neighbors = [
        [
            j
            for j, b in enumerate(shingles)
            if i != j and a and 100 * len(a & b) >= 75 * len(a | b)
        ]
        for i, a in enumerate(shingles)
    ]
    for i, (doc_id, _) in enumerate(rows):
        component = [i]
        for node in component:
            component += set(neighbors[node]).difference(component)
        ids = [rows[node][0] for node in component if rows[node][0] is not None]
        yield doc_id, len(shingles[i]), min(ids, default=None), len(neighbors[i])


@pytest.mark.parametrize("tokens", [12, 60, 2000])
def test_divide_skip_finds_exactly_the_sets_meeting_overlap_threshold(tokens):
    rng = random.Random(tokens)
    weights = [1 / rank for rank in range(1, tokens + 1)]
    sets = [set(rng.choices(range(tokens), weights, k=20)) for _ in range(1500)]
    flat_tokens = np.array([token for token_set in sets for token in token_set])
    index = InvertedLists(flat_tokens, counts_to_offsets(list(map(len, sets))))
    for query in rng.sample(sets, 60):
        threshold, id_limit = rng.randint(1, len(query)), rng.choice([0, 700, 1500])
        matched_ids, overlaps = index.search(
            np.array([*query, -1, tokens]), threshold, id_limit
        )
        exact_overlaps = [len(query & other) for other in sets[:id_limit]]
        expected = [
            (i, size) for i, size in enumerate(exact_overlaps) if size >= threshold
        ]
        assert list(zip(matched_ids.tolist(), overlaps.tolist())) == expected


def test_groups_match_brute_force_over_many_shards_and_blocks(spark):
    rng = random.Random(3)
    base_text = random_text(rng, 70)
    boilerplate = random_text(rng, 20)
    long_text = random_text(rng, 5000)
    chain = [random_text(rng, 60)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 1))
    texts = [
        replace_random_words(rng, base_text, rng.randint(0, 2)) for _ in range(90)
    ] + chain
    texts += [
        f"{boilerplate} {random_text(rng, rng.choice([1, 3, 40]))}" for _ in range(30)
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 50),
        "a b c d e f g",
        "a b c d e f g h",
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = list(zip(rng.sample(range(-50, 2**40), len(texts)), texts))
    rows += [rows[0], (None, chain[0]), (None, random_text(rng, 9))]
    settings = JaccardSettings(block_shingles=600, shard_bytes=4000)
    assert_rows(
        jaccard_groups(make_documents(spark, rows), settings),
        brute_force_jaccard_join(rows),
    )


@pytest.mark.parametrize("block_shingles", [50, 600])
def test_deduplication_matches_brute_force_on_large_clusters(spark, block_shingles):
    rng = random.Random(block_shingles)
    dense_base = random_text(rng, 120)
    sparse_base = random_text(rng, 50)
    chain = [dense_base]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 3))
    texts = [
        replace_random_words(rng, end, 1)
        for end in (chain[0], chain[-1])
        for _ in range(60)
    ] + chain
    # These variants match their base text but rarely each other, so the first pass misses most.
    texts += [
        sparse_base,
        *(replace_random_words(rng, sparse_base, rng.randint(1, 2)) for _ in range(80)),
    ]
    texts += [
        replace_random_words(rng, dense_base, rng.randint(3, 5)) for _ in range(30)
    ] + EDGE_CASE_TEXTS
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts))
    settings = JaccardSettings(block_shingles=block_shingles, shard_bytes=20_000)
    deduped_df = drop_near_duplicates(make_documents(spark, rows), settings).select(
        "doc_id"
    )
    assert_rows(
        deduped_df,
        {(group_id,) for _, _, group_id, _ in brute_force_jaccard_join(rows)},
    )


def test_deduplicating_dense_cluster_needs_at_most_two_comparisons_per_block(
    spark, monkeypatch
):
    rng = random.Random(5)
    original_seat = jaccard_blocks.seat
    pairs_by_pass = []

    def record_block_pairs(block_pairs, block_shingles):
        pairs_by_pass.append(block_pairs.select("host", "block").collect())
        return original_seat(block_pairs, block_shingles)

    monkeypatch.setattr(jaccard_blocks, "seat", record_block_pairs)
    base_text = random_text(rng, 100)
    rows = [(doc_id, replace_random_words(rng, base_text, 1)) for doc_id in range(600)]
    deduped_df = drop_near_duplicates(
        make_documents(spark, rows), JaccardSettings(block_shingles=1500)
    )
    assert_rows(deduped_df.select("doc_id"), [(0,)])
    first_pass, second_pass = pairs_by_pass
    n_blocks = len({block for _, block in first_pass})
    assert n_blocks > 30
    assert len(first_pass) <= 2 * n_blocks
    assert second_pass == []


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = [
        (5, "a b c d e f g"),
        *[(3, "A b c d e f g h")] * 2,
        (7, None),
        (8, None),
        (9, "z"),
    ]
    input_df = make_documents(spark, rows)
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert_rows(deduped_df, make_documents(spark, rows[2:]))


def test_empty_input_returns_no_rows(spark):
    assert jaccard_groups(make_documents(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
