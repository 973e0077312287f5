"""Test the NumPy and pure Python helpers against naive reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from coinstrata.llm.batches import split_batch
from coinstrata.llm.subsequence import lcs_length, lcs_positions
from coinstrata.llm.words import Words, window_hashes
from tests.llm.corpus import words_of

TEXT_FRAGMENTS = ["a", "\x00", "é", "abcdefgh", " ", "\n", "\x0b", " "]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
)
SYMBOLS = st.lists(st.integers(0, 4), max_size=25)
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@deterministic_settings
@given(TEXTS, st.integers(1, 6))
def test_window_hashes_match_iff_words_match(texts, length):
    words = Words.split(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [words_of(text) for text in texts]
    assert words.counts().tolist() == list(map(len, expected))
    assert words.spelled(np.arange(len(words))).to_pylist() == sum(expected, [])

    windows = [
        tuple(doc[i : i + length])
        for doc in expected
        for i in range(len(doc) - length + 1)
    ]
    hashes = window_hashes(words.hashes(), length)[words.fits(length)].tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_splits_batch_by_byte_size_at_row_boundaries():
    batch = pa.record_batch({"text": ["ab", None, "cd", "a long one", "e"]})
    chunks = [chunk["text"].to_pylist() for chunk in split_batch(batch, "text", 4)]
    assert chunks == [["ab", None, "cd"], ["a long one"], ["e"]]


@deterministic_settings
@given(SYMBOLS, SYMBOLS)
def test_lcs_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for left_symbol in left:
        prev_row, row = row, [0]
        for j, right_symbol in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_symbol == right_symbol
                else max(prev_row[j + 1], row[j])
            )
    positions = lcs_positions(left, right)
    right_iter = iter(right)
    assert lcs_length(left, right) == len(positions) == row[-1]
    assert positions == sorted(set(positions))
    assert all(left[i] in right_iter for i in positions)


def test_lcs_aligns_long_sequences_across_blocks():
    sequence = list(range(9000))
    assert lcs_positions(sequence, sequence[6000:] + sequence[:6000]) == sequence[:6000]
