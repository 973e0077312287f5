"""Substring deduplication by level-wise doubling of the window length.

A window can repeat only if all shorter windows inside it do. The first level counts every short
window in the corpus. Each subsequent level doubles the length and counts only windows whose
subwindows all repeated at the previous level, until no candidates remain or the target length is
reached.

The levels use short keys, where hash collisions add a little work but do not affect the result. The
final check adds an independent hash, giving fewer than one false positive in 10**14 candidates.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.llm.shards import (
    COUNTS_SCHEMA,
    SHARD_BYTES,
    Shards,
    count_keys,
    lookup_frequencies,
    pack,
    lookup_positions,
    find_repeated_keys,
    unpack,
    unpack_keys,
)
from coinstrata.llm.words import (
    Words,
    counts_to_offsets,
    is_run_start,
    build_list_array,
    mix64,
    window_hashes,
)
from coinstrata.operators.reuse import Materializer, materialize, workspace

_INITIAL_WINDOW_LENGTH = 4
_NULL_ID = np.iinfo(np.int64).max
_ORIGINS_SCHEMA = "shard long, key_range int, keys binary, checks binary, firsts binary"
_LOCAL_ORIGINS_SCHEMA = f"{_ORIGINS_SCHEMA}, shared binary"
_TRIMMED_SCHEMA = (
    "doc_id long, n_words long, n_removed long, text string, "
    "removed array<struct<start: long, end: long>>"
)


class RepeatLevel(NamedTuple):
    """Per-shard keys of the repeated windows of a given ``length``."""

    length: int
    repeated: DataFrame


def remove_repeats(
    documents: DataFrame, window: int = 13, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every passage of ``window`` or more words that also occurs under a smaller ``doc_id``.

    Doubling stops at ``window``, since repeated windows of that length cover every longer repeat.
    For each row, returns ``doc_id``, ``n_words``, ``n_removed``, the retained words joined by
    spaces as ``text``, and the ``removed`` word positions as zero-based, end-exclusive ranges.

    Words are compared exactly, and windows are matched against the original input. Null or empty
    text has no words. Repeats within one ``doc_id`` are retained, including across duplicate rows,
    and a null ``doc_id`` sorts last.
    """
    shards = _shard_documents(documents, shard_bytes)
    with workspace(documents.sparkSession) as materializer:
        for level in _iter_levels(
            shards, min(_INITIAL_WINDOW_LENGTH, window), materializer
        ):
            if 2 * level.length >= window:
                break
        origins = materialize(_find_origins(shards, level, window))
    return shards.apply_with(
        origins, partial(_trim_repeats, window, shards.key_shift), _TRIMMED_SCHEMA
    )


def find_longest_repeats(
    documents: DataFrame, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Measure repeated passage lengths by doubling the window until no candidates remain.

    Returns each ``doc_id`` that shares four or more consecutive words with a smaller one, and the
    length in ``words`` of its longest such passage, rounded down to a power of two.
    """
    shards = _shard_documents(documents, shard_bytes)
    with workspace(documents.sparkSession) as materializer:
        level_results = []
        for level in _iter_levels(shards, _INITIAL_WINDOW_LENGTH, materializer):
            trim = partial(_trim_repeats, level.length, shards.key_shift)
            trimmed = shards.apply_with(
                _find_origins(shards, level, level.length), trim, _TRIMMED_SCHEMA
            )
            docs_with_repeats = trimmed.filter(F.col("n_removed") > 0)
            level_results.append(
                materializer(
                    docs_with_repeats.select(
                        "doc_id", F.lit(level.length).alias("words")
                    )
                )
            )
        max_length = F.max("words").alias("words")
        return materialize(
            reduce(DataFrame.union, level_results).groupBy("doc_id").agg(max_length)
        )


def _shard_documents(documents: DataFrame, shard_bytes: int) -> Shards:
    return Shards(documents.select(F.col("doc_id").cast("long"), "text"), shard_bytes)


def _iter_levels(
    shards: Shards, length: int, materializer: Materializer
) -> Iterator[RepeatLevel]:
    """Yield levels of doubling window length, up to and including the first with no repeats."""
    counts = shards.apply(
        partial(_count_all_windows, length, shards.key_shift), COUNTS_SCHEMA
    )
    while True:
        repeated_keys = materializer(find_repeated_keys(counts))
        yield RepeatLevel(length, repeated_keys)
        if repeated_keys.select("shard").isEmpty():
            return
        count_doubled = partial(_count_doubled_windows, length, shards.key_shift)
        counts = shards.apply_with(repeated_keys, count_doubled, COUNTS_SCHEMA)
        length = 2 * length


def _find_origins(shards: Shards, level: RepeatLevel, window: int) -> DataFrame:
    """For each shard, find the first ``doc_id`` of every window it contains in a later document."""
    find_local = partial(_find_local_origins, level.length, window, shards.key_shift)
    local_origins = shards.apply_with(level.repeated, find_local, _LOCAL_ORIGINS_SCHEMA)
    return local_origins.groupBy("key_range").applyInArrow(
        _resolve_global_origins, _ORIGINS_SCHEMA
    )


def _count_all_windows(length: int, key_shift: int, shard: pa.Table) -> pa.Table:
    words = Words.split(shard["text"])
    return count_keys(
        shard, window_hashes(words.hashes(), length)[words.fits(length)] >> key_shift
    )


def _count_doubled_windows(
    length: int, key_shift: int, shard: pa.Table, repeated_keys: pa.Table
) -> pa.Table:
    _, keys = _extend_windows(
        Words.split(shard["text"]), repeated_keys, length, 2 * length, key_shift
    )
    return count_keys(shard, keys)


def _extend_windows(
    words: Words, repeated_keys: pa.Table, length: int, new_length: int, key_shift: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return starts and keys of ``new_length`` windows whose ``length`` subwindows all repeat."""
    hashes = words.hashes()
    is_repeated = (
        lookup_frequencies(window_hashes(hashes, length) >> key_shift, repeated_keys)
        > 0
    )
    prefix_counts = counts_to_offsets(is_repeated)
    n_subwindows = new_length - length + 1
    starts = np.flatnonzero(is_repeated & words.fits(new_length))
    starts = starts[
        prefix_counts[starts + n_subwindows] - prefix_counts[starts] == n_subwindows
    ]
    return starts, window_hashes(hashes, new_length)[starts] >> key_shift


def _find_local_origins(
    length: int, window: int, key_shift: int, shard: pa.Table, repeated_keys: pa.Table
) -> pa.Table:
    """Return a shard's distinct candidate windows, each with its smallest local ``doc_id``."""
    words = Words.split(shard["text"])
    starts, keys = _extend_windows(words, repeated_keys, length, window, key_shift)
    checksums = _window_checksums(words, window)[starts]
    doc_ids = _holders(shard, words)[starts]
    order = np.lexsort((checksums, keys))
    keys = keys[order]
    checksums = checksums[order]
    doc_ids = doc_ids[order]
    run_starts = np.flatnonzero(is_run_start(keys, checksums))
    origin_ids = np.minimum.reduceat(doc_ids, run_starts)
    in_multiple_docs = np.maximum.reduceat(doc_ids, run_starts) > origin_ids
    shard_ids = np.full(len(run_starts), shard["shard"][0].as_py())
    return pack(
        shard_ids,
        keys[run_starts],
        checks=checksums[run_starts],
        firsts=origin_ids,
        shared=in_multiple_docs,
    )


def _resolve_global_origins(local_origins: pa.Table) -> pa.Table:
    shard_ids, keys = unpack_keys(local_origins)
    checksums = unpack(local_origins, "checks", np.uint32)
    local_origin_ids = unpack(local_origins, "firsts", np.int64)
    fingerprints = keys << np.uint64(32) | checksums
    codes = pa.array(fingerprints).dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(codes), _NULL_ID)
    np.minimum.at(min_doc_ids, codes, local_origin_ids)
    origin_ids = min_doc_ids[codes]
    is_duplicate = (origin_ids < local_origin_ids) | unpack(
        local_origins, "shared", np.bool_
    )
    return pack(
        shard_ids[is_duplicate],
        keys[is_duplicate],
        checks=checksums[is_duplicate],
        firsts=origin_ids[is_duplicate],
    )


def _trim_repeats(
    window: int, key_shift: int, shard: pa.Table, origins: pa.Table
) -> pa.Table:
    words = Words.split(shard["text"])
    fingerprints = mix64(
        window_hashes(words.hashes(), window) >> key_shift
    ) + _window_checksums(words, window)
    origin_fingerprints = mix64(unpack_keys(origins)[1]) + unpack(
        origins, "checks", np.uint32
    )
    origin_ids = np.append(unpack(origins, "firsts", np.int64), _NULL_ID)[
        lookup_positions(fingerprints, origin_fingerprints)
    ]
    duplicates_before = counts_to_offsets(
        words.fits(window) & (origin_ids < _holders(shard, words))
    )
    first_covering_starts = np.maximum(np.arange(len(words)) - window + 1, 0)
    is_removed = duplicates_before[1:] > duplicates_before[first_covering_starts]
    retained_bounds = counts_to_offsets(~is_removed)[words.bounds]
    retained_words = build_list_array(
        retained_bounds, words.spelled(np.flatnonzero(~is_removed))
    )
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "n_words": words.counts(),
            "n_removed": words.counts() - np.diff(retained_bounds),
            "text": pc.binary_join(retained_words, " "),
            "removed": _ranges_by_text(words, np.flatnonzero(is_removed)),
        }
    )


def _ranges_by_text(words: Words, word_indices: np.ndarray) -> pa.ListArray:
    text_indices = words.owners()[word_indices]
    run_starts = np.flatnonzero(
        is_run_start(text_indices, word_indices - np.arange(len(word_indices)))
    )
    starts = word_indices[run_starts] - words.bounds[text_indices[run_starts]]
    ends = starts + np.diff(run_starts, append=len(word_indices))
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return build_list_array(
        np.searchsorted(word_indices[run_starts], words.bounds), spans
    )


def _window_checksums(words: Words, window: int) -> np.ndarray:
    return window_hashes(words.hashes(seed=1), window).astype(np.uint32)


def _holders(shard: pa.Table, words: Words) -> np.ndarray:
    return np.repeat(shard["doc_id"].fill_null(_NULL_ID).to_numpy(), words.counts())
