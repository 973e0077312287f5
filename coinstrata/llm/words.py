"""Vectorized word tokenization and hashing with NumPy, avoiding a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coinstrata.llm.columns import ASCII_WHITESPACE

_ALPHANUMERIC = frozenset((string.ascii_letters + string.digits).encode()) | set(
    range(128, 256)
)

# Byte class lookup tables: a word is a run of bytes of the same class, and class 0 is a delimiter.
SPLIT_ON_WHITESPACE = bytes(chr(byte) not in ASCII_WHITESPACE for byte in range(256))
SPLIT_ON_NON_ALPHANUMERIC = bytes(byte in _ALPHANUMERIC for byte in range(256))
SPLIT_KEEP_PUNCTUATION = bytes(
    SPLIT_ON_WHITESPACE[byte] + SPLIT_ON_NON_ALPHANUMERIC[byte] for byte in range(256)
)

# Latin-1 symbols and the General Punctuation block: no-break spaces, curly quotes, dashes.
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte spans ``data[starts[i]:ends[i]]``.

    Text ``t`` contains the words at indices ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array | pa.ChunkedArray, class_table: bytes = SPLIT_ON_WHITESPACE
    ) -> "Words":
        """Split ``texts`` into words. Null text is treated as empty."""
        data, offsets = text_bytes(texts)
        byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[offsets] = True
        in_word = byte_classes != 0
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def fits(self, ngram_size: int) -> np.ndarray:
        """Return whether the n-gram starting at each word stays within that word's text."""
        return np.repeat(self.bounds[1:] - ngram_size, self.counts()) >= np.arange(
            len(self)
        )

    def distinct(self) -> "Words":
        """Deduplicate words within each text, keeping the first occurrence."""
        keys = self.hashes() + self.owners().astype(np.uint64)
        # Dictionary codes are assigned in order, so each first occurrence raises the running max.
        codes = pa.array(keys).dictionary_encode().indices.to_numpy()
        is_first = is_run_start(np.maximum.accumulate(codes))
        bounds = counts_to_offsets(is_first)[self.bounds]
        return Words(self.data, self.starts[is_first], self.ends[is_first], bounds)

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as strings."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = pa.py_buffer(offsets), pa.py_buffer(self.data)
        words_and_delimiters = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, *buffers
        )
        return words_and_delimiters.take(2 * indices).cast(pa.string())

    def hashes(self, seed: int = 0, first_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, optionally truncated to ``first_bytes`` bytes."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        key = mix64(np.array([seed + 1], np.uint64))

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = (
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(mix64(chunks ^ key) + remaining_bytes.astype(np.uint64))

        lengths = self.ends - self.starts
        if first_bytes is not None:
            lengths = np.minimum(lengths, first_bytes)
        hashes = hash_chunks(self.starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_tail_chunks)
        offsets = 8 * concat_ranges(np.ones_like(long_idx), n_tail_chunks)
        tail_hashes = hash_chunks(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        np.add.at(hashes, word_idx, tail_hashes)
        return hashes


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return the texts as one UTF-8 buffer, with the ``len(texts) + 1`` offsets delimiting them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def normalize_text(texts: pa.Array | pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    """Case-fold text in any script and replace typographic punctuation with spaces."""
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    return pc.replace_substring_regex(casefolded, _UNICODE_PUNCTUATION, " ")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each word. Hashes are invalid where it overruns the text."""
    current_size = 1
    while current_size < ngram_size:
        step = min(current_size, ngram_size - current_size)
        hashes = mix64(
            hashes * _GOLDEN_GAMMA + np.roll(hashes, -step) + np.uint64(step)
        )
        current_size += step
    return hashes


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for all ``i``."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
