"""Text encoding with the ``tokenizers`` library, with a cache to avoid re-tokenizing words."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from coinstrata.llm.words import counts_to_offsets, build_list_array, text_bytes

_CACHE_BYTES = 16 * 2**20
_PIECES_PER_CALL = 4096

# Lead bytes of characters that cannot be whitespace. In UTF-8, non-ASCII whitespace starts with
# C2, E1, E2 or E3.
_IS_VISIBLE_LEAD_BYTE = np.array(
    [
        32 < byte < 127 or byte > 0xC2 and byte not in (0xE1, 0xE2, 0xE3)
        for byte in range(256)
    ]
)


class Encoder:
    """Produces the same token IDs as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across the start of a word, so texts are split there and the
    token IDs of each piece are stored in a size-limited cache. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_at_words = _cuts_at_words(json.loads(tokenizer_json))
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array, eos_id: int) -> pa.ListArray:
        """Return each text's token IDs followed by ``eos_id``. Null texts are treated as empty."""
        if self._cuts_at_words:
            pieces, piece_offsets = _split_at_word_boundaries(texts)
            dict_encoded = pieces.dictionary_encode()
            id_lists = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
            offsets = id_lists.offsets.to_numpy()[piece_offsets]
        else:
            encode = self._tokenizer.encode
            ids = [
                encode(text or "", add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            id_lists = pa.array(ids, self._ids.type)
            offsets = id_lists.offsets.to_numpy()
        ids_with_eos = np.insert(id_lists.values.to_numpy(), offsets[1:], eos_id)
        return build_list_array(offsets + np.arange(len(offsets)), ids_with_eos)

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token IDs of distinct pieces, encoding only the cache misses."""
        input_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[hits]] = hits
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._pieces) + np.arange(is_miss.sum())
        misses = pieces.filter(is_miss)
        starts = range(0, len(misses), _PIECES_PER_CALL)
        encoded = [
            self._encode_pieces(misses.slice(start, _PIECES_PER_CALL))
            for start in starts
        ]
        ids = pa.concat_arrays([self._ids, *encoded])
        if self._pieces.nbytes < _CACHE_BYTES:
            self._pieces, self._ids = pa.concat_arrays([self._pieces, misses]), ids
        return ids.take(cache_indices)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            pieces.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(pieces)
        )
        return build_list_array(
            counts_to_offsets(counts), np.array(encoding.ids, np.int32)
        )


def _cuts_at_words(config: dict) -> bool:
    """Check for the standard byte-level pre-tokenizer, with no rules that span word boundaries."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of pieces, returned with the offsets that delimit each text.

    The byte-level pre-tokenizer always splits before a space that precedes a visible character, and
    before a newline that follows one.
    """
    data, offsets = text_bytes(texts)
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(byte_values[:-1] == ord(" "))
    is_boundary[spaces] = _IS_VISIBLE_LEAD_BYTE[byte_values[spaces + 1]]
    before_newlines = np.flatnonzero(byte_values[1:] == ord("\n"))
    is_boundary[before_newlines + 1] = _IS_VISIBLE_LEAD_BYTE[
        byte_values[before_newlines]
    ]
    is_boundary[offsets] = True
    splits = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(splits, offsets)
