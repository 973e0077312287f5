"""Bit-parallel longest common subsequence (LCS) in linear memory (Crochemore et al., 2001)."""

from collections.abc import Hashable, Iterator, Sequence
from itertools import accumulate

Symbols = Sequence[Hashable]

_STRIP_WIDTH = 4096


def lcs_length(first: Symbols, second: Symbols) -> int:
    """Return the length of a longest common subsequence."""
    return _lcs_increment_bits(first, second).bit_count()


def lcs_positions(first: Symbols, second: Symbols) -> list[int]:
    """Return the positions in ``first`` of one LCS, using Hirschberg's algorithm."""
    common_symbols = set(first) & set(second)
    positions = [i for i, symbol in enumerate(first) if symbol in common_symbols]
    first = [first[i] for i in positions]
    second = [symbol for symbol in second if symbol in common_symbols]
    if lcs_length(first, second) == len(first):
        return positions
    mid = len(first) // 2
    prefix_lengths = _lcs_prefix_lengths(first[:mid], second)
    suffix_lengths = _lcs_prefix_lengths(first[mid:][::-1], second[::-1])
    split = max(
        range(len(second) + 1),
        key=lambda j: prefix_lengths[j] + suffix_lengths[len(second) - j],
    )
    left = lcs_positions(first[:mid], second[:split])
    right = lcs_positions(first[mid:], second[split:])
    return [positions[i] for i in left] + [positions[mid + i] for i in right]


def has_common_substring(first: Symbols, second: Symbols, length: int) -> bool:
    """Return whether the sequences share a contiguous run of ``length`` symbols."""

    def iter_ngrams(symbols: Symbols) -> Iterator[tuple]:
        return zip(*(symbols[offset:] for offset in range(length)))

    return not set(iter_ngrams(first)).isdisjoint(iter_ngrams(second))


def _lcs_prefix_lengths(first: Symbols, second: Symbols) -> list[int]:
    """Return the LCS length of ``first`` and each prefix of ``second``, including the empty one."""
    bits = format(_lcs_increment_bits(first, second), f"0{len(second)}b")
    return list(accumulate(map(int, reversed(bits)), initial=0))


def _lcs_increment_bits(first: Symbols, second: Symbols) -> int:
    """Return a bitmask with bit ``j`` set if ``second[j]`` extends the LCS with ``first``."""
    increment_bits, carries = 0, [0] * len(first)
    for start in range(0, len(second), _STRIP_WIDTH):
        strip = second[start : start + _STRIP_WIDTH]
        match_masks: dict[Hashable, int] = {}
        for i, symbol in enumerate(strip):
            match_masks[symbol] = match_masks.get(symbol, 0) | 1 << i
        row = strip_mask = (1 << len(strip)) - 1
        for i, symbol in enumerate(first):
            matches = row & match_masks.get(symbol, 0)
            if matches or carries[i]:
                total = row + matches + carries[i]
                row, carries[i] = (total | row - matches) & strip_mask, total >> len(
                    strip
                )
        increment_bits |= (row ^ strip_mask) << start
    return increment_bits
