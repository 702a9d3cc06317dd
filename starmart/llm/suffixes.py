"""In-memory suffix array construction for the strings within a single task."""

import numpy as np

from starmart.llm.arrays import run_starts, stable_argsort


def build_suffix_array(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and suffix ranks for a batch of non-negative integer strings.

    Suffixes do not cross string boundaries. Equal suffixes are ordered by position and share the
    rank of the first. Uses prefix doubling: each pass doubles the compared prefix length and
    re-sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    positions = np.arange(size)
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - positions
    keys, prefix_length = _pack_prefix_keys(symbols, suffix_lengths)
    suffix_array = positions.copy()
    ranks = np.empty(size, np.int64)
    tied = positions
    while len(positions):
        order = stable_argsort(keys)
        tied = tied[order]
        is_first = run_starts(keys[order])
        group_ranks = np.maximum.accumulate(positions * is_first)
        suffix_array[positions], ranks[tied] = tied, group_ranks
        unresolved = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
        unresolved = unresolved[suffix_lengths[tied[unresolved]] >= prefix_length]
        positions = positions[unresolved]
        tied = tied[unresolved]
        next_ranks = (ranks.take(tied + prefix_length, mode="clip") + 1) * (
            suffix_lengths[tied] > prefix_length
        )
        keys = group_ranks[unresolved] * (size + 1) + next_ranks
        prefix_length *= 2
    return suffix_array, ranks


def _pack_prefix_keys(
    symbols: np.ndarray, suffix_lengths: np.ndarray
) -> tuple[np.ndarray, int]:
    """Pack each suffix's longest prefix that fits in a sort key; return keys and prefix length."""
    shifted = symbols.astype(np.int64) + 1
    bits_per_symbol = int(shifted.max(initial=1)).bit_length()
    prefix_length = max(1, (63 - len(symbols).bit_length()) // bits_per_symbol)
    keys = shifted.copy()
    for step in range(1, prefix_length):
        keys <<= bits_per_symbol
        keys[:-step] |= shifted[step:] * (suffix_lengths[:-step] > step)
    return keys, prefix_length
