"""Prefix-free parsing of a block of texts, and suffix sorting based on that parse.

See Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, "Prefix-free Parsing for Building Big BWTs"
(2019). Text is split at trigger strings. A phrase spans from the start of one trigger to the end of
the next, so no phrase suffix longer than a trigger is a proper prefix of another. Two corpus
suffixes can therefore be compared by their phrase suffixes in the dictionary, with ties broken by
the parse suffixes that follow.

A string is a trigger if its minimum rolling hash occurs at either end. Unlike testing for a hash of
0 modulo some number, this also bounds the phrase length, even in periodic text. Triggers use the
maximum width at which every *window* (the first ``depth`` bytes of a suffix) still contains the end
of its phrase. The phrases of equal windows therefore end with the same trigger.
"""

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import (
    from_binaries,
    offsets_from_lengths,
    concat_ranges,
    run_starts,
    mix64,
    sliding_uint64,
    stable_argsort,
)
from starmart.llm.suffixes import build_suffix_array

MIN_DEPTH = 16

_HASH_BYTES = 8
_SCAN_BYTES = 1 << 16


@dataclass(frozen=True)
class Parse:
    """Phrase occurrences, located by byte offset in a block's concatenated texts.

    Attributes:
        start: Offset of the phrase and of its first window.
        windows: Number of windows that start in this phrase before the next one and fit in the text.
        trigger: Offset of the trigger that ends the phrase.
    """

    start: np.ndarray
    windows: np.ndarray
    trigger: np.ndarray

    def take(self, selection: np.ndarray) -> "Parse":
        """Return the occurrences selected by an index array or boolean mask."""
        return Parse(*(getattr(self, field.name)[selection] for field in fields(self)))


def trigger_width(depth: int) -> int:
    """Return the trigger width in bytes for windows of ``depth`` bytes."""
    return (depth + _HASH_BYTES) // 2


def parse_texts(data: np.ndarray, offsets: np.ndarray, depth: int) -> Parse:
    """Split a ragged byte array into phrases. Every window starts in exactly one phrase."""
    trigger_starts = _find_triggers(data, trigger_width(depth))
    text_idx = np.searchsorted(offsets, trigger_starts, "right") - 1
    phrase_starts = np.maximum(np.append(0, trigger_starts)[:-1], offsets[text_idx])
    window_counts = (
        np.minimum(trigger_starts, offsets[text_idx + 1] - depth + 1) - phrase_starts
    )
    return Parse(phrase_starts, window_counts, trigger_starts).take(window_counts > 0)


def fingerprints(
    words: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    max_length: int,
    seed: int = 0,
) -> np.ndarray:
    """Return a 64-bit hash of each substring of 8 to ``max_length`` bytes.

    ``words`` is the output of `sliding_uint64`.
    """
    hashes = mix64(np.zeros_like(starts) + lengths + (seed << 32))
    for offset in range(0, max_length, 8):
        hashes = mix64(hashes ^ words[starts + np.minimum(offset, lengths - 8)])
    return hashes


def sort_windows(
    trigger_ids: np.ndarray, heads: pa.Array, tails: pa.Array, window_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows' sort order and a mask of the sorted windows equal to their predecessor.

    Each phrase is its ``heads`` entry followed by its trigger, whose integer id is treated as a
    single symbol. ``tails`` holds the bytes after each phrase, up to the end of its last window.
    Windows are indexed consecutively in phrase order.
    """
    phrase_idx = np.repeat(np.arange(len(window_counts)), window_counts)
    dictionary_ranks = _dictionary_ranks(trigger_ids, heads, window_counts)
    tail_bytes, tail_offsets = from_binaries(tails)
    parse_ranks, prefix_ids = _parse_ranks(tail_bytes, tail_offsets)
    order = stable_argsort(
        dictionary_ranks * len(window_counts) + parse_ranks[phrase_idx]
    )
    prefix_lengths = concat_ranges(
        np.diff(tail_offsets) - window_counts + 1, window_counts
    )
    tail_ids = prefix_ids[parse_ranks[phrase_idx], prefix_lengths]
    return order, ~run_starts(dictionary_ranks[order], tail_ids[order])


def _find_triggers(data: np.ndarray, width: int) -> np.ndarray:
    words = sliding_uint64(data)[: max(len(data) - _HASH_BYTES + 1, 0)]
    span = width - _HASH_BYTES
    positions = [np.zeros(0, np.int64)]
    for chunk_start in range(0, len(words) - span, _SCAN_BYTES):
        hashes64 = (
            words[chunk_start : chunk_start + _SCAN_BYTES + span] * 0x9E3779B97F4A7C15
        )
        rolling_min = hashes = (hashes64 >> 32).astype(np.uint32)
        window_size = 1
        while window_size <= span:
            step = min(window_size, span + 1 - window_size)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            window_size = window_size + step
        positions.append(
            chunk_start
            + np.flatnonzero(np.minimum(hashes[:-span], hashes[span:]) == rolling_min)
        )
    return np.concatenate(positions)


def _dictionary_ranks(
    trigger_ids: np.ndarray, heads: pa.Array, window_counts: np.ndarray
) -> np.ndarray:
    """Rank each window's phrase suffix among the suffixes of the distinct phrases."""
    head_ids = heads.dictionary_encode().indices.to_numpy()
    _, first_idx, entry_idx = np.unique(trigger_ids << 32 | head_ids, True, True)
    head_bytes, offsets = from_binaries(heads.take(first_idx))
    dictionary = np.insert(
        head_bytes.astype(np.int32), offsets[1:], 256 + trigger_ids[first_idx]
    )
    offsets = offsets_from_lengths(np.diff(offsets) + 1)
    _, ranks = build_suffix_array(dictionary, offsets)
    return ranks[concat_ranges(offsets[entry_idx], window_counts)]


def _parse_ranks(
    tail_bytes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rank of each parse suffix, and prefix ids indexed by rank and prefix length.

    Because the phrases are prefix-free, parse suffixes sort in the same order as their text.
    """
    lengths = np.diff(offsets)
    columns = np.arange(lengths.max(initial=0) + 1)
    padded = np.zeros((len(lengths), len(columns)), np.uint8)
    padded[columns < lengths[:, None]] = tail_bytes
    order = np.argsort(padded.view(f"S{len(columns)}")[:, 0])
    padded = padded[order]
    is_mismatch = padded != np.roll(padded, 1, axis=0)
    is_mismatch[:, -1] = True
    common_prefix_lengths = is_mismatch.argmax(axis=1)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    return ranks, np.cumsum(
        common_prefix_lengths[:, None] < columns, axis=0, dtype=np.int32
    )
