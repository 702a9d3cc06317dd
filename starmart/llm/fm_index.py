"""An FM-index over one shard of documents, with vectorized multi-pattern search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), and for the
layout of the wavelet tree Claude, Navarro and Ordóñez, "The Wavelet Matrix" (2015).
"""

import numpy as np

from starmart.llm.arrays import offsets_from_lengths, concat_ranges
from starmart.llm.suffixes import build_suffix_array


class RankedBits:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = offsets_from_lengths(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        masks = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & masks
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per level, least significant bit first.

    Each level stably partitions zeros before ones, so the symbols are stably sorted after the last
    level. Tracing a position through the levels therefore gives the number of smaller symbols plus
    the rank of its own symbol, which is one step of the last-to-first (LF) mapping.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max(initial=1)).bit_length()):
            bits = (symbols & 1 << level) != 0
            self._levels.append(RankedBits(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_places(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF mapping for ``symbols`` at ``positions``, defaulting to the stored symbols."""
        for level, bits in enumerate(self._levels):
            is_one = (
                bits.at(positions) if symbols is None else (symbols & 1 << level) != 0
            )
            ones = bits.rank(positions)
            positions = np.where(is_one, bits.zeros + ones, positions - ones)
        return positions


class FmIndex:
    """Finds word sequences in documents without storing the text or its full suffix array."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray, sample_rate: int):
        """Index a ragged array of word ids, sampling every ``sample_rate``-th position.

        Each document ends with the sentinel 0, which no pattern contains, and its first position is
        always sampled, so neither a match nor an LF walk to a sample crosses a document boundary.
        """
        text = np.insert(words.astype(np.int32) + 1, offsets[1:], 0)
        lengths = np.diff(offsets) + 1
        suffix_array, _ = build_suffix_array(text, offsets_from_lengths(lengths))
        is_sampled = (
            concat_ranges(np.zeros_like(lengths), lengths) % sample_rate == 0
        )[suffix_array]
        self._size = len(text)
        self._last_column = WaveletTree(text[suffix_array - 1])
        self._is_sampled = RankedBits(is_sampled)
        self._samples = concat_ranges(offsets[:-1], lengths)[suffix_array[is_sampled]]

    def find(
        self, words: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find all occurrences of the non-empty patterns ``words[start:stop]``.

        Out-of-vocabulary words must be passed as -1. Returns the pattern index of each match and
        its start position in the documents' flattened word array.
        """
        low, high = self._search_backward(words, starts, stops)
        return np.repeat(np.arange(len(low)), high - low), self._locate(
            concat_ranges(low, high - low)
        )

    def _search_backward(
        self, words: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        bounds = np.repeat([[0], [self._size]], len(starts), axis=1)
        active, cursor = np.arange(len(starts)), stops - 1
        while len(active):
            symbols = words[cursor] + 1
            new_bounds = self._last_column.sorted_places(bounds[:, active], symbols) * (
                symbols > 0
            )
            bounds[:, active] = new_bounds
            still_active = (new_bounds[0] < new_bounds[1]) & (cursor > starts[active])
            active = active[still_active]
            cursor = cursor[still_active] - 1
        return bounds

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled.at(rows)
            sample_indices = self._is_sampled.rank(rows[is_sampled])
            positions[pending[is_sampled]] = self._samples[sample_indices] + steps
            pending = pending[~is_sampled]
            rows = self._last_column.sorted_places(rows[~is_sampled])
            steps += 1
        return positions
