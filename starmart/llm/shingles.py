"""Compute word n-gram (shingle) sets for a batch of texts."""

from itertools import pairwise

import numpy as np

from starmart.llm.arrays import (
    ArrowColumn,
    offsets_from_lengths,
    concat_ranges,
    row_sums,
    run_starts,
    mix64,
)
from starmart.llm.words import hash_words, split_words


def shingle_sets(
    texts: ArrowColumn, ngram_size: int, exact: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word n-grams as a ragged array of sorted shingle ids.

    A text with fewer than ``ngram_size`` words has one shingle, and a text with no words has none.
    The ids are 64-bit hashes that are stable across batches. If ``exact`` is set, they are instead
    small, collision-free integers that are only comparable within the batch.
    """
    words = split_words(texts)
    symbols = (
        words.ids.astype(np.uint64) + 1
        if exact
        else hash_words(words.vocabulary)[words.ids]
    )
    padding = np.maximum(ngram_size - words.counts, 0) * (words.counts > 0)
    symbols = np.insert(symbols, np.repeat(words.offsets[1:], padding), 0)
    lengths = words.counts + padding
    shingles = symbols[: max(len(symbols) - ngram_size + 1, 0)]
    for step in range(1, ngram_size):
        next_symbols = symbols[step:][: len(shingles)]
        if exact:
            shingles = np.unique_inverse(shingles << 32 | next_symbols)[1].astype(
                np.uint64
            )
        else:
            shingles = shingles * 0x9E3779B97F4A7C15 + next_symbols
    counts = np.maximum(lengths - ngram_size + 1, 0)
    shingles = shingles[concat_ranges(offsets_from_lengths(lengths)[:-1], counts)]
    offsets = offsets_from_lengths(counts)
    if not exact:
        shingles = mix64(shingles)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = run_starts(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], offsets_from_lengths(row_sums(is_first, offsets))
