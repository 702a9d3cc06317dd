"""Document-level classifier features: character classes, word statistics and repetition."""

import string

import numpy as np

from starmart.llm.arrays import (
    ArrowColumn,
    from_binaries,
    row_numbers,
    row_sums,
    run_starts,
    count_unique_pairs,
)
from starmart.llm.words import Words, hash_words, split_words

_HASHED_WORDS = 48
_CHARACTER_GROUPS = [
    *(
        group.encode()
        for group in (string.ascii_lowercase, string.ascii_uppercase, string.digits)
    ),
    bytes(range(128, 256)),
    b" \t",
    b"\r\n",
    *(char.encode() for char in string.punctuation),
]
# Class 0 is for control characters.
_CLASS_COUNT = len(_CHARACTER_GROUPS) + 1
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, group in enumerate(_CHARACTER_GROUPS, 1)
            if byte in group
        ),
        0,
    )
    for byte in range(256)
)
_SYMBOLS = [0, *b"#$%&*+<=>@[\\]^_`{|}~".translate(_BYTE_TO_CLASS)]

NUM_FEATURES = _CLASS_COUNT + _HASHED_WORDS + 11


def text_features(texts: ArrowColumn) -> np.ndarray:
    """Return `NUM_FEATURES` language-agnostic features per text, each between 0 and about 1."""
    data, offsets = from_binaries(texts)
    char_classes = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    class_frequencies = _histograms(char_classes, offsets, _CLASS_COUNT)
    words = split_words(texts)
    lines = split_words(texts, b"\r\n")
    buckets = (hash_words(words.vocabulary) % _HASHED_WORDS).astype(np.uint8)[words.ids]
    word_lengths = words.stops - words.starts
    text_indices = row_numbers(words.offsets)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return row_sums(values, words.offsets) / np.maximum(words.counts, 1)

    features = [
        np.sqrt(class_frequencies),
        _histograms(buckets, words.offsets, _HASHED_WORDS),
        np.sqrt(class_frequencies[:, _SYMBOLS].sum(axis=1)),
        *_repetition_ratios(words),
        *_repetition_ratios(lines),
        mean_over_words(~run_starts(words.ids, text_indices)),
        mean_over_words(word_lengths <= 3),
        mean_over_words(word_lengths >= 20),
        np.log1p(mean_over_words(word_lengths)) / 4,
        np.log1p(words.counts) / 12,
        1 / np.sqrt(words.counts + 1),
    ]
    return np.column_stack(features).astype(np.float16)


def _histograms(values: np.ndarray, offsets: np.ndarray, num_bins: int) -> np.ndarray:
    lengths = np.diff(offsets)
    flat_indices = np.repeat(np.arange(len(lengths)) * num_bins, lengths)
    flat_indices += values
    counts = np.bincount(flat_indices, minlength=len(lengths) * num_bins).reshape(
        -1, num_bins
    )
    return counts / np.maximum(lengths, 1)[:, None]


def _repetition_ratios(units: Words) -> np.ndarray:
    """Return two repetition ratios per text, over its words or lines.

    These are the fraction of units that duplicate an earlier one, and the fraction that duplicate
    the most frequent one.
    """
    text_indices, _, counts = count_unique_pairs(row_numbers(units.offsets), units.ids)
    max_duplicates = np.zeros(len(units.counts), np.int64)
    np.maximum.at(max_duplicates, text_indices, counts - 1)
    total_duplicates = np.bincount(text_indices, counts - 1, len(max_duplicates))
    return np.stack([total_duplicates, max_duplicates]) / np.maximum(units.counts, 1)
