"""Tokenize a batch of texts into word IDs that index a per-batch vocabulary."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from starmart.llm.arrays import (
    ArrowColumn,
    from_binaries,
    offsets_from_lengths,
    to_binaries,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWER_CASE = bytes(range(256)).lower()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts, with ASCII letters lowercased by default.

    Attributes:
        vocabulary: Distinct words, as bytes.
        ids: Vocabulary index of each word, in reading order.
        offsets: Offsets into ``ids`` that delimit each text's words.
        starts: Start byte offset of each word in the concatenated texts.
        stops: End byte offset (exclusive) of each word in the concatenated texts.
        text_offsets: Start byte offset of each text in the concatenated texts.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    text_offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def split_words(
    texts: ArrowColumn,
    separators: bytes = WHITE_SPACE,
    lower: bool = True,
    cuts: np.ndarray | None = None,
) -> Words:
    """Split texts into maximal runs of bytes not in ``separators``. Null texts yield no words.

    ``cuts`` gives additional split points as byte offsets into the concatenated texts.
    """
    data, text_offsets = from_binaries(texts)
    content = data.tobytes()
    word_byte_table = bytes(code not in separators for code in range(256))
    in_word = np.frombuffer(content.translate(word_byte_table), bool)
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(in_word[1:], in_word[:-1], out=is_boundary[1:-1])
    is_boundary[text_offsets if cuts is None else np.append(text_offsets, cuts)] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    stops = np.flatnonzero(is_boundary[1:] & in_word) + 1
    word_bytes = np.frombuffer(
        content.translate(_LOWER_CASE if lower else None, separators), np.uint8
    )
    encoded = to_binaries(
        word_bytes, offsets_from_lengths(stops - starts)
    ).dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets,
        starts,
        stops,
        text_offsets,
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across processes."""
    hashes = map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(words))
