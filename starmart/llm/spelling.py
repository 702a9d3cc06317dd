"""Encode texts as events for a byte-level language model.

Each token is a word followed by a space, and each text ends with a line feed as its end token.

An *event* is a target byte and its context, packed into 64 bits. From most to least significant,
the fields are the byte, the six preceding bytes of its word, and its position in the word. Events
for the first three bytes of a token, its *prefix*, use their spare bits for a hash of the most
recent short word before the token, which signals language and grammar. A small number of events
account for most text, so each batch is deduplicated and each event is counted or predicted once.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import (
    ArrowColumn,
    from_binaries,
    offsets_from_lengths,
    concat_ranges,
    row_sums,
    run_starts,
    mix64,
    sliding_uint64,
)
from starmart.llm.words import split_words

NUM_CONTEXTS = 6

_PREFIX_LENGTH = 3
_SHORT_TOKEN_LENGTH = 4


class TokenByteEvents:
    """A tokenized batch of texts, from which byte-level events are built.

    Attributes:
        vocabulary: The distinct tokens.
        lengths: The byte length of each vocabulary entry.
        tokens: The tokens in text order, as indices into ``vocabulary`` and ``lengths``.
        offsets: The boundaries of each text in ``tokens``.
    """

    def __init__(self, texts: ArrowColumn):
        words = split_words(texts)
        empty, space, end_token = (
            pa.scalar(value, pa.large_binary()) for value in (b"", b" ", b"\n")
        )
        word_tokens = pc.binary_join_element_wise(words.vocabulary, empty, space)
        self.vocabulary = pa.concat_arrays([word_tokens, pa.array([end_token])])
        self._letters, self._starts = from_binaries(self.vocabulary)
        self.lengths = np.diff(self._starts)
        self.tokens = np.insert(words.ids, words.offsets[1:], len(word_tokens))
        self.offsets = offsets_from_lengths(words.counts + 1)

    def events(self) -> "Events":
        """Build the events for all tokens."""
        positions = concat_ranges(np.zeros_like(self.lengths), self.lengths).view(
            np.uint64
        )
        masked_bits = 56 - 8 * np.minimum(positions, 6)
        windows = sliding_uint64(np.append(np.zeros(7, np.uint8), self._letters))[:-7]
        vocab_events = windows >> masked_bits << masked_bits | np.minimum(positions, 15)

        prefix_lengths = np.minimum(self.lengths, _PREFIX_LENGTH)
        context_hashes = self._cues(
            mix64(vocab_events[self._starts[1:] - 1]) >> 32 << 8
        )
        last_prefix_events = vocab_events[self._starts[:-1] + prefix_lengths - 1]
        unique_indices, prefix_ids = _distinct(
            last_prefix_events.take(self.tokens) | context_hashes
        )
        token_ids = self.tokens[unique_indices]
        prefix_events = vocab_events[
            concat_ranges(self._starts[token_ids], prefix_lengths[token_ids])
        ]
        prefix_events |= np.repeat(
            context_hashes[unique_indices], prefix_lengths[token_ids]
        )
        return Events(
            np.append(prefix_events, vocab_events[positions >= _PREFIX_LENGTH]),
            np.append(prefix_lengths[token_ids], self.lengths - prefix_lengths),
            (prefix_ids, self.tokens + len(token_ids)),
        )

    def _cues(self, hashes: np.ndarray) -> np.ndarray:
        """Return the hash of the last short token before each token. End tokens count as short."""
        previous = np.roll(self.tokens, 1)
        after_short = np.flatnonzero(
            (self.lengths <= _SHORT_TOKEN_LENGTH).take(previous)
        )
        return np.repeat(
            hashes[previous[after_short]], np.diff(after_short, append=len(previous))
        )


class Events:
    """The ``distinct`` events of a `TokenByteEvents`, with tokens split into prefix and suffix."""

    def __init__(
        self,
        events: np.ndarray,
        piece_lengths: np.ndarray,
        token_pieces: tuple[np.ndarray, ...],
    ):
        unique_indices, self._entries = _distinct(events)
        self.distinct: np.ndarray = events[unique_indices]
        self._piece_lengths = piece_lengths
        self._token_pieces = token_pieces

    def occurrences(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Count the occurrences of each distinct event, with optional per-token ``weights``."""
        num_pieces = len(self._piece_lengths)
        piece_counts = sum(
            np.bincount(pieces, weights, num_pieces) for pieces in self._token_pieces
        )
        event_counts = np.repeat(piece_counts.astype(float), self._piece_lengths)
        return np.bincount(self._entries, event_counts).astype(np.int64)

    def token_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-event ``values`` for each token, in text order."""
        sums = row_sums(
            values.take(self._entries), offsets_from_lengths(self._piece_lengths), float
        )
        return np.add(*map(sums.take, self._token_pieces))

    def in_reading_order(self) -> np.ndarray:
        """Return one event per byte, in text order."""
        pieces = np.column_stack(self._token_pieces).ravel()
        indices = concat_ranges(
            offsets_from_lengths(self._piece_lengths)[pieces],
            self._piece_lengths[pieces],
        )
        return self.distinct[self._entries[indices]]


def get_event_bytes(events: np.ndarray) -> np.ndarray:
    """Return the target byte of each event."""
    return (events >> 56).view(np.int64)


def get_event_contexts(events: np.ndarray) -> np.ndarray:
    """Return `NUM_CONTEXTS` context keys for each event, from least to most specific."""
    positions = events & 255
    context_bits = events << 8
    is_prefix = positions < _PREFIX_LENGTH
    previous_bytes = np.where(is_prefix, context_bits >> 48 << 32, context_bits >> 16)
    return np.stack(
        [
            previous_bytes >> 40 << 4 | positions,
            previous_bytes >> 32 << 4 | positions,
            previous_bytes >> 24,
            previous_bytes >> 16 << 4 | positions,
            previous_bytes << 4 | positions,
            np.where(is_prefix, context_bits >> 8, previous_bytes >> 8 << 8 | 255),
        ]
    )


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct value, and the inverse indices."""
    order = np.argsort(values)
    is_first = run_starts(values.take(order))
    inverse = np.empty(len(values), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return order.compress(is_first), inverse
