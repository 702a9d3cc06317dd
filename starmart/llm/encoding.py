"""Encode batches of text as token ids, using a ``tokenizers`` JSON definition."""

import re
import string
from collections.abc import Iterable, Iterator
from itertools import batched, chain, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starmart.llm.arrays import (
    ArrowColumn,
    from_binaries,
    from_lists,
    run_starts,
    to_lists,
)
from starmart.llm.words import Words, split_words

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_CACHED_BYTES, _CACHED_CHUNKS = 64 << 20, 256
_SLICE_BYTES = 1 << 19
_WORDS_PER_CALL = 256
_MARKER = b"\x01"
# A plain word contains only Latin-1 letters, which normalization never combines or reorders.
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(192, 256)))
)
_PLAIN_WORD = re.compile(f"[{_PLAIN_LETTERS}]+")
# Class 1 is a letter and class 2 is punctuation to split from a preceding letter, so that "so." and
# "so," share the cache entry for "so".
_SPLIT_CHAR_CLASSES = bytes(
    (chr(code) in string.ascii_letters) + 2 * (chr(code) in '!"#$%&)*,.:;?')
    for code in range(256)
)
# Used to check whether a word's token ids are independent of the surrounding whitespace and words.
_PROBE_TEXT = " The. Cat!? Émile süß dog$$ cat's\tcat\r\n\n(12.5%) ́é, of the\x0bend\x0c ".encode()


class Encoder:
    """Produces the same ids as running the tokenizer on full texts, without adding special tokens.

    If the tokenizer drops whitespace and encodes words independently, each word is encoded once and
    cached, which is many times faster. Otherwise it falls back to encoding full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._marker_ids = self._ids(_MARKER)
        probe = _pretokenize(pa.array([_PROBE_TEXT]))
        words = probe.vocabulary.take(probe.ids).to_pylist()
        self._is_word_wise = self._ids(_PROBE_TEXT) == [*chain(*map(self._ids, words))]
        self._spellings = {
            ord(letter): self._as_model_input(letter) for letter in _PLAIN_LETTERS
        }
        plain_words = list(filter(_PLAIN_WORD.fullmatch, map(bytes.decode, words)))
        self._is_letter_wise = self._straight(plain_words) == self._each_alone(
            map(str.encode, plain_words)
        )
        self._known = pa.schema(
            {"word": pa.large_binary(), "ids": _TOKEN_IDS_TYPE}
        ).empty_table()

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a ragged array of token ids per slice of texts. Invalid UTF-8 decodes as U+FFFD."""
        starts = np.flatnonzero(
            run_starts(from_binaries(texts)[1][:-1] // _SLICE_BYTES)
        )
        slices = [texts[start:stop] for start, stop in pairwise([*starts, len(texts)])]
        if not self._is_word_wise:
            yield from (
                from_lists(self._each_alone(text_slice.to_pylist()))
                for text_slice in slices
            )
            return
        # Pre-tokenize in slices that fit the CPU cache, then look up all their words at once.
        pretokenized = [
            (words.vocabulary, words.ids, words.offsets)
            for words in map(_pretokenize, slices)
        ]
        merged = pa.concat_arrays(
            [vocabulary for vocabulary, _, _ in pretokenized]
        ).dictionary_encode()
        ids_by_word = self._ids_of_words(merged.dictionary)
        vocab_indices = merged.indices
        for vocabulary, words, offsets in pretokenized:
            ids, word_offsets = from_lists(
                ids_by_word.take(vocab_indices[: len(vocabulary)]).take(words)
            )
            vocab_indices = vocab_indices[len(vocabulary) :]
            yield ids, word_offsets[offsets]

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        word_indices = pc.index_in(self._known["word"], words)
        cache_hits = word_indices.drop_null().to_numpy()
        cache_misses = np.flatnonzero(
            np.bincount(cache_hits, minlength=len(words)) == 0
        )
        new_words = words.take(cache_misses).to_numpy(zero_copy_only=False)
        texts = [word.decode(errors="replace") for word in new_words]
        is_plain = np.fromiter(
            map(bool, map(_PLAIN_WORD.fullmatch, texts)), bool, len(texts)
        )
        is_plain &= self._is_letter_wise
        cache_misses = np.append(cache_misses[is_plain], cache_misses[~is_plain])
        new_ids = pa.chunked_array(
            [
                *map(
                    self._straight,
                    batched(compress(texts, is_plain.tolist()), _WORDS_PER_CALL),
                ),
                *map(self._in_one_call, batched(new_words[~is_plain], _WORDS_PER_CALL)),
            ],
            _TOKEN_IDS_TYPE,
        ).combine_chunks()
        all_ids = pa.concat_arrays(
            [*self._known["ids"].filter(word_indices.is_valid()).chunks, new_ids]
        )
        self._remember(pa.table({"word": words.take(cache_misses), "ids": new_ids}))
        input_order = np.empty(len(words), np.int32)
        input_order[np.append(cache_hits, cache_misses)] = np.arange(len(words))
        return all_ids.take(input_order)

    def _remember(self, new_entries: pa.Table) -> None:
        cache = pa.concat_tables([self._known, new_entries])
        # Frequent words tend to appear early, so evict the newer half when the cache is full.
        cache = cache[: len(cache) // 2] if cache.nbytes > _CACHED_BYTES else cache
        self._known = (
            cache.combine_chunks()
            if cache["word"].num_chunks > _CACHED_CHUNKS
            else cache
        )

    def _in_one_call(self, words: tuple[bytes, ...]) -> pa.Array:
        """Encode marker-delimited words in one call, then split the ids on the marker token."""
        delimiter = b" " + _MARKER + b" "
        ids = np.array(self._ids(delimiter.join(words) + delimiter), np.int32)
        marker_indices = (
            np.flatnonzero(ids == self._marker_ids[0])
            if len(self._marker_ids) == 1
            else []
        )
        if len(marker_indices) != len(words):
            return self._each_alone(words)
        return to_lists(
            np.delete(ids, marker_indices),
            np.append(0, marker_indices - np.arange(len(marker_indices))),
        )

    def _each_alone(self, texts: Iterable[bytes]) -> pa.Array:
        return pa.array([self._ids(text) for text in texts], _TOKEN_IDS_TYPE)

    def _ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids

    def _straight(self, words: Iterable[str]) -> pa.Array:
        """Encode plain words directly with the tokenizer's model, which is three times as fast."""
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spellings
        ids = [
            [token.id for token in tokenize(word.translate(translation_table))]
            for word in words
        ]
        return pa.array(ids, _TOKEN_IDS_TYPE)

    def _as_model_input(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        pieces = (
            [(letter, None)]
            if pre_tokenizer is None
            else pre_tokenizer.pre_tokenize_str(letter)
        )
        return "".join(piece for piece, _ in pieces)


def _pretokenize(texts: ArrowColumn) -> Words:
    char_classes = np.frombuffer(
        from_binaries(texts)[0].tobytes().translate(_SPLIT_CHAR_CLASSES), np.uint8
    )
    split_points = (
        np.flatnonzero((char_classes[:-1] == 1) & (char_classes[1:] == 2)) + 1
    )
    return split_words(texts, lower=False, cuts=split_points)
