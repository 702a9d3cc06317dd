"""Remove long duplicate substrings from a corpus using suffix sorting.

The suffix order comes from a prefix-free parse (see `prefix_free`), in three passes over blocks:

1. Count the triggers. A phrase with a unique trigger cannot start a duplicate and needs no sorting.
2. Shuffle each block's remaining distinct phrases into buckets by trigger. Each bucket sorts its
   windows by combining the dictionary's suffix array with a sort of the bytes after each phrase
   (which replaces the suffix array of the parse). Equal windows end up adjacent.
3. Shuffle the duplicate windows back to their blocks and remove them from the texts.

More repetitive blocks shuffle less data. To avoid skew, a hot trigger is widened to the full
window, which distributes its phrases across all buckets. Triggers are compared by a 128-bit
fingerprint, and the rest of each window byte by byte.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starmart.llm.arrays import (
    from_binaries,
    merge_spans,
    offsets_from_lengths,
    concat_ranges,
    row_numbers,
    row_sums,
    run_starts,
    sliding_uint64,
    count_unique,
    to_binaries,
    to_lists,
    to_structs,
    as_contiguous_array,
)
from starmart.llm.blocks import BLOCK_BYTES, pack_into_blocks, flatten_totals
from starmart.llm.prefix_free import (
    MIN_DEPTH,
    Parse,
    fingerprints,
    sort_windows,
    parse_texts,
    trigger_width,
)
from starmart.llm.tasks import Columns, id_column, map_groups, text_bytes

_BUCKETS_PER_BLOCK = 4
_PHRASES_SCHEMA = (
    "bucket bigint, trigger_high bigint, trigger_low bigint, head binary, tail binary, "
    "block bigint, start int, windows int"
)
_RUNS_SCHEMA = "block bigint, start int, windows int"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary"


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = 200,
    block_bytes: int = BLOCK_BYTES,
    crowded_above: int = 4096,
) -> DataFrame:
    """Remove every ``text`` substring of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross document boundaries. Returns one row per input row: ``doc_id``, ``n_bytes``, the
    removed ``spans`` as half-open UTF-8 byte ranges, and the remaining bytes in ``kept``, which may
    begin or end in the middle of a character.

    Null text is treated as empty, and long texts are processed whole. Ids are passed through, so
    they may be null, and repeated rows count as duplicates of each other. Other columns are
    ignored, and empty input returns no rows. ``block_bytes`` and ``crowded_above`` (the maximum
    occurrences of one trigger per bucket) limit memory use and do not affect the result.
    """
    if min_bytes < MIN_DEPTH:
        raise ValueError(f"min_bytes must be at least {MIN_DEPTH}")
    blocks = pack_into_blocks(documents.select(id_column(), text_bytes()), block_bytes)
    num_buckets = max(blocks.count, 1) * _BUCKETS_PER_BLOCK

    def emit_phrases(block_id: int, rows: pa.Table, global_counts: pa.Table) -> Columns:
        phrases = _Block(rows, min_bytes).shared_phrases(
            flatten_totals(global_counts), crowded_above
        )
        bucket_keys = pc.coalesce(phrases["trigger_high"], phrases["start"]).to_numpy()
        return {
            **dict(zip(phrases.column_names, phrases.columns, strict=True)),
            "bucket": bucket_keys % num_buckets,
            "block": np.full(len(phrases), block_id),
        }

    trigger_counts = blocks.count_keys(
        lambda rows: count_unique(_Block(rows, min_bytes).trigger_keys())
    )
    phrases = blocks.map_with(trigger_counts, emit_phrases, _PHRASES_SCHEMA)
    runs = map_groups(phrases, ["bucket"], _find_duplicate_runs, _RUNS_SCHEMA)
    return blocks.map_with(
        runs,
        lambda _, rows, block_runs: _remove_runs(rows, block_runs, min_bytes),
        _RESULT_SCHEMA,
    )


class _Block:
    """The texts of one block and their prefix-free parse."""

    def __init__(self, rows: pa.Table, depth: int):
        self._depth = depth
        self._width = trigger_width(depth)
        self._data, offsets = from_binaries(rows["text"])
        self._words = sliding_uint64(self._data)
        self._parse = parse_texts(self._data, offsets, depth)

    def trigger_keys(self) -> np.ndarray:
        """Return the hash of each phrase's trigger."""
        return fingerprints(self._words, self._parse.trigger, self._width, self._width)

    def shared_phrases(self, global_counts: np.ndarray, crowded_above: int) -> pa.Table:
        """Return the distinct phrases whose trigger occurs more than once in the corpus.

        Duplicates within the block are resolved locally and appended as runs of windows with a null
        trigger.
        """
        trigger_counts = global_counts[
            np.unique(self.trigger_keys(), return_inverse=True)[1]
        ]
        is_regular = (trigger_counts > 1) & (trigger_counts <= crowded_above)
        regular, regular_duplicates = self._distinct(self._parse.take(is_regular))
        skewed, skewed_duplicates = self._distinct(
            self._parse.take(trigger_counts > crowded_above)
        )
        starts = concat_ranges(skewed.start, skewed.windows)
        widened, widened_duplicates = self._distinct(
            Parse(starts, np.ones_like(starts), starts)
        )
        duplicates = (regular_duplicates, skewed_duplicates, widened_duplicates)
        starts, stops = merge_spans(
            *np.hstack([(d.start, d.start + d.windows) for d in duplicates])
        )
        tables = [
            self._spelled(regular, self._width),
            self._spelled(widened, self._depth),
            pa.table({"start": starts, "windows": stops - starts}),
        ]
        return pa.concat_tables(tables, promote_options="default")

    def _distinct(self, parse: Parse) -> tuple[Parse, Parse]:
        """Deduplicate phrases by the bytes their windows cover.

        Returns the distinct phrases and all occurrences of the duplicated ones.
        """
        lengths = parse.windows + self._depth - 1
        content_hashes = fingerprints(
            self._words, parse.start, lengths, int(lengths.max(initial=0))
        )
        unique = np.unique_all(content_hashes)
        is_duplicate = unique.counts[unique.inverse_indices] > 1
        return parse.take(np.sort(unique.indices)), parse.take(is_duplicate)

    def _spelled(self, parse: Parse, width: int) -> pa.Table:
        high, low = (
            fingerprints(self._words, parse.trigger, width, width, seed)
            for seed in (1, 2)
        )
        stops = parse.start + parse.windows + self._depth - 1
        return pa.table(
            {
                "trigger_high": high.view(np.int64),
                "trigger_low": low.view(np.int64),
                "head": self._bytes(parse.start, parse.trigger),
                "tail": self._bytes(parse.trigger + width, stops),
                "start": parse.start,
                "windows": parse.windows,
            }
        )

    def _bytes(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        return to_binaries(
            self._data[concat_ranges(starts, stops - starts)],
            offsets_from_lengths(stops - starts),
        )


def _find_duplicate_runs(bucket: pa.Table) -> Columns:
    """Return the runs of consecutive duplicate windows in a bucket."""
    resolved_runs = bucket.filter(bucket["trigger_high"].is_null())
    phrases = bucket.filter(bucket["trigger_high"].is_valid())
    trigger_ids = _factorize_rows(phrases["trigger_high"], phrases["trigger_low"])
    variant_ids = _factorize_rows(
        pa.array(trigger_ids), phrases["head"], phrases["tail"]
    )
    block_ids, starts, window_counts = (
        phrases[name].to_numpy() for name in ("block", "start", "windows")
    )
    _, first_idx, variant_counts = np.unique(
        variant_ids, return_index=True, return_counts=True
    )
    is_dup_phrase = variant_counts[variant_ids] > 1

    # Identical phrases match in every window. Only variants that share a trigger need sorting.
    candidates = first_idx[
        np.bincount(trigger_ids[first_idx])[trigger_ids[first_idx]] > 1
    ]
    heads, tails = (
        as_contiguous_array(phrases[name]).take(candidates) for name in ("head", "tail")
    )
    order, equals_previous = sort_windows(
        trigger_ids[candidates], heads, tails, window_counts[candidates]
    )
    is_dup_window = np.empty(len(order), bool)
    is_dup_window[order] = equals_previous | np.roll(equals_previous, -1)

    phrase_idx = np.repeat(candidates, window_counts[candidates])
    dup_idx = np.flatnonzero(is_dup_window & ~is_dup_phrase[phrase_idx])
    phrase_idx = phrase_idx[dup_idx]
    positions = concat_ranges(starts[candidates], window_counts[candidates])[dup_idx]
    run_start_idx = np.flatnonzero(
        run_starts(phrase_idx, positions - np.arange(len(dup_idx)))
    )
    run_lengths = np.diff(run_start_idx, append=len(dup_idx))
    return {
        "block": np.concatenate(
            [
                resolved_runs["block"],
                block_ids[is_dup_phrase],
                block_ids[phrase_idx[run_start_idx]],
            ]
        ),
        "start": np.concatenate(
            [resolved_runs["start"], starts[is_dup_phrase], positions[run_start_idx]]
        ),
        "windows": np.concatenate(
            [resolved_runs["windows"], window_counts[is_dup_phrase], run_lengths]
        ),
    }


def _remove_runs(rows: pa.Table, runs: pa.Table, depth: int) -> Columns:
    """Remove the bytes covered by the given runs of windows from a block's texts."""
    data, text_offsets = from_binaries(rows["text"])
    starts = runs["start"].to_numpy()
    stops = starts + runs["windows"].to_numpy() + depth - 1
    # Add a one-byte gap between texts so spans cannot merge across document boundaries.
    text_idx = np.searchsorted(text_offsets, starts, "right") - 1
    starts, stops = merge_spans(starts + text_idx, stops + text_idx)
    span_offsets = np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
    text_idx = row_numbers(span_offsets)
    starts = starts - text_idx
    stops = stops - text_idx
    text_starts = text_offsets[text_idx]
    segment_lengths = np.diff(
        np.stack([starts, stops], 1).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    output_offsets = text_offsets - offsets_from_lengths(
        row_sums(stops - starts, span_offsets)
    )
    return {
        "doc_id": rows["doc_id"],
        "n_bytes": np.diff(text_offsets),
        "spans": to_lists(
            to_structs(start=starts - text_starts, stop=stops - text_starts),
            span_offsets,
        ),
        "kept": to_binaries(data[keep_mask], output_offsets),
    }


def _factorize_rows(*columns: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Encode rows as zero-based integer codes, shared by rows that are equal in all columns."""
    row_codes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        column_codes = (
            as_contiguous_array(column).dictionary_encode().indices.to_numpy()
        )
        row_codes = np.unique(row_codes << 32 | column_codes, return_inverse=True)[1]
    return row_codes
