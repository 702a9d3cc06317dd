"""Find benchmark passages in training documents, with an FM-index per shard of the corpus.

Each task splits its documents into shards, indexes each shard's words and runs a backward search
for all benchmark windows. The corpus is read once and never shuffled, so there is no key skew.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_union,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    pmod,
    sort_array,
    substring,
    when,
    xxhash64,
    zip_with,
)

from starmart.llm.arrays import (
    merge_spans,
    offsets_from_row_numbers,
    offsets_from_lengths,
    concat_ranges,
    row_sums,
    count_unique_pairs,
    to_binaries,
    to_lists,
    to_structs,
    as_contiguous_array,
)
from starmart.llm.fm_index import FmIndex
from starmart.llm.tasks import CHUNK_BYTES, Columns, chunked_udf, text_bytes
from starmart.llm.words import NOT_ALPHANUMERIC, Words, split_words
from starmart.runtime import pin

CONTAMINATION_COLUMNS = ("n_words", "n_hit", "items", "spans", "contaminated")

_SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"
_MATCH_SCHEMA = (
    f"n_words bigint, n_hit bigint, items array<string>, spans {_SPANS_TYPE}"
)


@dataclass(frozen=True)
class _Windows:
    """Distinct benchmark windows ``words[start:stop]``, with an inverted index to their items."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    holders: np.ndarray
    holder_offsets: np.ndarray
    item_ids: pa.Array


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    sample_rate: int = 16,
    shard_bytes: int = CHUNK_BYTES,
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate each document with the overlap between its ``text`` and the benchmark.

    ``benchmark`` has the columns ``item_id`` and ``text``. A window is an n-gram of
    ``window_words`` words from an item, or the whole item if it is shorter. A document word is a
    hit if it falls within a matched window. The added `CONTAMINATION_COLUMNS` are:

    - ``n_words`` and ``n_hit``: the number of words and of hits;
    - ``items``: the distinct ids of items with a matched window, sorted as strings;
    - ``spans``: the merged runs of hits, as half-open UTF-8 byte ranges;
    - ``contaminated``: whether there are hits and they are at least ``min_hit_percent`` of words.

    These overwrite columns of the same name; all other columns pass through, including nulls.
    Rows are evaluated independently, so duplicates get identical results. A null text has no words,
    a null item id is treated as the empty string, and an empty benchmark matches nothing. A
    document longer than ``shard_bytes`` is still indexed whole.

    The benchmark is broadcast in partitions of about ``broadcast_bytes``, with one pass over the
    corpus for each. ``sample_rate`` trades index size against the time to locate a match.
    """
    if min(window_words, sample_rate) < 1:
        raise ValueError("window_words and sample_rate must be at least 1")
    # Keep intermediate results in an output column, overwritten later, to avoid name collisions.
    matches = col("contaminated")
    annotated = documents.withColumns(
        {"items": array().cast("array<string>"), "spans": array().cast(_SPANS_TYPE)}
    )
    for partition_id, items in enumerate(_parts(benchmark, broadcast_bytes)):
        search_expr = _build_search_udf(
            _build_windows(items, window_words), sample_rate, shard_bytes
        )
        annotated = (pin(annotated) if partition_id else annotated).withColumn(
            "contaminated", search_expr
        )
        annotated = annotated.withColumns(
            {"items": array_union("items", matches["items"]), "spans": matches["spans"]}
        )
    meets_threshold = 100 * matches["n_hit"] >= min_hit_percent * matches["n_words"]
    return annotated.withColumns(
        {
            "n_words": matches["n_words"],
            "n_hit": matches["n_hit"],
            "items": sort_array("items"),
            "contaminated": (matches["n_hit"] > 0) & meets_threshold,
        }
    )


def text_without_spans() -> Column:
    """Return ``text`` with the ``spans`` from `find_contamination` removed."""
    data = col("text").cast("binary")
    segments = zip_with(
        array_prepend(col("spans.stop"), lit(0).cast("bigint")),
        array_append(col("spans.start"), length(data).cast("bigint")),
        lambda start, stop: substring(data, start + 1, stop - start).cast("string"),
    )
    return when(data.isNotNull(), array_join(segments, ""))


def _parts(benchmark: DataFrame, partition_bytes: int) -> Iterator[pa.Table]:
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items = benchmark.select(item_id, text_bytes()).distinct()
    total_bytes = (
        items.agg(F.sum(length("text") + octet_length("item_id"))).first()[0] or 0
    )
    partition_count = total_bytes // partition_bytes + 1
    for partition_id in range(partition_count):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), partition_count) == partition_id
        ).toArrow()


def _build_windows(items: pa.Table, window_words: int) -> _Windows:
    words = split_words(items["text"], NOT_ALPHANUMERIC)
    widths = np.minimum(words.counts, window_words)
    windows_per_item = np.where(widths > 0, words.counts - widths + 1, 0)
    item_indices = np.repeat(np.arange(len(items)), windows_per_item)
    starts = concat_ranges(words.offsets[:-1], windows_per_item)
    widths = widths[item_indices]
    ngrams = to_binaries(
        words.ids[concat_ranges(starts, widths)], offsets_from_lengths(widths)
    )
    window_ids = ngrams.dictionary_encode().indices.to_numpy()
    _, first_indices = np.unique(window_ids, return_index=True)
    posting_windows, posting_items, _ = count_unique_pairs(window_ids, item_indices)
    return _Windows(
        words.vocabulary,
        words.ids,
        starts[first_indices],
        (starts + widths)[first_indices],
        posting_items,
        offsets_from_row_numbers(posting_windows, len(first_indices)),
        as_contiguous_array(items["item_id"]),
    )


def _build_search_udf(windows: _Windows, sample_rate: int, shard_bytes: int) -> Column:
    return chunked_udf(
        lambda shard: _search_shard(shard, windows, sample_rate),
        _MATCH_SCHEMA,
        shard_bytes,
        text=text_bytes(),
        spans=col("spans"),
    )


def _search_shard(shard: pa.Table, windows: _Windows, sample_rate: int) -> Columns:
    words = split_words(shard["text"], NOT_ALPHANUMERIC)
    shard_word_ids = (
        pc.index_in(windows.vocabulary, words.vocabulary).fill_null(-1).to_numpy()
    )
    index = FmIndex(words.ids, words.offsets, sample_rate)
    window_ids, starts = index.find(
        shard_word_ids[windows.words], windows.starts, windows.stops
    )
    doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
    hits = np.stack(
        [doc_indices, starts, starts + (windows.stops - windows.starts)[window_ids]]
    )
    return {
        "n_words": words.counts,
        "items": _get_matched_items(windows, doc_indices, window_ids, len(shard)),
        **_merge_hits(
            words,
            *np.hstack(
                [hits, _spans_to_hits(words, as_contiguous_array(shard["spans"]))]
            ),
        ),
    }


def _get_matched_items(
    windows: _Windows,
    doc_indices: np.ndarray,
    window_ids: np.ndarray,
    document_count: int,
) -> pa.Array:
    doc_indices, window_ids, _ = count_unique_pairs(doc_indices, window_ids)
    items_per_window = np.diff(windows.holder_offsets)[window_ids]
    posting_items = windows.holders[
        concat_ranges(windows.holder_offsets[window_ids], items_per_window)
    ]
    doc_indices, item_indices, _ = count_unique_pairs(
        np.repeat(doc_indices, items_per_window), posting_items
    )
    return to_lists(
        windows.item_ids.take(item_indices),
        offsets_from_row_numbers(doc_indices, document_count),
    )


def _spans_to_hits(words: Words, spans: pa.Array) -> np.ndarray:
    """Convert byte spans from earlier benchmark partitions to (document, start word, stop word)."""
    doc_indices = spans.value_parent_indices().to_numpy()
    byte_starts, byte_stops = (
        words.text_offsets[doc_indices] + bound.to_numpy()
        for bound in spans.flatten().flatten()
    )
    first_words = np.searchsorted(words.starts, byte_starts)
    last_words = np.searchsorted(words.stops, byte_stops)
    return np.stack([doc_indices, first_words, last_words + 1])


def _merge_hits(
    words: Words, doc_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Columns:
    # Insert a one-position gap between documents so spans never merge across document boundaries.
    starts, stops = merge_spans(starts + doc_indices, stops + doc_indices)
    offsets = np.searchsorted(starts, words.offsets + np.arange(len(words.offsets)))
    doc_indices = np.repeat(np.arange(len(words.counts)), np.diff(offsets))
    starts = starts - doc_indices
    stops = stops - doc_indices
    text_starts = words.text_offsets[doc_indices]
    spans = to_structs(
        start=words.starts[starts] - text_starts,
        stop=words.stops[stops - 1] - text_starts,
    )
    return {
        "n_hit": row_sums(stops - starts, offsets),
        "spans": to_lists(spans, offsets),
    }
