import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.arrays import offsets_from_lengths
from starmart.llm.decontamination import (
    CONTAMINATION_COLUMNS,
    find_contamination,
    text_without_spans,
)
from starmart.llm.fm_index import FmIndex
from starmart.llm.suffixes import build_suffix_array
from tests.frames import create_df, get_physical_plan, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
    words,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
token_sequences = st.lists(
    st.lists(st.integers(0, 2), max_size=60), min_size=1, max_size=6
)


def to_ragged_array(sequences):
    return np.array(sum(sequences, []), np.int64), offsets_from_lengths(
        [len(seq) for seq in sequences]
    )


def brute_force_contamination(text, benchmark_items):
    """Compare all n-grams to get the word count, hit count, item ids and contamination flag."""

    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    doc_words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark_items:
        item_words = tokenize(item_text)
        ngram_size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        }
        for i in range(len(doc_words) - ngram_size + 1 if ngram_size else 0):
            if tuple(doc_words[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                matched_ids.add(str(item_id))
    return (
        len(doc_words),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


@settings(deadline=None, database=None)
@given(token_sequences)
def test_suffix_array_matches_naive_sort(sequences):
    suffixes = [seq[i:] for seq in sequences for i in range(len(seq))]
    suffix_array, ranks = build_suffix_array(*to_ragged_array(sequences))
    assert suffix_array.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
    assert ranks.tolist() == [
        sum(other < suffix for other in suffixes) for suffix in suffixes
    ]


@settings(deadline=None, database=None)
@given(
    token_sequences,
    st.lists(st.integers(0, 2), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_fm_index_finds_all_matches_within_document_boundaries(
    sequences, pattern, sample_rate
):
    tokens, offsets = to_ragged_array(sequences)
    query_tokens = np.where(np.isin(pattern, tokens), pattern, -1)
    index = FmIndex(tokens, offsets, sample_rate)
    _, positions = index.find(query_tokens, np.array([0]), np.array([len(pattern)]))
    assert sorted(positions) == [
        offset + i
        for offset, seq in zip(offsets, sequences)
        for i in range(len(seq))
        if seq[i : i + len(pattern)] == pattern
    ]


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 2000, "broadcast_bytes": 500}])
def test_contamination_matches_brute_force(spark, options):
    items = [(item_id, make_random_text(item_id, 30)) for item_id in (2, 10, 11, 12)]
    items += [
        (13, "Short, item!"),
        (14, None),
        (15, "?!"),
        (16, items[0][1]),
        items[1],
        (2, "字"),
    ]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "short item",
        "short",
        "item SHORT-ITEM",
        items[0][1].upper(),
    ]
    for seed in range(100, 140):
        excerpt = rng.choice(items[:4])[1].split()[rng.randint(0, 9) :][
            : rng.randint(11, 30)
        ]
        texts.append(
            f"{make_random_text(seed, rng.randint(0, 500))} {', '.join(excerpt)}"
        )
    texts.append(f"{make_random_text(7, 60_000)} {items[2][1]}\n{items[3][1]}")
    rows_by_id = collect_by_id(
        find_contamination(
            make_documents_df(texts), create_df(BENCHMARK_SCHEMA, items), **options
        )
    )
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        assert (
            row.n_words,
            row.n_hit,
            row["items"],
            row.contaminated,
        ) == brute_force_contamination(text, items)


def test_contamination_threshold_is_five_percent_of_words(spark):
    item_words = words(1, 13)
    texts = [
        " ".join(item_words + words(2, filler_count)) for filler_count in (247, 248)
    ]
    result_df = find_contamination(
        make_documents_df(texts),
        create_df(BENCHMARK_SCHEMA, [(1, " ".join(item_words))]),
    )
    assert collect_sorted_rows(result_df, "doc_id", "contaminated") == [
        (0, True),
        (1, False),
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_removes_overlapping_and_adjacent_matches_as_one_span(spark):
    benchmark_df = create_df(BENCHMARK_SCHEMA, [(1, "b c"), (2, "c d"), (None, "é")])
    result_df = find_contamination(
        make_documents_df(["ä B, c d é! x (b c)", "b", "c", None]), benchmark_df
    )
    rows_by_id = collect_by_id(result_df.withColumn("rest", text_without_spans()))
    assert [tuple(span) for span in rows_by_id[0].spans] == [(3, 12), (17, 20)]
    assert rows_by_id[0]["items"] == ["", "1", "2"]
    assert [rows_by_id[doc_id].rest for doc_id in range(4)] == [
        "ä ! x ()",
        "b",
        "c",
        None,
    ]


def test_handles_null_ids_duplicates_column_conflicts_and_empty_inputs(spark):
    docs_df = create_df(
        "doc_id bigint, text string", [(None, "a b"), (1, "a"), (1, "a")]
    )
    benchmark_df = with_conflicting_columns(
        create_df(BENCHMARK_SCHEMA, [(5, "a")]), "doc_id"
    )
    result_df = find_contamination(
        with_conflicting_columns(docs_df, *CONTAMINATION_COLUMNS, "item_id"),
        benchmark_df,
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_words", "n_hit", "item_id") == [
        (1, 1, 1, "extra"),
        (1, 1, 1, "extra"),
        (None, 2, 1, "extra"),
    ]
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
    assert (
        collect_sorted_rows(
            find_contamination(docs_df, benchmark_df.limit(0)), "contaminated"
        )
        == [(False,)] * 3
    )
