import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.arrays import from_binaries, concat_ranges
from starmart.llm.prefix_free import sort_windows, parse_texts, trigger_width
from starmart.llm.repeats import remove_duplicate_substrings
from tests.frames import create_df, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)


def brute_force_repeats(texts, window_size):
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[pos : pos + window_size]
        for text in texts
        for pos in range(len(text) - window_size + 1)
    )
    for text in texts:
        duplicate_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - window_size + 1):
            if counts[text[pos : pos + window_size]] > 1:
                duplicate_mask[pos : pos + window_size] = True
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield len(text), [(run[0], run[-1] + 1) for run in runs], kept_bytes


def make_repetitive_texts(size):
    rng = random.Random(size)
    base_text = make_random_text(1, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * size,
        "b" * (size + 1),
        "ab " * size,
        "\x00" * 3 * size,
        base_text,
    ]
    for seed in range(2, 80):
        start = rng.randrange(500)
        length = rng.choice([size - 9, size - 1, size, size + 1, 3 * size])
        passage = base_text[start : start + length]
        texts.append(
            make_random_text(seed, rng.randrange(40))
            + passage
            + make_random_text(1000 + seed, seed % 9)
        )
    return [*texts, *texts[-3:], "".join(rng.choices("ab", k=3000))]


def test_sorts_all_windows_from_dictionary_and_parse():
    depth, width = 32, trigger_width(32)
    data, offsets = from_binaries(pa.array(make_repetitive_texts(depth)))
    parse = parse_texts(data, offsets, depth)
    text = data.tobytes()
    starts = concat_ranges(parse.start, parse.windows).tolist()
    assert starts == [
        pos for start, end in pairwise(offsets) for pos in range(start, end - depth + 1)
    ]

    triggers = pa.array(
        [text[pos : pos + width] for pos in parse.trigger]
    ).dictionary_encode()
    symbols = triggers.indices.to_numpy().astype(np.int64)
    ends = parse.start + parse.windows + depth - 1
    prefixes = pa.array(
        [text[a:b] for a, b in zip(parse.start, parse.trigger, strict=True)]
    )
    suffixes = pa.array(
        [text[a + width : b] for a, b in zip(parse.trigger, ends, strict=True)]
    )
    order, equals_previous = sort_windows(symbols, prefixes, suffixes, parse.windows)
    windows = [
        (
            *text[start:trigger_pos],
            256 + symbol,
            *text[trigger_pos + width : start + depth],
        )
        for start, trigger_pos, symbol in zip(
            starts,
            parse.trigger.repeat(parse.windows),
            symbols.repeat(parse.windows),
            strict=True,
        )
    ]
    assert [windows[i] for i in order] == sorted(windows)
    assert equals_previous[1:].tolist() == [
        a == b for a, b in pairwise(sorted(windows))
    ]


@pytest.mark.parametrize(
    ("size", "options"),
    [
        (200, {}),
        (200, {"block_bytes": 1500, "crowded_above": 3}),
        (16, {"block_bytes": 3000}),
        (33, {"block_bytes": 300, "crowded_above": 2}),
    ],
)
def test_results_match_brute_force(spark, size, options):
    texts = make_repetitive_texts(size)
    results = collect_by_id(
        remove_duplicate_substrings(make_documents_df(texts), size, **options)
    )
    for doc_id, expected in enumerate(brute_force_repeats(texts, size)):
        row = results[doc_id]
        assert (row.n_bytes, [tuple(span) for span in row.spans], row.kept) == expected


def test_removes_duplicate_passage_within_one_long_document(spark):
    passage = make_random_text(1, 60)
    filler = make_random_text(2, 150_000)
    row = remove_duplicate_substrings(
        make_documents_df([f"{passage}<{filler}>{passage}"]), block_bytes=10_000
    ).first()
    assert row.kept == f"<{filler}>".encode()


def test_handles_null_ids_duplicate_rows_conflicting_columns_and_empty_input(spark):
    text = make_random_text(1, 60)
    docs = [(None, text), (1, text), (1, text), (2, "short"), (2, "short")]
    docs = with_conflicting_columns(
        create_df("doc_id int, text string", docs), "block", "kept", "rows"
    )
    expected = [(1, b""), (1, b""), (2, b"short"), (2, b"short"), (None, b"")]
    assert (
        collect_sorted_rows(remove_duplicate_substrings(docs), "doc_id", "kept")
        == expected
    )
    assert remove_duplicate_substrings(docs.limit(0)).collect() == []
