import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from starmart.llm import lm_scoring
from starmart.llm.context_mixing import ContextMixer, CounterLayout, MixerTrainer
from starmart.llm.lm_scoring import score_texts
from starmart.llm.spelling import NUM_CONTEXTS, TokenByteEvents, get_event_bytes
from tests.frames import create_df, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_sentences,
    with_conflicting_columns,
)

TRAINING_TEXTS = [make_sentences(seed, 200, language=seed % 3) for seed in range(300)]


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def extract_events(texts):
    return TokenByteEvents(pa.array(texts)).events()


@pytest.fixture(scope="module")
def counted():
    events = extract_events(TRAINING_TEXTS)
    layout = CounterLayout(
        np.bincount(get_event_bytes(events.in_reading_order()), minlength=256), 16
    )
    counts = np.zeros(layout.size, np.int64)
    layout.count(counts, events.distinct, events.occurrences())
    return events, layout, counts


@pytest.fixture(scope="module")
def mixer(counted):
    events, layout, counts = counted
    parameters, _ = MixerTrainer(layout, counts).learn(
        events.distinct, events.occurrences()
    )
    return ContextMixer(layout, counts, parameters)


def test_events_decode_to_normalized_texts():
    events = extract_events(["The  CAT\tcatalogues the cat", None, "a \x00\x00 é"])
    ordered_events = events.in_reading_order()
    decoded = bytes(get_event_bytes(ordered_events).tolist()).decode()
    assert decoded == "the cat catalogues the cat \n\na \0\0 é \n"
    assert dict(zip(events.distinct, events.occurrences(), strict=True)) == Counter(
        ordered_events
    )


def test_next_byte_probabilities_sum_to_one(mixer):
    candidate_bytes = np.arange(256, dtype=np.uint64) << 56
    for event in extract_events([TRAINING_TEXTS[0][:50]]).in_reading_order():
        neg_log_probs = mixer.costs(event << 8 >> 8 | candidate_bytes)
        assert np.exp(-neg_log_probs).sum() == pytest.approx(1, abs=1e-4)


def test_events_are_independent_of_later_bytes_and_other_texts():
    text = TRAINING_TEXTS[1][:203].strip()
    expected = extract_events([text]).in_reading_order().tolist()
    assert extract_events(["ab cd", text]).in_reading_order()[7:].tolist() == expected
    extended_events = extract_events([text + "more words"]).in_reading_order()
    assert extended_events[: len(expected) - 2].tolist() == expected[:-2]


def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_texts(spark):
    # Simulate corrupted text with random letters.
    noise = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz ", k=900))
    unseen_texts = [
        make_sentences(seed, 200, language=seed % 3) for seed in range(1000, 1030)
    ]
    texts = [
        *TRAINING_TEXTS,
        *unseen_texts,
        noise,
        *EDGE_CASE_TEXTS,
        make_sentences(5, 60_000),
    ]
    is_held_out = col("doc_id") >= len(TRAINING_TEXTS)
    results = collect_by_id(
        score_texts(make_documents_df(texts), is_held_out, 16, block_bytes=100_000)
    )

    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in enumerate(texts):
        token_counts, row = [counts[token] for token in tokens(text)], results[doc_id]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert (row.held_out, row.train_tokens) == (doc_id >= 300, counts.total())
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts)
        )
        assert -math.inf < row.score < 0
    fluent_rows = [results[doc_id] for doc_id in range(300, 330)]
    assert sum(row.score for row in fluent_rows) > sum(
        row.base_score for row in fluent_rows
    )
    assert results[330].bits_per_byte > 2 * max(
        row.bits_per_byte for row in fluent_rows
    )

    subset_results = collect_by_id(
        score_texts(make_documents_df(texts[:301]).repartition(3), is_held_out, 16)
    )
    assert subset_results[300].score == pytest.approx(results[300].score, rel=1e-6)


def test_each_decision_updates_one_weight_per_context_and_one_map_cell(counted):
    events, layout, counts = counted
    _, usage_counts = MixerTrainer(layout, counts).learn(
        events.distinct, events.occurrences()
    )
    assert usage_counts.sum() == pytest.approx(
        counts.sum() / NUM_CONTEXTS * (NUM_CONTEXTS + 1)
    )


@pytest.mark.parametrize("shard_bytes", [4 << 20, 100_000])
def test_mixer_trains_equally_well_on_long_and_short_texts(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr(lm_scoring, "_SHARD_BYTES", shard_bytes, raising=False)

    def evaluate_bits_per_byte(training_texts):
        df = make_documents_df([make_sentences(1000, 2000), *training_texts])
        return collect_by_id(score_texts(df, col("doc_id") == 0, 16, token_weight=0))[
            0
        ].bits_per_byte

    long_texts = [" ".join(TRAINING_TEXTS[start::6]) for start in range(6)]
    assert min(map(len, long_texts)) > 30_000
    assert evaluate_bits_per_byte(long_texts) == pytest.approx(
        evaluate_bits_per_byte(TRAINING_TEXTS), rel=0.01
    )


def test_handles_edge_case_rows_conflicting_columns_and_empty_training_set(spark):
    df = create_df(
        "doc_id bigint, text string", [(None, "a b"), (1, "a"), (1, "a"), (2, None)]
    )
    df = with_conflicting_columns(df, "held_out", "score", "block")
    results = collect_sorted_rows(score_texts(df, col("doc_id") == 2, 10))
    expected = [(1, False, 2, 2, 7), (2, True, 1, 1, 7), (None, False, 3, 3, 7)]
    assert [row[:5] for row in results[1:]] == expected
    assert results[0] == results[1]
    untrained_results = score_texts(df, lit(True), 10).collect()
    assert [row.bits_per_byte for row in untrained_results] == pytest.approx([8] * 4)
    assert score_texts(df.limit(0), lit(False), 10).collect() == []
