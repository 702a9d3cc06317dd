from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.mixing import (
    earliest_deadline_first,
    apply_mix_schedule,
    schedule_sources,
)
from tests.frames import create_df, collect_sorted_rows
from tests.llm.texts import with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"


def make_corpus(**doc_counts):
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return create_df(
        DOCUMENTS_SCHEMA,
        [(doc_id, source, "x" * 10) for doc_id, source in enumerate(sources)],
    )


def compute_max_lag(sequence, weights):
    counts, lags = Counter(), []
    for num_slots, source in enumerate(sequence, 1):
        counts[source] += 1
        targets = {
            name: Fraction(num_slots * weight, sum(weights.values()))
            for name, weight in weights.items()
        }
        lags += [abs(counts[name] - targets[name]) for name in weights]
    return max(lags)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=9))
def test_every_slot_is_between_release_and_deadline(weights):
    weights_by_source = dict(enumerate(weights))
    period = list(earliest_deadline_first(weights_by_source))
    assert all(release <= slot < deadline for _, _, release, deadline, slot in period)
    assert compute_max_lag([source for source, *_ in period] * 2, weights_by_source) < 1


def test_each_source_stays_within_one_block_of_its_target_share(spark, as_if_large):
    weights = {"web": 5, "code": 3, "books": 2}
    df = make_corpus(web=600, code=90, books=200, spam=5)
    schedule_df = schedule_sources(df, {**weights, "absent": 4}, block_chars=30).cache()
    blocks = (
        schedule_df.filter("in_mix")
        .select("slot", "source")
        .distinct()
        .orderBy("slot")
        .collect()
    )
    assert [row.slot for row in blocks] == list(range(100))
    assert compute_max_lag([row.source for row in blocks], weights) < 1
    assert schedule_df.count() == 895
    assert (
        collect_sorted_rows(schedule_df.filter("source = 'spam'"), "slot", "in_mix")
        == [(None, False)] * 5
    )
    mixed_sources = [
        row.source for row in apply_mix_schedule(df, schedule_df).collect()
    ]
    assert mixed_sources == [row.source for row in blocks for _ in range(3)]
    repartitioned_schedule_df = schedule_sources(
        df.repartition(5), weights, block_chars=30
    )
    assert collect_sorted_rows(repartitioned_schedule_df) == collect_sorted_rows(
        schedule_df
    )


def test_small_source_is_repeated_up_to_max_epochs(spark):
    schedule_df = schedule_sources(
        make_corpus(a=100, b=10), {"a": 0.5, "b": 0.5}, 10, max_epochs=3
    )
    counts_df = schedule_df.filter("in_mix").groupBy("source", "epoch").count()
    assert collect_sorted_rows(counts_df) == [
        ("a", 0, 30),
        ("b", 0, 10),
        ("b", 1, 10),
        ("b", 2, 10),
    ]


def test_default_weights_downsample_only_oversized_source(spark):
    df = make_corpus(hot=160, a=40, b=40, c=40, d=40, e=40, tiny=1, small=2)
    counts_df = (
        schedule_sources(df, block_chars=10).filter("in_mix").groupBy("source").count()
    )
    assert dict(collect_sorted_rows(counts_df)) == {
        "hot": 80,
        **dict.fromkeys("abcde", 40),
        "tiny": 1,
        "small": 2,
    }


def test_assigns_per_source_quotas_and_deadlines_for_thousands_of_sources(spark):
    df = make_corpus(hot=200, **{f"site{i}": 2 for i in range(6000)})
    mixed_rows = schedule_sources(df, block_chars=10).filter("in_mix").collect()
    quotas = Counter(row.source for row in mixed_rows)
    assert quotas == {"hot": 20, **{f"site{i}": 2 for i in range(6000)}}
    assert sorted(row.slot for row in mixed_rows) == list(range(12_020))
    for row in mixed_rows:
        interval = 12_020 // quotas[row.source]
        assert (
            row.block * interval
            == row.release
            <= row.slot
            < row.deadline
            == (row.block + 1) * interval
        )


def test_tiny_source_keeps_exact_share_of_long_mix(spark):
    large_docs = [(-1, "a", "x" * 163_840), (-2, "b", "x" * 163_840)]
    df = create_df(
        DOCUMENTS_SCHEMA, [*large_docs, *((doc_id, "tiny", "x") for doc_id in range(7))]
    )
    tiny_schedule_df = schedule_sources(df, block_chars=1).filter("source = 'tiny'")
    total_slots = 2 * 163_840 + 7
    expected = [
        (n, n * total_slots // 7, -(-(n + 1) * total_slots // 7), True)
        for n in range(7)
    ]
    on_time_df = tiny_schedule_df.filter("release <= slot AND slot < deadline")
    assert (
        collect_sorted_rows(on_time_df, "block", "release", "deadline", "in_mix")
        == expected
    )


def test_respects_weights_when_period_far_exceeds_mix_length(spark):
    weights = {"a": 1 / 3, "b": 1 / 7, "c": 1e-30}
    schedule = schedule_sources(
        make_corpus(a=70, b=70, c=2), weights, block_chars=10
    ).collect()
    assignments = sorted((row.slot, row.source) for row in schedule if row.in_mix)
    exact_weights = {name: Fraction(str(weight)) for name, weight in weights.items()}
    assert len(schedule) == 142
    assert [slot for slot, _ in assignments] == list(
        range(70 * sum(exact_weights.values()) // exact_weights["a"])
    )
    assert compute_max_lag([source for _, source in assignments], exact_weights) < 1


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    edge_cases = [
        (None, "a", None),
        (1, None, ""),
        (2, "a", "x"),
        (2, "a", "x"),
        (3, "a", "y" * 10**6),
    ]
    df = with_conflicting_columns(
        create_df(DOCUMENTS_SCHEMA, edge_cases),
        "slot",
        "start",
        "n_chars",
        "in_mix",
        "doc",
    )
    schedule_df = schedule_sources(df)
    assert collect_sorted_rows(schedule_df, "doc_id", "n_chars") == [
        (1, 1),
        (2, 2),
        (3, 10**6),
        (None, 1),
    ]
    assert collect_sorted_rows(
        apply_mix_schedule(df, schedule_df)
    ) == collect_sorted_rows(df)
    assert schedule_sources(df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="weights"):
        schedule_sources(df, {"a": -1})
