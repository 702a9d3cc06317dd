import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from starmart.llm.segments import allocate_units, count_index_keys, build_inverted_lists
from tests.frames import create_df, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
    words,
)


def get_shingles(text, width):
    tokens = (text or "").encode().lower().split()
    num_shingles = max(len(tokens) - width + 1, bool(tokens))
    return frozenset(tuple(tokens[i : i + width]) for i in range(num_shingles))


def links(sets, threshold):
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def brute_force_clusters(texts, similarity):
    shingle_sets = [get_shingles(text, similarity.shingle_words) for text in texts]
    labels = list(range(len(texts)))
    for pair in links(shingle_sets, similarity.ratio):
        min_label, max_label = sorted(labels[doc_id] for doc_id in pair)
        labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(rng, tokens, num_edits):
    tokens = list(tokens)
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens) + 1)
        tokens[pos : pos + rng.randint(0, 1)] = words(
            rng.randrange(50), rng.randint(0, 1)
        )
    return tokens


def make_near_duplicate_texts(seed):
    """Generate randomly edited texts of varying lengths, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, "ONE", "a b", "a  B", "b a", "x " * 50, "x " * 9]
    for size in (4, 9, 12, 20, 29, 45, 64, 100, 150, 215, 330):
        variants = [words(size, size)]
        for _ in range(14):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 1 + size // 35)
                )
            )
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


def test_allocates_units_to_lowest_cost_segments():
    first_costs = np.array([0, 9, 1, 5, 0])
    second_costs = np.array([2, 0, 50, 5, 0])
    units = allocate_units(
        first_costs, second_costs, np.array([0, 3, 5]), np.array([3, 2])
    )
    assert units.tolist() == [2, 0, 1, 0, 2]


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.8, 0.9, 1.0])
def test_similar_documents_probe_inverted_lists_containing_each_other(threshold):
    texts = make_near_duplicate_texts(3)
    similarity = SimilarityConfig(1, threshold)
    segments = similarity.segments(pa.table({"text": texts}))
    index_keys, probe_keys = ([set() for _ in texts] for _ in range(2))
    for key, doc_id, is_probe in zip(
        *build_inverted_lists(segments, count_index_keys(segments)[1]), strict=True
    ):
        index_keys[doc_id].add(key)
        probe_keys[doc_id].update([key] if is_probe else [])
    pairs = links([get_shingles(text, 1) for text in texts], Fraction(str(threshold)))
    assert pairs and all(
        probe_keys[a] & index_keys[b] and probe_keys[b] & index_keys[a]
        for a, b in pairs
    )


@pytest.mark.parametrize(
    ("similarity", "block_bytes"),
    [(SimilarityConfig(3, 0.9), 1 << 20), (SimilarityConfig(5, 0.8), 6000)],
)
def test_clusters_match_brute_force(spark, similarity, block_bytes):
    texts = make_near_duplicate_texts(similarity.shingle_words)
    clusters_df = cluster_near_duplicates(
        make_documents_df(texts), similarity, block_bytes
    )
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(texts, similarity)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = make_near_duplicate_texts(4)
    similarity = SimilarityConfig(2, 0.75)
    shingle_sets = [get_shingles(text, 2) for text in texts]
    first_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    pairs_df, membership_df = find_similar_pairs(
        make_documents_df(texts), similarity, block_bytes=8000
    )
    assert collect_sorted_rows(membership_df, "doc_id", "representative") == list(
        enumerate(first_ids)
    )
    expected = [
        (a, b)
        for a, b in links(shingle_sets, similarity.ratio)
        if (first_ids[a], first_ids[b]) == (a, b)
    ]
    assert collect_sorted_rows(pairs_df) == expected


def test_deduplicates_edge_case_rows_with_conflicting_columns(spark):
    long_text = make_random_text(1, 100_000)
    expected = [
        (-5, long_text),
        (2, "same"),
        (4, None),
        (5, None),
        (6, ""),
        (None, "same"),
        (None, "same"),
    ]
    duplicates = [(1, long_text + " and more"), (2, "same"), (3, "SAME"), (3, "SAME")]
    df = create_df("doc_id bigint, text string", expected + duplicates)
    df = with_conflicting_columns(
        df, "component_id", "is_kept", "row", "copy", "digest", "block"
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == expected


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert cluster_near_duplicates(make_documents_df([])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
