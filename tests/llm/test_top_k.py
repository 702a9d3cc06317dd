import numpy as np
import pytest
from pyspark.sql.functions import col

from starmart.llm.top_k import quantize, threshold_search, top_inner_products
from tests.frames import create_df, collect_sorted_rows
from tests.llm.texts import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        negated_scores = [
            (-sum(map(int.__mul__, query, v)), i)
            for i, v in candidates
            if i != query_id
        ]
        results += [
            (query_id, rank, i, -s)
            for rank, (s, i) in enumerate(sorted(negated_scores)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(("dimensions", "spread"), [(2, 3), (3, 50), (24, 10)])
def test_results_match_brute_force_across_shards_and_ties(spark, dimensions, spread):
    vectors = np.random.default_rng(1).integers(-spread, spread, (900, dimensions))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist(), -100))
    top_k_df = top_inner_products(
        create_df(VECTORS_SCHEMA, rows[::20]),
        create_df(VECTORS_SCHEMA, rows),
        7,
        300,
        20,
    )
    assert collect_sorted_rows(top_k_df) == brute_force_top_k(rows[::20], rows, 7)


def test_threshold_search_terminates_early():
    rng = np.random.default_rng(2)
    vectors, queries = (
        rng.integers(-999, 999, (n, 3)).astype(float) for n in (50_000, 4)
    )
    top_k = threshold_search(queries, vectors, np.full(4, -1), 5)
    assert (
        top_k.score.tolist() == (-np.sort(-queries @ vectors.T)[:, :5]).ravel().tolist()
    )
    assert top_k.scored < 0.5 * len(queries) * len(vectors)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    embeddings = [
        [0.5, -0.001, 0.999],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [],
        [1e30],
    ]
    df = create_df("vec_id int, embedding array<float>", enumerate(embeddings))
    actual = [
        row[1]
        for row in collect_sorted_rows(
            df.select("vec_id", quantize(col("embedding"), 64))
        )
    ]
    assert actual == [[32, -1, 63], None, None, None, None, [], [2**62]]


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    valid_rows = [
        (1, [2, 1]),
        (2, [3]),
        (3, []),
        (4, [2**31 + 1, 1, 5]),
        (5, [2**31 - 1, 1]),
    ]
    edge_cases = [(None, [9]), (6, None), (7, [1, None]), (1, [2, 1]), (2, [8])]
    df = with_conflicting_columns(
        create_df(VECTORS_SCHEMA, valid_rows + edge_cases),
        "score",
        "rank",
        "shard",
        "block",
    )
    assert collect_sorted_rows(top_inner_products(df, df, 20)) == brute_force_top_k(
        valid_rows, valid_rows, 20
    )
    assert top_inner_products(df.limit(0), df, 3).collect() == []
    assert top_inner_products(df, df.limit(0), 3).collect() == []
    overflow_df = create_df(VECTORS_SCHEMA, [(1, [2**62]), (2, [2**62])])
    assert (
        collect_sorted_rows(top_inner_products(overflow_df, overflow_df, 1), "score")
        == [(2**63 - 1,)] * 2
    )
