"""Exact top-k inner-product search with the threshold algorithm.

See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2001). Candidates are
partitioned into shards and queries into blocks, both of bounded size. Each (block, shard) pair is
searched independently; nothing is broadcast. For each pair, the shard is sorted by every dimension.
The sorted lists are scanned in descending order for positive query components and ascending order
for negative ones, and every visited vector is fully scored. The components at the current depth
give an upper bound on the score of any unseen vector, so a query stops as soon as that bound falls
below its k-th best score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from starmart.llm.arrays import from_lists, offsets_from_row_numbers
from starmart.llm.tasks import Columns, id_column, make_table_builder
from starmart.runtime import pin_and_observe

_SEARCH_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_QUERIES_AT_ONCE = 1 << 10
_SCORES_AT_ONCE = 1 << 20
_INT64 = np.iinfo(np.int64)


@dataclass
class TopKResults:
    """Running top-k matches, sorted by (query, score desc, row), and each query's k-th score."""

    query: np.ndarray
    row: np.ndarray
    score: np.ndarray
    kth_score: np.ndarray
    scored: int = 0


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x); return null if any is null or non-finite."""
    doubles = embedding.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < float("inf"))
    bound = lit(2.0**62)
    scaled = transform(
        doubles, lambda x: floor(greatest(least(x * scale, bound), -bound))
    )
    return when(is_finite, scaled)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    rows_per_shard: int = 1 << 14,
    rows_per_block: int = 1 << 14,
) -> DataFrame:
    """Find the top ``k`` candidates for each query by inner product.

    Both inputs must have ``vec_id`` and an integer ``vector``. Returns ``query_id``, a 1-based
    ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id, and a query never matches its own
    id. If a query has fewer than ``k`` candidates, all of them are returned.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    smallest vector. Shorter vectors are zero-padded, and scores are clipped to the int64 range.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if min(k, rows_per_shard, rows_per_block) < 1:
        raise ValueError("k, shard_rows and block_rows must be at least 1")
    queries, num_blocks = _bucket_by_id(queries, "block", rows_per_block)
    candidates, num_shards = _bucket_by_id(candidates, "shard", rows_per_shard)
    build_table = make_table_builder(_SEARCH_RESULT_SCHEMA)

    def replicate(df: DataFrame, bucket_col: str, num_buckets: int) -> DataFrame:
        return df.withColumn(
            bucket_col, explode(sequence(lit(0), lit(num_buckets - 1)))
        )

    matches_df = (
        replicate(queries, "shard", num_shards)
        .groupBy("block", "shard")
        .cogroup(replicate(candidates, "block", num_blocks).groupBy("block", "shard"))
        .applyInArrow(
            lambda block, shard: build_table(_search_shard(block, shard, k)),
            _SEARCH_RESULT_SCHEMA,
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return matches_df.select("query_id", rank, "vec_id", "score").filter(
        col("rank") <= k
    )


def threshold_search(
    queries: np.ndarray, vectors: np.ndarray, excluded_rows: np.ndarray, k: int
) -> TopKResults:
    """Return each query's top ``k`` rows of ``vectors``, skipping its ``excluded_rows`` entry.

    All queries scan the sorted lists together, so one matrix product scores a vector for them all.
    """
    empty = np.zeros(0, np.int64)
    initial_thresholds = np.full(len(queries), -np.inf).astype(vectors.dtype)
    top_k = TopKResults(empty, empty, empty.astype(vectors.dtype), initial_thresholds)
    ascending = np.argsort(vectors, axis=0)
    descending = ascending[::-1]
    dimensions = np.arange(vectors.shape[1])
    active, seen, depth = np.arange(len(queries)), np.zeros(len(vectors), bool), 0
    while len(active) and not seen.all():
        active_queries = queries[active]
        next_depth = min(depth + 1 + depth // 2, len(vectors))
        is_candidate = np.zeros_like(seen)
        is_candidate[
            descending[depth:next_depth, (active_queries >= 0).any(axis=0)]
        ] = True
        is_candidate[ascending[depth:next_depth, (active_queries < 0).any(axis=0)]] = (
            True
        )
        new_rows = np.flatnonzero(is_candidate & ~seen)
        batch_size = max(1, _SCORES_AT_ONCE // len(active))
        for start in range(0, len(new_rows), batch_size):
            rows = new_rows[start : start + batch_size]
            _merge_top_k(
                top_k, active, rows, active_queries @ vectors[rows].T, excluded_rows, k
            )
        seen |= is_candidate
        depth = next_depth
        highest, lowest = (
            vectors[order[depth - 1], dimensions] for order in (descending, ascending)
        )
        upper_bound = _clip_to_int64(
            np.maximum(active_queries * highest, active_queries * lowest).sum(axis=1)
        )
        # Continue on equality, since an unseen vector could tie on score and have a smaller id.
        active = active[upper_bound >= top_k.kth_score[active]]
    return top_k


def _merge_top_k(
    top_k: TopKResults,
    active: np.ndarray,
    rows: np.ndarray,
    scores: np.ndarray,
    excluded_rows: np.ndarray,
    k: int,
) -> None:
    """Merge the active queries' scores for ``rows`` into ``top_k`` in place."""
    scores = _clip_to_int64(scores)
    thresholds = top_k.kth_score[active]
    top_k.scored += scores.size
    if len(rows) > k and thresholds.min() == -np.inf:
        thresholds = np.maximum(
            thresholds, np.partition(scores, -k - 1, axis=1)[:, -k - 1]
        )
    i, j = np.nonzero(scores >= thresholds[:, None])
    is_eligible = rows[j] != excluded_rows[active[i]]
    i, j = i[is_eligible], j[is_eligible]
    query = np.append(top_k.query, active[i])
    row = np.append(top_k.row, rows[j])
    score = np.append(top_k.score, scores[i, j])
    order = np.lexsort((row, -score, query))
    rank = (
        np.arange(len(order))
        - offsets_from_row_numbers(query[order], len(excluded_rows))[query[order]]
    )
    top_indices = order[rank < k]
    kth_indices = order[rank == k - 1]
    top_k.query, top_k.row, top_k.score = (
        query[top_indices],
        row[top_indices],
        score[top_indices],
    )
    top_k.kth_score[query[kth_indices]] = score[kth_indices]


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, _INT64.min, _INT64.max) if scores.dtype == object else scores


def _bucket_by_id(
    df: DataFrame, bucket_col: str, rows_per_bucket: int
) -> tuple[DataFrame, int]:
    """Deduplicate valid rows and hash-bucket them by id; return them and the bucket count."""
    vector = col("vector").cast("array<bigint>")
    valid_df = df.filter(col("vec_id").isNotNull() & forall(vector, Column.isNotNull))
    deduplicated_df = valid_df.groupBy(id_column("vec_id")).agg(
        F.min(vector).alias("vector")
    )
    pinned_df, metrics = pin_and_observe(deduplicated_df, count=count("*"))
    num_buckets = metrics["count"] // rows_per_bucket + 1
    return (
        pinned_df.withColumn(
            bucket_col, pmod(xxhash64("vec_id"), num_buckets).cast("int")
        ),
        num_buckets,
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> Columns:
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    excluded_rows = np.where(
        np.isin(query_ids, candidate_ids), np.searchsorted(candidate_ids, query_ids), -1
    )
    (queries, vectors), results = _to_matrices(block, shard), [
        np.zeros((3, 0), np.int64)
    ]
    for start in range(0, len(queries), _QUERIES_AT_ONCE):
        batch = slice(start, start + _QUERIES_AT_ONCE)
        top_k = threshold_search(queries[batch], vectors, excluded_rows[batch], k)
        results.append(
            [
                query_ids[batch][top_k.query],
                candidate_ids[top_k.row],
                top_k.score.astype(np.int64),
            ]
        )
    return dict(zip(("query_id", "vec_id", "score"), np.hstack(results), strict=True))


def _to_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Zero-pad vectors into equal-width matrices: doubles if scores are exact, else Python ints."""
    ragged_arrays = [from_lists(table["vector"]) for table in tables]
    width = max(int(np.diff(offsets).max(initial=1)) for _, offsets in ragged_arrays)
    max_magnitudes = [
        np.abs(values.astype(float)).max(initial=1) for values, _ in ragged_arrays
    ]
    matrices = []
    for values, offsets in ragged_arrays:
        matrix = np.zeros((len(offsets) - 1, width), np.int64)
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
        matrices.append(
            matrix.astype(float if np.prod(max_magnitudes) * width < 2**52 else object)
        )
    return matrices
