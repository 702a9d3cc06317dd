"""An exact self-join of documents on the Jaccard similarity of their word n-grams.

Candidates are filtered with the pigeonhole scheme in `segments`. The join runs in four steps:

1. Count all segment signatures and prune documents that cannot match, which is most of them.
2. Deduplicate the rest, keeping one representative per distinct shingle set.
3. Index the representatives' segments and their one-deletion neighbourhoods, probe the cheapest
   inverted lists for each, and group the candidates. Lists are never expanded into pairs.
4. Verify candidates within each group using the actual words. Large groups are split into tiles.

Text is split on ASCII whitespace, and only A to Z are lowercased. Outside verification, shingles
are identified by 64-bit hashes and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    try_mod,
    when,
    xxhash64,
)

from starmart.functions.columns import quoted
from starmart.llm.arrays import (
    offsets_from_lengths,
    concat_ranges,
    row_sums,
    mix64,
    count_unique,
    to_binaries,
)
from starmart.llm.blocks import BLOCK_BYTES, pack_into_blocks, flatten_totals
from starmart.llm.segments import (
    Segments,
    count_index_keys,
    build_inverted_lists,
    partition,
    find_candidate_sets,
)
from starmart.llm.shingles import shingle_sets
from starmart.llm.tasks import Columns, id_column, map_groups, text_bytes
from starmart.operators.graphs import connected_components
from starmart.operators.joins import lookup_join
from starmart.runtime import spool, spool_and_observe

# Comparison has a per-document cost as well as a per-byte cost, so tile sizing adds this overhead.
_MEMBER_BYTES = 1024
_MAX_BROADCAST_IDS = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``shingle_words``-word shingle sets reach the Jaccard ``threshold``.

    A shorter text forms a single shingle. Null texts and texts without words never match.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "shingle_words must be at least 1, and threshold above 0 and up to 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def segments(self, rows: pa.Table) -> Segments:
        """Partition the shingle set of each row's ``text`` into segments."""
        return partition(*shingle_sets(rows["text"], self.shingle_words), self.ratio)


NEAR_DUPLICATE = SimilarityConfig()


def find_similar_pairs(
    documents: DataFrame,
    similarity: SimilarityConfig = NEAR_DUPLICATE,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and each document's set membership.

    Pairs have ``doc_id`` < ``other_id``, both representatives. Membership has ``doc_id``,
    ``n_shingles`` and ``representative``, the smallest id with the same non-empty set. Edge cases
    are handled as in `cluster_near_duplicates`.
    """
    membership, distinct_sets = _deduplicate_shingle_sets(
        documents, similarity, block_bytes
    )
    members = _build_candidate_groups(distinct_sets, similarity, block_bytes)
    edges = _verify_candidates(
        members, col("probes"), distinct_sets, similarity, block_bytes, every_link=True
    )
    return edges.distinct(), membership


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = NEAR_DUPLICATE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's minimum id).

    Documents that are already connected are not compared, so runtime is linear in the size of a
    large near-duplicate cluster. Texts are never truncated. A row with a null id matches nothing
    and has a null component. Duplicate rows each get a result, and rows that share an id share
    their matches. Other columns are ignored, and empty input returns no rows.
    ``block_bytes`` bounds memory usage and never changes the result.
    """
    membership, distinct_sets = _deduplicate_shingle_sets(
        documents, similarity, block_bytes
    )
    members = _build_candidate_groups(distinct_sets, similarity, block_bytes)

    def find_edges(candidates: DataFrame, is_probe: Column) -> DataFrame:
        return _verify_candidates(
            candidates,
            is_probe,
            distinct_sets,
            similarity,
            block_bytes,
            every_link=False,
        )

    # Compare one chunk of probes with its whole group. Only the largest groups need a second pass.
    in_first_pass = col("probes") & (
        try_mod(F.hash("doc_id"), col("prober_chunks")) == 0
    )
    components = connected_components(find_edges(members, in_first_pass))
    pending = members.filter("prober_chunks > 1")
    if not pending.isEmpty():
        extra_edges = find_edges(
            _with_largest_component(pending, components), expr("component != main")
        )
        components = connected_components(components.union(extra_edges))
    clusters = lookup_join(
        membership, components.toDF("representative", "component"), "representative"
    )
    component_id = coalesce("component", "representative").alias("component_id")
    return clusters.select("doc_id", "n_shingles", component_id)


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = NEAR_DUPLICATE
) -> DataFrame:
    """Keep the row with the smallest id in each `cluster_near_duplicates` cluster, with all columns.

    Rows with a null id are all kept. Texts are shuffled only if there are too many ids to broadcast.
    """
    is_kept = F.min("component_id") == col("doc_id")
    duplicate_ids, metrics = spool_and_observe(
        cluster_near_duplicates(documents, similarity)
        .groupBy("doc_id")
        .agg(is_kept.alias("is_kept"), count("*").alias("n_rows"))
        .filter("NOT is_kept OR n_rows > 1"),
        count=count("*"),
    )
    hinted_ids = (
        broadcast(duplicate_ids)
        if metrics["count"] <= _MAX_BROADCAST_IDS
        else duplicate_ids
    )
    columns = [quoted(name) for name in documents.columns]
    dedup_window = Window.partitionBy("row.doc_id").orderBy(xxhash64("row.text"))
    deduplicated = (
        documents.join(hinted_ids.filter("is_kept"), "doc_id", "left_semi")
        .select(struct(*columns).alias("row"))
        .withColumn("copy", row_number().over(dedup_window))
        .filter("copy = 1")
        .select("row.*")
    )
    return (
        documents.join(hinted_ids, "doc_id", "left_anti")
        .select(*columns)
        .union(deduplicated)
    )


def _deduplicate_shingle_sets(
    documents: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's representative, and ``doc_id`` and ``text`` of the sets that may match."""

    def profile_block(_: int, rows: pa.Table, key_totals: pa.Table) -> Columns:
        shingles, offsets = shingle_sets(rows["text"], similarity.shingle_words)
        segments = partition(shingles, offsets, similarity.ratio)
        is_candidate = np.zeros(len(rows), bool)
        is_candidate[find_candidate_sets(segments, flatten_totals(key_totals))] = True
        digest_halves = [
            row_sums(hashes, offsets, np.uint64)
            for hashes in (shingles, mix64(shingles))
        ]
        return {
            "doc_id": rows["doc_id"],
            "n_shingles": np.diff(offsets),
            "digest": to_binaries(
                np.stack(digest_halves, axis=1), np.arange(len(offsets))
            ),
            "text": pc.if_else(is_candidate, rows["text"], None),
        }

    blocks = pack_into_blocks(documents.select(id_column(), text_bytes()), block_bytes)
    counts = blocks.count_keys(
        lambda rows: count_unique(similarity.segments(rows).signatures())
    )
    schema = "doc_id bigint, n_shingles bigint, digest binary, text binary"
    profiles = spool(blocks.map_with(counts, profile_block, schema))
    distinct_sets = spool(
        profiles.dropna(subset=["doc_id", "text"])
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), min_by("text", "doc_id").alias("text"))
    )
    min_ids = distinct_sets.select("digest", col("doc_id").alias("smallest"))
    representative = when(col("doc_id").isNotNull(), least("smallest", "doc_id"))
    membership = lookup_join(profiles.drop("text"), min_ids, "digest").select(
        "doc_id", "n_shingles", representative.alias("representative")
    )
    return membership, distinct_sets.select("doc_id", "text")


def _build_candidate_groups(
    distinct_sets: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return (``group``, ``doc_id``) rows. Each matching pair shares a group where one ``probes``."""

    def build_postings(_: int, rows: pa.Table, key_totals: pa.Table) -> Columns:
        list_keys, row_indices, is_probe = build_inverted_lists(
            similarity.segments(rows), flatten_totals(key_totals)
        )
        weights = (
            pc.binary_length(rows["text"]).to_numpy().astype(np.int64) + _MEMBER_BYTES
        )
        ids = rows["doc_id"].to_numpy()
        return {
            "list": list_keys,
            "doc_id": ids[row_indices],
            "weight": weights[row_indices],
            "probes": is_probe,
        }

    def deduplicate_by(key: str, df: DataFrame) -> DataFrame:
        aggregations = (F.max(name).alias(name) for name in ("weight", "probes"))
        return df.groupBy(key, "doc_id").agg(*aggregations)

    blocks = pack_into_blocks(distinct_sets, block_bytes // 2)
    counts = blocks.count_keys(lambda rows: count_index_keys(similarity.segments(rows)))
    schema = "list bigint, doc_id bigint, weight bigint, probes boolean"
    postings = spool(blocks.map_with(counts, build_postings, schema))
    # Near-duplicates share many lists. Keying each list by its smallest probe id (the pivot), and
    # each pivot by the smallest pivot it probes, merges them without chaining unrelated lists.
    pivots = (
        postings.filter("probes").groupBy("list").agg(F.min("doc_id").alias("pivot"))
    )
    pivot_members = spool(
        deduplicate_by("pivot", lookup_join(postings, pivots, "list", "inner"))
    )
    pivot_groups = (
        pivot_members.filter("probes")
        .groupBy("doc_id")
        .agg(F.min("pivot"))
        .toDF("pivot", "group")
    )
    members = deduplicate_by("group", lookup_join(pivot_members, pivot_groups, "pivot"))
    chunk_counts = members.groupBy("group").agg(
        _chunk_count(col("probes"), block_bytes)
    )
    return spool(
        lookup_join(members, chunk_counts.toDF("group", "prober_chunks"), "group")
    )


def _chunk_count(condition: Column, block_bytes: int) -> Column:
    """Return the number of chunks needed for the group members that satisfy ``condition``."""
    return least(
        ceil(F.sum(condition.cast("int") * col("weight")) / block_bytes),
        count_if(condition),
    )


def _with_largest_component(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add each member's ``component``, and the largest component in its group as ``main``."""
    labelled = lookup_join(members, components.toDF("doc_id", "component"), "doc_id")
    labelled = labelled.withColumn("component", coalesce("component", "doc_id"))
    sizes = labelled.groupBy("group", "component").count()
    largest = sizes.groupBy("group").agg(
        F.max(struct("count", "component"))["component"]
    )
    return spool(lookup_join(labelled, largest.toDF("group", "main"), "group"))


def _verify_candidates(
    members: DataFrame,
    is_probe: Column,
    distinct_sets: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
    every_link: bool,
) -> DataFrame:
    """Compare each group's probe members with all its members, using one tile per chunk pair."""
    members = members.withColumn("is_open", is_probe)
    is_probe = col("is_open")
    probe_chunks = col("opened")
    other_chunks = col("closed")
    chunk_counts = members.groupBy("group").agg(
        _chunk_count(is_probe, block_bytes).alias("opened"),
        _chunk_count(~is_probe, block_bytes).alias("closed"),
    )
    id_hash = xxhash64("doc_id")
    chunk_id = when(is_probe, pmod(id_hash, probe_chunks)).otherwise(
        probe_chunks + pmod(id_hash, other_chunks)
    )
    paired_chunk_ids = sequence(
        lit(0), when(is_probe, probe_chunks + other_chunks).otherwise(probe_chunks) - 1
    )
    tiles = (
        lookup_join(members, chunk_counts.filter(probe_chunks > 0), "group", "inner")
        .withColumns({"own": chunk_id, "other": explode(paired_chunk_ids)})
        .filter("own != other OR opened + closed = 1")
        .withColumns({"low": least("own", "other"), "high": greatest("own", "other")})
        .select("group", "low", "high", "doc_id", "is_open")
    )
    return map_groups(
        lookup_join(tiles, distinct_sets, "doc_id", "inner"),
        ["group", "low", "high"],
        lambda tile: _find_edges_in_tile(
            tile.sort_by("doc_id"), similarity, every_link
        ),
        "doc_id bigint, other_id bigint",
    )


def _find_edges_in_tile(
    tile: pa.Table, similarity: SimilarityConfig, every_link: bool
) -> Columns:
    """Return all probe edges if ``every_link``, else pair members with their component's min id."""
    ids = tile["doc_id"].to_numpy()
    labels = np.arange(len(tile))
    pairs = [np.zeros((2, 0), np.int64)]
    for probe, matches in _find_matches(tile, labels, similarity):
        if every_link:
            pairs.append(np.sort([np.full_like(matches, probe), matches], axis=0))
        else:
            labels_to_merge = labels[np.append(matches, probe)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    src, dst = ids[np.hstack(pairs)] if every_link else (ids[labels], ids)
    return {"doc_id": src[src < dst], "other_id": dst[src < dst]}


def _find_matches(
    tile: pa.Table, labels: np.ndarray, similarity: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe member and its matches, skipping members that currently share its label."""
    shingles, offsets = shingle_sets(tile["text"], similarity.shingle_words, exact=True)
    sizes, (numerator, denominator) = (
        np.diff(offsets),
        similarity.ratio.as_integer_ratio(),
    )
    shingles = shingles.view(np.int64)
    doc_freqs = np.bincount(shingles)
    is_shared = doc_freqs[shingles] > 1
    shingles = shingles[is_shared]
    lengths = row_sums(is_shared, offsets)
    starts = offsets_from_lengths(lengths)
    in_probe = np.zeros(len(doc_freqs), bool)
    is_pending = np.ones(len(tile), bool)
    for probe in np.flatnonzero(tile["is_open"].to_numpy()):
        is_pending[probe] = False
        size_in_range = denominator * np.minimum(
            sizes, sizes[probe]
        ) >= numerator * np.maximum(sizes, sizes[probe])
        could_overlap = denominator * lengths >= numerator * sizes[probe]
        candidates = np.flatnonzero(
            is_pending & size_in_range & could_overlap & (labels != labels[probe])
        )
        if len(candidates):
            probe_shingles = shingles[starts[probe] : starts[probe + 1]]
            in_probe[probe_shingles] = True
            candidate_shingles = shingles[
                concat_ranges(starts[candidates], lengths[candidates])
            ]
            overlap = row_sums(
                in_probe[candidate_shingles], offsets_from_lengths(lengths[candidates])
            )
            in_probe[probe_shingles] = False
            union = sizes[candidates] + sizes[probe] - overlap
            yield probe, candidates[denominator * overlap >= numerator * union]
