"""Pigeonhole signatures for a Jaccard similarity join, based on partitioning the token universe.

See Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins"
(2015). Two sets with similarity at least ``t`` differ in at most ``d`` tokens, where ``d`` is
``(1 - t) / t`` times the size of the smaller set. Tokens are hashed into segments, with the segment
count determined by the smaller set's size band. Each set allocates ``d + 1`` units across its
segments, at most two per segment. Any similar set must then match it exactly in a segment with a
unit, or differ by at most one token in a segment with two; otherwise they would differ in more than
``d`` tokens. Any such allocation is valid, so units go to the segments with the fewest candidates.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from starmart.llm.arrays import (
    offsets_from_lengths,
    concat_ranges,
    row_numbers,
    row_sums,
    mix64,
    stable_argsort,
)

_BAND_GROWTH = Fraction(3, 2)
_MAX_COST = (1 << 20) - 1


@dataclass(frozen=True)
class Segments:
    """Segmented token sets. A set has an entry in its own size band and possibly the band below.

    Attributes:
        owners: Set index of each entry.
        distances: Maximum number of tokens by which an entry can differ from a match in its band.
        offsets: Offsets delimiting each entry's segments.
        contents: Sum of each segment's tokens plus a hash of its band and index.
        tokens: Concatenated tokens of all entries.
        token_segments: Segment index of each token.
    """

    owners: np.ndarray
    distances: np.ndarray
    offsets: np.ndarray
    contents: np.ndarray
    tokens: np.ndarray
    token_segments: np.ndarray

    def signatures(self) -> np.ndarray:
        """Return the hash of each segment's token subset."""
        return mix64(self.contents)

    def deletions(self) -> np.ndarray:
        """Return, for each token, the signature of its segment with that token removed."""
        return mix64(self.contents[self.token_segments] - self.tokens)


def partition(tokens: np.ndarray, offsets: np.ndarray, threshold: Fraction) -> Segments:
    """Partition sets of 64-bit hashes into segments, skipping empty sets."""
    sizes = np.diff(offsets)
    band_bounds = _band_lower_bounds(threshold)
    numerator, denominator = threshold.as_integer_ratio()
    size_bands = np.searchsorted(band_bounds, sizes, "right") - 1
    min_bands = (
        np.searchsorted(band_bounds, -(-sizes * numerator // denominator), "right") - 1
    )
    non_empty = np.flatnonzero(sizes)
    cross_band = np.flatnonzero(min_bands < size_bands)
    set_ids = np.append(non_empty, cross_band)
    bands = np.append(size_bands[non_empty], min_bands[cross_band])
    sizes = sizes[set_ids]
    max_sizes = band_bounds[bands + 1] - 1
    # Use 1/8 more segments than units so even a band's largest set can skip its empty segments.
    segment_counts = max_sizes * (denominator - numerator) // numerator * 9 // 8 + 2
    segment_offsets = offsets_from_lengths(segment_counts)
    tokens = tokens[concat_ranges(offsets[set_ids], sizes)]
    token_segments = (tokens >> 33).view(np.int64) * np.repeat(
        segment_counts, sizes
    ) >> 31
    token_segments += np.repeat(segment_offsets[:-1], sizes)
    segment_sums = mix64(concat_ranges(bands << 32, segment_counts))
    np.add.at(segment_sums, token_segments, tokens)
    max_distances = (
        np.minimum(sizes, max_sizes) * (denominator - numerator) // numerator
    )
    return Segments(
        set_ids, max_distances, segment_offsets, segment_sums, tokens, token_segments
    )


def find_candidate_sets(segments: Segments, global_counts: np.ndarray) -> np.ndarray:
    """Return the sets that may have a match, given corpus-wide counts of the distinct signatures.

    The rest are pruned: they can allocate all their units to unique segments, so nothing can match.
    """
    is_unique = global_counts[np.unique_inverse(segments.signatures())[1]] == 1
    return np.unique(
        segments.owners[row_sums(is_unique, segments.offsets) <= segments.distances]
    )


def count_index_keys(segments: Segments) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct index keys and each key's counts as a signature and as a deletion."""
    keys, *indices_by_kind = _index_keys(segments)
    return keys, np.stack(
        [np.bincount(idx, minlength=len(keys)) for idx in indices_by_kind], axis=1
    )


def build_inverted_lists(
    segments: Segments, global_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build inverted index postings as parallel arrays of (list key, set index, probe flag).

    ``global_counts`` holds the corpus-wide totals from `count_index_keys`. In any matching pair,
    each set probes a list in which the other is indexed. Entries that cannot match are omitted.
    """
    keys, signature_idx, deletion_idx = _index_keys(segments)
    sig_counts, del_counts = global_counts.reshape(-1, 2).T
    n_exact = sig_counts[signature_idx] - 1
    n_longer = del_counts[signature_idx]
    n_shorter = sig_counts[deletion_idx]
    n_near = n_longer + np.bincount(
        segments.token_segments, n_shorter, len(signature_idx)
    ).astype(np.int64)
    units = allocate_units(n_exact, n_near, segments.offsets, segments.distances + 1)

    entry_idx = row_numbers(segments.offsets)
    has_candidates = (
        row_sums(n_exact * (units > 0) + n_near * (units > 1), segments.offsets) > 0
    )
    all_segments = np.arange(len(signature_idx))
    token_segments = segments.token_segments
    # Signatures are indexed under their key and deletions under its bitwise complement.
    posting_specs = [
        (
            keys[signature_idx],
            all_segments,
            (n_exact > 0) | (n_longer > 0),
            (n_exact > 0) & (units > 0),
        ),
        (~keys[deletion_idx], token_segments, n_shorter > 0, False),
        (~keys[signature_idx], all_segments, (n_longer > 0) & (units > 1), True),
        (
            keys[deletion_idx],
            token_segments,
            (n_shorter > 0) & (units[token_segments] > 1),
            True,
        ),
    ]
    postings = []
    for list_keys, segment_idx, keep_mask, is_probe in posting_specs:
        keep_mask = keep_mask & has_candidates[entry_idx[segment_idx]]
        set_ids = segments.owners[entry_idx[segment_idx[keep_mask]]]
        postings.append(
            (list_keys[keep_mask], set_ids, (is_probe & keep_mask)[keep_mask])
        )
    list_keys, set_ids, is_probe = map(np.concatenate, zip(*postings, strict=True))
    return list_keys.view(np.int64), set_ids, is_probe


def allocate_units(
    first_costs: np.ndarray,
    second_costs: np.ndarray,
    offsets: np.ndarray,
    required_units: np.ndarray,
) -> np.ndarray:
    """Allocate 0 to 2 units per segment, choosing the cheapest ``required_units`` for each entry.

    A segment's first unit is always allocated before its second.
    """
    costs = np.stack(
        [first_costs, np.maximum(first_costs, second_costs)], axis=1
    ).ravel()
    order = stable_argsort(
        row_numbers(2 * offsets) << 20 | np.minimum(costs, _MAX_COST)
    )
    return np.bincount(
        order[concat_ranges(2 * offsets[:-1], required_units)] // 2,
        minlength=len(first_costs),
    )


def _index_keys(segments: Segments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, inverse_idx = np.unique_inverse(
        np.append(segments.signatures(), segments.deletions())
    )
    return keys, *np.split(inverse_idx, [len(segments.contents)])


def _band_lower_bounds(threshold: Fraction) -> np.ndarray:
    """Return each band's minimum set size. Matching sets fall in the same or adjacent bands."""
    bounds = [1]
    while bounds[-1] < 1 << 32:
        bounds.append(math.ceil(bounds[-1] * max(_BAND_GROWTH, 1 / threshold)))
    return np.array(bounds)
