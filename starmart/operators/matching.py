"""Fuzzy matching of strings within edit distance 1, without pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    floor,
    left,
    length,
    lit,
    right,
    sequence,
    struct,
    substr,
    to_json,
    xxhash64,
)

from starmart.operators.joins import lookup_join
from starmart.runtime import pin


def one_edit_links(
    df: DataFrame, key: str, text_col: str, blocking_cols: Sequence[str]
) -> DataFrame:
    """Return edges linking rows with the same blocking key and texts within one code point edit.

    Each text is expanded into patterns by inserting a wildcard at each position or substituting it
    for each code point. Two texts are within one edit if and only if they share a pattern. All
    rows with the same pattern match each other, so linking each to the smallest ``key`` among them
    yields the same connected components as linking every pair.
    """
    texts = pin(
        df.select(
            col(key).alias("node"),
            col(text_col).alias("text"),
            to_json(struct(*blocking_cols)).alias("block"),
        )
    )
    # Even steps insert the wildcard between code points; odd steps substitute it for one.
    prefix = left("text", floor(col("step") / 2))
    suffix = substr("text", ceil(col("step") / 2) + 1)
    # Shuffle patterns as 128-bit digests, since their total size is quadratic in the text length.
    digest = struct(*(xxhash64(lit(seed), "block", prefix, suffix) for seed in (1, 2)))
    patterns = pin(
        _filter_match_candidates(texts)
        .withColumn("step", explode(sequence(lit(0), 2 * length("text"))))
        .select("node", digest.alias("pattern"))
    )
    shared_patterns = _find_shared_keys(patterns, "pattern")
    return lookup_join(patterns, shared_patterns, "pattern", "inner").select(
        "node", "first"
    )


def _find_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` values shared by multiple nodes, with the smallest node as ``first``."""
    return (
        df.groupBy(key)
        .agg(F.min("node").alias("first"), F.max("node").alias("last"))
        .filter(col("first") < col("last"))
        .drop("last")
    )


def _filter_match_candidates(texts: DataFrame) -> DataFrame:
    """Keep only the texts that could have a match, usually a small subset.

    A single edit leaves either the first or the second half of the shorter text unchanged. For a
    text of length n, the shorter text in a matching pair has length n or n - 1.
    """
    half_hashes = []
    for shorter_len in (length("text"), length("text") - 1):
        prefix_len = floor(shorter_len / 2)
        half_hashes.append(
            xxhash64("block", shorter_len, lit("front"), left("text", prefix_len))
        )
        half_hashes.append(
            xxhash64(
                "block",
                shorter_len,
                lit("back"),
                right("text", shorter_len - prefix_len),
            )
        )
    hashed_df = texts.select("node", explode(array(*half_hashes)).alias("half"))
    candidates = lookup_join(
        hashed_df, _find_shared_keys(hashed_df, "half"), "half", "left_semi"
    )
    return texts.join(candidates, "node", "left_semi")
