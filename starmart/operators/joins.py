"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    greatest,
    lit,
    octet_length,
    zeroifnull,
)

from starmart.functions.columns import quoted
from starmart.runtime import pin_and_observe

_KEY_BUCKETS = 64
_BROADCAST_BYTES = 32 << 20


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, usually a dimension or an aggregate with one row per key.

    Spark broadcasts ``lookup_df`` if it is small enough, and otherwise splits skewed partitions of
    ``df`` across tasks. To save a shuffle, it skips this skew join optimization when either side
    was just grouped by the join key, or the result is grouped by it next. Wrapping the key in a
    no-op expression hides the partitioning from the optimizer in both cases.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    noop_projection = {join_keys[0]: greatest(join_keys[0], join_keys[0])}
    return df.join(lookup_df.withColumns(noop_projection), join_keys, how).withColumns(
        noop_projection
    )


def materialize_keys(keys_df: DataFrame) -> DataFrame:
    """Materialize a typically small set of keys and broadcast it if it fits the size threshold.

    Adaptive query execution would only switch to a broadcast join after shuffling the other side.
    """
    varlen_cols = [
        quoted(name)
        for name, data_type in keys_df.dtypes
        if data_type in ("string", "binary")
    ]
    row_bytes = sum(
        (zeroifnull(octet_length(c)) for c in varlen_cols),
        lit(16 + 8 * len(keys_df.columns)),
    )
    materialized_df, metrics = pin_and_observe(
        keys_df, size=zeroifnull(F.sum(row_bytes))
    )
    return (
        broadcast(materialized_df)
        if metrics["size"] <= _BROADCAST_BYTES
        else materialized_df
    )


def scan_keys_in_batch_ranges(
    stored_df: DataFrame, batch_df: DataFrame, key: str, *extra_cols: str
) -> DataFrame:
    """Read the stored keys, plus any ``extra_cols``, within the batch's key ranges.

    The range predicates are pushed down to the Parquet scan. When ids increase over time, checking
    a new batch therefore reads the table's recent files and those around any old id that the batch
    repeats. For all other files, only the footer is read.
    """
    stored_df = stored_df.select(key, *extra_cols)
    if not stored_df.inputFiles():
        return stored_df
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    ranges = [(min_key, max_key)]
    if isinstance(min_key, int) and min_key < max_key:
        bucket_id = floor(
            (col(key).cast("double") - min_key)
            / ((max_key - min_key) // _KEY_BUCKETS + 1)
        )
        buckets = (
            batch_df.dropna(subset=key)
            .groupBy(bucket_id)
            .agg(F.min(key), F.max(key))
            .collect()
        )
        ranges = _merge_adjacent_ranges(sorted(buckets))
    return stored_df.filter(
        reduce(or_, (col(key).between(lit(low), lit(high)) for low, high in ranges))
    )


def _merge_adjacent_ranges(
    buckets: Sequence[tuple[int, int, int]],
) -> list[tuple[int, int]]:
    """Merge consecutive buckets, given as sorted ``(id, min_key, max_key)`` tuples, into ranges."""
    bucket_ids = {bucket_id for bucket_id, _, _ in buckets}
    lower_bounds = [
        min_key for bucket_id, min_key, _ in buckets if bucket_id - 1 not in bucket_ids
    ]
    upper_bounds = [
        max_key for bucket_id, _, max_key in buckets if bucket_id + 1 not in bucket_ids
    ]
    return list(zip(lower_bounds, upper_bounds, strict=True))
