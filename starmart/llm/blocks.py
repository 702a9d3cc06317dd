"""Split a corpus into blocks and compute corpus-wide counts for each block's keys.

Several operators need a corpus-wide count for every word, segment or phrase of every document.
Exploding the documents would shuffle a row per occurrence and cause skew on frequent keys.
Instead, counts are pre-aggregated per block, so even a hot key produces only one entry per block.
The global totals are then joined back to each block.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from starmart.llm.arrays import from_binaries, row_sums, run_starts, to_binaries
from starmart.llm.tasks import Columns, map_groups, map_chunks, make_table_builder
from starmart.runtime import pin_and_observe

BLOCK_BYTES = 4 << 20

# Returns a block's distinct 64-bit hashes in ascending order, with a count or a row of counts per
# hash.
KeyCounter = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Blocks:
    """A DataFrame of compressed ``rows`` keyed by ``block`` id, along with the block count.

    Blocks are materialized in shared storage, so they are stable across passes and task retries.
    """

    packed: DataFrame
    count: int

    def count_keys(self, key_counter: KeyCounter, exact: bool = False) -> DataFrame:
        """Sum counts by key across all blocks. Use `flatten_totals` to read a block's results.

        Keys are hash-partitioned into as many buckets as there are blocks, so a bucket holds about
        one block's worth of keys at any scale. Unless ``exact`` is set, keys are truncated to 32
        bits within their bucket. This halves the shuffle size, but collisions overcount about one
        total in ten thousand. Totals are never undercounted.

        The column ``n_keys`` sums to the number of distinct keys with a total above 0.
        """
        schema = "bucket bigint, block bigint, keys binary, counts binary"
        build_table = make_table_builder(schema)
        bucket_count = max(self.count, 1)
        key_type = np.uint64 if exact else np.uint32

        def emit_partial_counts(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, rows in unpack_blocks(batch):
                    partial_counts = _partition_key_counts(
                        block_id, *key_counter(rows), bucket_count, key_type
                    )
                    yield from build_table(partial_counts).to_batches()

        return map_groups(
            self.packed.mapInArrow(emit_partial_counts, schema),
            ["bucket"],
            lambda partial_counts: _aggregate_key_counts(partial_counts, key_type),
            "block bigint, bucket bigint, totals binary, n_keys bigint",
        )

    def map_with(
        self,
        side_input: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Cogroup with ``side_input`` on ``block`` and apply ``func(block_id, rows, side_rows)``."""
        build_table = make_table_builder(schema)

        def process_block(packed: pa.Table, side_rows: pa.Table) -> pa.Table:
            [(block_id, rows)] = unpack_blocks(packed)
            return build_table(func(block_id, rows, side_rows))

        return (
            self.packed.groupBy("block")
            .cogroup(side_input.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


def pack_into_blocks(rows: DataFrame, block_bytes: int = BLOCK_BYTES) -> Blocks:
    """Pack rows with a ``text`` column into blocks in input order, with no shuffle or key skew."""
    packed = map_chunks(rows, _serialize_block, "rows binary", block_bytes)
    with_ids = packed.withColumn("block", monotonically_increasing_id())
    pinned, metrics = pin_and_observe(with_ids, count=F.count("*"))
    return Blocks(pinned, metrics["count"])


def unpack_blocks(packed: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, pa.Table]]:
    """Yield the id and deserialized rows of each block."""
    for block_id, rows in zip(packed["block"].to_pylist(), packed["rows"], strict=True):
        yield block_id, pa.ipc.open_stream(rows.as_py()).read_all()


def flatten_totals(block_totals: pa.Table) -> np.ndarray:
    """Return a block's totals from `Blocks.count_keys`, aligned with its flattened counts."""
    return from_binaries(block_totals.sort_by("bucket")["totals"], np.int64)[0]


def _serialize_block(rows: pa.Table) -> Columns:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write_table(rows)
    return {"rows": [sink.getvalue().to_pybytes()]}


def _partition_key_counts(
    block_id: int,
    keys: np.ndarray,
    counts: np.ndarray,
    bucket_count: int,
    key_type: type,
) -> Columns:
    bucket_ids = (keys >> 32) * bucket_count >> 32
    starts = np.flatnonzero(run_starts(bucket_ids))
    offsets = np.append(starts, len(keys))
    return {
        "bucket": bucket_ids[starts],
        "block": np.full(len(starts), block_id),
        "keys": to_binaries(keys.astype(key_type), offsets),
        "counts": to_binaries(counts.astype(np.int64), offsets),
    }


def _aggregate_key_counts(partial_counts: pa.Table, key_type: type) -> Columns:
    keys, offsets = from_binaries(partial_counts["keys"], key_type)
    counts = from_binaries(partial_counts["counts"], np.int64)[0].reshape(len(keys), -1)
    order = np.argsort(keys)
    is_first = run_starts(keys[order])
    sums = np.add.reduceat(counts[order], np.flatnonzero(is_first))
    totals = np.empty_like(counts)
    totals[order] = sums[np.cumsum(is_first) - 1]
    is_counted = np.zeros(len(keys), bool)
    is_counted[order[is_first]] = sums.any(axis=1)
    return {
        "block": partial_counts["block"],
        "bucket": partial_counts["bucket"],
        "totals": to_binaries(totals, offsets),
        "n_keys": row_sums(is_counted, offsets),
    }
