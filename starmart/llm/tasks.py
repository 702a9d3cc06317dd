"""Helpers for running NumPy code on Spark DataFrames in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.arrays import offsets_from_lengths, run_starts

Columns = Mapping[str, Any]

# Bytes of text a task processes at a time. Intermediate arrays use about 30x as much memory.
CHUNK_BYTES = 2 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = 256
_STRIPE_VALUES = 1 << 15


def text_bytes(name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes aliased as ``text``, replacing nulls with empty bytes."""
    return coalesce(col(name).cast("binary"), lit(b"")).alias("text")


def id_column(name: str = "doc_id") -> Column:
    """Cast an id column to ``bigint``."""
    return col(name).cast("bigint").alias(name)


def make_table_builder(schema: str) -> Callable[[Columns], pa.Table]:
    """Return an executor-safe function that casts named arrays to a table with a Spark schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.table(
        {name: columns[name] for name in arrow_schema.names}
    ).cast(arrow_schema)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Table]:
    """Yield non-empty tables with about ``chunk_bytes`` of ``text`` each, never splitting a row."""
    pending = []
    for batch in chain(batches, [None]):
        pending += [batch] if batch is not None and batch.num_rows else []
        if pending and (
            batch is None
            or 4 * sum(buffered.nbytes for buffered in pending) >= 3 * chunk_bytes
        ):
            table, pending = pa.Table.from_batches(pending), []
            offsets = offsets_from_lengths(
                pc.binary_length(table["text"]).to_numpy() + _ROW_BYTES
            )
            num_chunks = max(round(offsets[-1] / chunk_bytes), 1)
            chunk_starts = np.flatnonzero(
                run_starts(offsets[:-1] * num_chunks // offsets[-1])
            )
            yield from (
                table[start:stop]
                for start, stop in pairwise([*chunk_starts, len(table)])
            )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at `CHUNK_BYTES` unless the session already configures a limit.

    Several copies of each batch are held off-heap, and text batches reach 64 MB by default.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, CHUNK_BYTES)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.Table], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df``, as produced by `iter_chunks`."""
    _limit_arrow_batch_size(df.sparkSession)
    build_table = make_table_builder(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes):
            yield from build_table(func(chunk)).to_batches()
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def chunked_udf(
    func: Callable[[pa.Table], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
    **inputs: Column
) -> Column:
    """Return a struct column computed by applying ``func`` to chunks of ``inputs``.

    ``func`` must return one row per input row, in the same order. The DataFrame's other columns
    stay in the JVM, regardless of their names and types.
    """
    _limit_arrow_batch_size(SparkSession.active())
    build_table = make_table_builder(schema)
    input_names = list(inputs)

    def run(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(columns), input_names)
        results = [
            build_table(func(chunk)) for chunk in iter_chunks([batch], chunk_bytes)
        ]
        return pa.concat_tables(results).to_struct_array().combine_chunks()

    return arrow_udf(run, schema)(*inputs.values())


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must bound the group size."""
    build_table = make_table_builder(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: build_table(func(group)), schema
    )


def sum_over_partitions(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    size: int,
    dtype: type,
) -> np.ndarray:
    """Sum ``df`` into an array of length ``size``; ``accumulate`` adds each batch in place.

    Each task computes partial sums for its own batches. These are split into stripes and merged in
    a shuffle, so the driver collects a single array regardless of the number of tasks.
    """
    schema = "stripe int, sums binary"
    build_table = make_table_builder(schema)
    stripe_bytes = _STRIPE_VALUES * np.dtype(dtype).itemsize
    shape = (-(-size // _STRIPE_VALUES), _STRIPE_VALUES)

    def serialize(
        stripes: Iterable[tuple[int, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        for stripe, sums in stripes:
            if sums.any():
                compressed = pa.compress(sums.tobytes(), "zstd", asbytes=True)
                yield from build_table(
                    {"stripe": [stripe], "sums": [compressed]}
                ).to_batches()

    def deserialize(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for stripe, compressed in zip(
                batch["stripe"].to_pylist(), batch["sums"], strict=True
            ):
                sums = pa.decompress(compressed.as_buffer(), stripe_bytes, "zstd")
                yield stripe, np.frombuffer(sums, dtype)

    def merge_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for stripe, sums in deserialize(batches):
            totals[stripe] = totals.get(stripe, 0) + sums
        yield from serialize(totals.items())

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, dtype)
        for batch in batches:
            accumulate(sums.reshape(-1)[:size], batch)
        yield from serialize(enumerate(sums))

    partial_sums_df = df.mapInArrow(sum_partition, schema).repartition("stripe")
    total = np.zeros(shape, dtype)
    for stripe, sums in deserialize(
        partial_sums_df.mapInArrow(merge_stripes, schema).toArrow().to_batches()
    ):
        total[stripe] = sums
    return total.reshape(-1)[:size]
