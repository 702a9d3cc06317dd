"""Interleave sources at target weights with a proportionate-fair (Pfair) schedule.

Each source's documents are shuffled and split into equal-sized blocks of text. Block ``j``
(zero-based) of a source with weight ``w`` is released at slot ``floor(j / w)`` and is due before
slot ``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest deadline.
This meets all deadlines, so after any number of slots each source is less than one block away from
its target share. See Baruah, Cohen, Plaxton and Varvel, "Proportionate Progress" (1996).

Sources of equal size have equal default weights, and therefore equal release times and deadlines.
They are grouped as members of one *stream* and scheduled round-robin, each with its own full quota.
A corpus of ``n`` blocks has fewer than ``sqrt(2 * n)`` distinct sizes, regardless of source count.

When all weights are multiples of ``1 / period``, the schedule repeats every ``period`` slots. A
single task streams one period into a lookup table, keeping only one entry per stream in memory, and
documents are joined to that table to get their slots. Weights are never rounded.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, batched, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    length,
    lit,
    xxhash64,
)

from starmart.functions.columns import quoted
from starmart.llm.tasks import make_table_builder
from starmart.operators.ordered import row_number, running_sum, sliced_window
from starmart.runtime import literal_rows, pin, spool

# Sort key columns that define a document's position in the mix.
MIX_ORDER = ("mix_slot", "mix_start")

_SCHEDULE_SCHEMA = (
    "stream bigint, turn bigint, release bigint, deadline bigint, slot bigint"
)
_SLOT_BATCH_SIZE = 1 << 16
_UNBOUNDED = (1 << 63) - 1


class _Stream(NamedTuple):
    """A group of ``members`` sources with the same block count and relative target weight."""

    members: int
    blocks: int
    target: Fraction


def schedule_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    block_chars: int = 8192,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Assign each document (``doc_id``, ``source``, ``text``) a position in the mix.

    ``weights`` gives each source's relative share of the text. Sources missing from ``weights`` are
    excluded from the mix, and sources without documents are ignored. By default sources are
    weighted by size, with square-root damping above the block-weighted median size. Any number of
    sources is supported.

    The mix is as long as possible without reading any source more than ``max_epochs`` times.

    Returns one row per document and epoch: ``doc_id``, ``source``, ``n_chars``, ``epoch``,
    ``start`` (character offset within the source), the ``block`` in which the document starts, that
    block's ``release``, ``deadline`` and ``slot``, and ``in_mix``. Sort by ``slot`` and ``start``
    to get the read order. Every document has a row for epoch 0. Unused documents have ``in_mix``
    set to false, and those from excluded sources also have a null block and slot. Explicit
    ``weights`` can produce a period much longer than the mix; unused blocks beyond both the end of
    the mix and slot 65,536 then have a null release, deadline and slot.

    Null sources and ids are treated as regular values. A null or empty text counts as one
    character, and a long text spans multiple blocks. Rows with the same id and source are
    aggregated into one row. Other columns are ignored, and empty input returns no rows.
    """
    if min(block_chars, max_epochs) < 1:
        raise ValueError("block_chars and max_epochs must be at least 1")
    if weights is not None and not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError("weights must be finite and not negative")
    spark = documents.sparkSession
    doc_sizes = pin(
        documents.groupBy("doc_id", col("source").cast("string").alias("source")).agg(
            F.sum(greatest(length("text"), lit(1))).alias("n_chars")
        )
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("n_chars").alias("size"))
    sources = sources.withColumn("blocks", expr(f"(size - 1) div {block_chars} + 1"))
    sources, streams = (
        _assign_streams_by_size(sources)
        if weights is None
        else _assign_streams_by_weight(sources, weights)
    )
    member_counts = {stream_id: stream.members for stream_id, stream in streams.items()}
    turns = dict(zip(streams, _slots_per_period(list(streams.values())), strict=True))
    period = sum(turns[stream_id] * member_counts[stream_id] for stream_id in streams)
    total_weight = sum(stream.target * stream.members for stream in streams.values())
    capacities = [
        stream.blocks * max_epochs / stream.target for stream in streams.values()
    ]
    mix_length = math.floor(min(capacities, default=0) * total_weight)

    num_slots = min(period, max(mix_length, _SLOT_BATCH_SIZE))
    slot_table = _build_slot_table(spark, turns, member_counts, num_slots)
    # If the mix ends within the first period, turn numbers never wrap around.
    quotas = [
        (i, turns[i] if num_slots == period else _UNBOUNDED, member_counts[i])
        for i in streams
    ]
    quotas = literal_rows(spark, quotas, "stream bigint, turns bigint, members bigint")

    shuffle_order = [xxhash64("doc_id", lit(seed)), "doc_id", "source"]
    start = col("stop") - col("n_chars")
    period_offset = expr("block div turns") * num_slots
    return (
        sliced_window(doc_sizes, ["source"], shuffle_order, stop=running_sum("n_chars"))
        .join(
            sources.withColumnRenamed("source", "name"), expr("source <=> name"), "left"
        )
        .join(broadcast(quotas), "stream", "left")
        .withColumns({"start": start, "epoch": explode(lit(list(range(max_epochs))))})
        .withColumn("block", expr(f"epoch * blocks + start div {block_chars}"))
        .withColumn("turn", expr("block % turns * members + member"))
        .join(slot_table, ["stream", "turn"], "left")
        .select(
            *("doc_id", "source", "n_chars", "epoch", "start", "block"),
            *(
                (period_offset + col(name)).alias(name)
                for name in ("release", "deadline", "slot")
            ),
        )
        .withColumn("in_mix", coalesce(col("slot") < mix_length, lit(False)))
        .filter("in_mix OR epoch = 0")
    )


def apply_mix_schedule(
    documents: DataFrame, schedule: DataFrame, with_places: bool = False
) -> DataFrame:
    """Return the document rows included in the mix, in schedule order and once per epoch.

    Row order does not survive a shuffle or a write/read round trip. Set ``with_places`` to add the
    `MIX_ORDER` columns so that downstream steps can restore it.
    """
    order_cols = (
        dict(zip(MIX_ORDER, ("place.slot", "place.start"), strict=True))
        if with_places
        else {}
    )
    positions = schedule.filter("in_mix").alias("place")
    join_condition = expr(
        "doc.doc_id <=> place.doc_id AND string(doc.source) <=> place.source"
    )
    return (
        documents.alias("doc")
        .join(positions, join_condition)
        .orderBy("place.slot", "place.start")
        .select(
            *(
                f"doc.{quoted(name)}"
                for name in documents.columns
                if name not in order_cols
            ),
            *(
                col(schedule_col).alias(name)
                for name, schedule_col in order_cols.items()
            ),
        )
    )


def _slots_per_period(streams: Sequence[_Stream]) -> list[int]:
    """Return each stream's slots per member in the shortest period that gives exact shares."""
    total_weight = sum(stream.target * stream.members for stream in streams)
    shares = [stream.target / total_weight for stream in streams]
    period = math.lcm(*(share.denominator for share in shares))
    return [int(share * period) for share in shares]


def _build_slot_table(
    spark: SparkSession,
    turns: Mapping[int, int],
    member_counts: Mapping[int, int],
    num_slots: int,
) -> DataFrame:
    """Materialize the first ``num_slots`` rows of `earliest_deadline_first` as a DataFrame."""
    build_table = make_table_builder(_SCHEDULE_SCHEMA)

    def generate_batches(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_names = ("stream", "turn", "release", "deadline", "slot")
        for rows in batched(
            islice(earliest_deadline_first(turns, member_counts), num_slots),
            _SLOT_BATCH_SIZE,
        ):
            yield from build_table(
                dict(zip(column_names, np.array(rows).T, strict=True))
            ).to_batches()

    return spool(
        spark.range(1, numPartitions=1).mapInArrow(generate_batches, _SCHEDULE_SCHEMA)
    )


def earliest_deadline_first(
    turns: Mapping[int, int], member_counts: Mapping[int, int] | None = None
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (stream, turn, release, deadline, slot) for each slot in one period.

    ``turns`` gives each stream's slots per member, and ``member_counts`` defaults to one member per
    stream. Ties are broken by lowest stream id.
    """
    member_counts = member_counts or dict.fromkeys(turns, 1)
    period = sum(turns[stream_id] * member_counts[stream_id] for stream_id in turns)
    pending = sorted((0, stream_id, 0) for stream_id in turns)
    ready = []
    for slot in range(period):
        while pending and pending[0][0] <= slot:
            release, stream_id, turn = heapq.heappop(pending)
            deadline = -(
                -(turn // member_counts[stream_id] + 1) * period // turns[stream_id]
            )
            heapq.heappush(ready, (deadline, stream_id, turn, release))
        deadline, stream_id, turn, release = heapq.heappop(ready)
        next_release = (
            (turn + 1) // member_counts[stream_id] * period // turns[stream_id]
        )
        heapq.heappush(pending, (next_release, stream_id, turn + 1))
        yield stream_id, turn, release, deadline, slot


def _assign_streams_by_size(sources: DataFrame) -> tuple[DataFrame, dict[int, _Stream]]:
    """Return the sources with ``stream`` and ``member`` ids (largest first), and streams by id."""
    ranked = sliced_window(
        sources, ["blocks"], [-col("size"), "source"], place=row_number()
    )
    ranked = spool(
        ranked.selectExpr("source", "blocks", "-blocks stream", "place - 1 member")
    )
    member_counts = dict(ranked.groupBy("blocks").count().collect())
    targets = _compute_damped_targets(member_counts)
    return ranked, {
        -size: _Stream(count, size, targets[size])
        for size, count in member_counts.items()
    }


def _assign_streams_by_weight(
    sources: DataFrame, weights: Mapping[str | None, float]
) -> tuple[DataFrame, dict[int, _Stream]]:
    """Like `_assign_streams_by_size`, but create one stream per source with a nonzero weight."""
    source_names = [name for name in weights if weights[name]]
    stream_ids = literal_rows(
        sources.sparkSession, enumerate(source_names), "stream bigint, name string"
    )
    weighted_sources = sources.join(broadcast(stream_ids), expr("source <=> name"))
    weighted_sources = spool(
        weighted_sources.selectExpr("source", "blocks", "stream", "0 member")
    )
    return weighted_sources, {
        row.stream: _Stream(1, row.blocks, Fraction(str(weights[row.source])))
        for row in weighted_sources.collect()
    }


def _compute_damped_targets(member_counts: Mapping[int, int]) -> dict[int, Fraction]:
    """Return the target weight for each source size, given the number of sources of each size.

    Weights grow linearly up to the block-weighted median size (the size of the source containing
    the median block), and with the square root of the size above it.
    """
    sizes = sorted(member_counts)
    block_counts = [size * member_counts[size] for size in sizes]
    total_blocks = sum(block_counts)
    cumulative_counts = zip(sizes, accumulate(block_counts), strict=True)
    median_size = next(
        (size for size, count in cumulative_counts if 2 * count >= total_blocks), 0
    )
    return {size: Fraction(min(size, math.isqrt(size * median_size))) for size in sizes}
