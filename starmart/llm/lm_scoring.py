"""Score every document with a context-mixing language model trained on the corpus itself.

Two statistics are aggregated over all training documents. The `context_mixing` bit counters are
bounded in size and sent to every task. The token counts grow with the corpus, so they stay
distributed, and each block of documents receives only the counts of its own tokens. A token's
probability interpolates the mixer's byte-level probability with its relative frequency in training,
which preserves long-tail words that hash collisions in the counters would obscure.

The mixer's weights and map are then trained on the executors, also using all training documents.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, pmod, xxhash64, zeroifnull

from starmart.llm.arrays import from_binaries, row_sums
from starmart.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    pack_into_blocks,
    flatten_totals,
    unpack_blocks,
)
from starmart.llm.context_mixing import (
    ContextMixer,
    CounterLayout,
    MixerTrainer,
    init_parameters,
)
from starmart.llm.spelling import TokenByteEvents
from starmart.llm.tasks import (
    Columns,
    id_column,
    map_groups,
    sum_over_partitions,
    make_table_builder,
    text_bytes,
)
from starmart.llm.words import hash_words
from starmart.runtime import pin_and_observe

_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double, bits_per_byte double"
)
_SHARD_BYTES = 4 << 20


def score_texts(
    documents: DataFrame,
    held_out: Column,
    table_bits: int = 20,
    token_weight: float = 0.1,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, and score the full ``text`` of every row.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended.
    Tokens are identified by 64-bit hashes. Returns per row:

    - ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training) and ``train_tokens``;
    - ``base_score``, the log10 probability under a unigram model with add-0.5 smoothing;
    - ``score``, the model's log10 probability, also expressed as ``bits_per_byte``, counting one
      space per word and one byte for the end token.

    Each context has ``2 ** table_bits`` counters, and ``token_weight`` is the interpolation weight
    of the token frequencies. Every training text, regardless of length, contributes to the counts
    and trains the mixer, and the model does not depend on how the rows are partitioned.

    Null text is treated as empty (only the end token), and a null ``held_out`` as false. Ids are
    passed through and may be null. Duplicate rows are each counted, and other columns are ignored.
    Without training rows all bytes are equally likely. Empty input returns no rows.
    """
    if not (8 <= table_bits <= 24 and 0 <= token_weight < 1):
        raise ValueError(
            "table_bits must be from 8 to 24, and token_weight from 0 to below 1"
        )
    is_held_out = coalesce(held_out, lit(False)).alias("held_out")
    input_df = documents.select(id_column(), text_bytes(), is_held_out)
    blocks = pack_into_blocks(input_df, block_bytes)
    byte_counts = _count_bytes(blocks)
    layout = CounterLayout(byte_counts, table_bits)
    bit_counts, train_tokens = _count_decisions(blocks, layout)
    n_shards = int(byte_counts.sum()) // _SHARD_BYTES + 1
    parameters = _learn_parameters(blocks, MixerTrainer(layout, bit_counts), n_shards)
    mixer = ContextMixer(layout, bit_counts, parameters)
    token_counts, metrics = pin_and_observe(
        blocks.count_keys(_training_counts, exact=True),
        distinct=zeroifnull(F.sum("n_keys")),
    )
    smoothed_total = train_tokens + 0.5 * (metrics["distinct"] + 1)
    token_weight *= train_tokens > 0

    def score_block(_: int, rows: pa.Table, key_totals: pa.Table) -> Columns:
        tokenized = TokenByteEvents(rows["text"])
        train_counts = flatten_totals(key_totals)[
            np.unique_inverse(hash_words(tokenized.vocabulary))[1]
        ]
        events = tokenized.events()
        mixer_log_probs = -events.token_sums(mixer.costs(events.distinct))
        with np.errstate(divide="ignore"):
            unigram_log_probs = np.log(
                token_weight * train_counts / max(train_tokens, 1)
            )[tokenized.tokens]
        token_log_probs = np.logaddexp(
            mixer_log_probs + math.log1p(-token_weight), unigram_log_probs
        )
        doc_log_probs = row_sums(token_log_probs, tokenized.offsets, float)
        base_scores = np.log10((train_counts + 0.5) / smoothed_total)[tokenized.tokens]
        n_bytes = row_sums(tokenized.lengths[tokenized.tokens], tokenized.offsets)
        return {
            "doc_id": rows["doc_id"],
            "held_out": rows["held_out"],
            "n_tokens": np.diff(tokenized.offsets),
            "n_known": row_sums(
                (train_counts > 0)[tokenized.tokens], tokenized.offsets
            ),
            "train_tokens": np.full(len(rows), train_tokens),
            "base_score": row_sums(base_scores, tokenized.offsets, float),
            "score": doc_log_probs / math.log(10),
            "bits_per_byte": -doc_log_probs / math.log(2) / n_bytes,
        }

    return blocks.map_with(token_counts, score_block, _SCORES_SCHEMA)


def _training_texts(batch: pa.RecordBatch) -> Iterator[pa.ChunkedArray]:
    return (
        rows["text"].filter(~rows["held_out"].to_numpy())
        for _, rows in unpack_blocks(batch)
    )


def _count_bytes(blocks: Blocks) -> np.ndarray:
    """Count the occurrences of each byte value in the lowercased training texts."""

    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for texts in _training_texts(batch):
            data = np.frombuffer(from_binaries(texts)[0].tobytes().lower(), np.uint8)
            acc += np.bincount(data, minlength=256)

    return sum_over_partitions(blocks.packed, accumulate, 256, np.int64)


def _count_decisions(blocks: Blocks, layout: CounterLayout) -> tuple[np.ndarray, int]:
    """Return the bit counts over all training texts, and the number of training tokens."""

    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for tokenized in map(TokenByteEvents, _training_texts(batch)):
            events = tokenized.events()
            layout.count(acc, events.distinct, events.occurrences())
            acc[-1] += len(tokenized.tokens)

    totals = sum_over_partitions(blocks.packed, accumulate, layout.size + 1, np.int64)
    return totals[:-1], int(totals[-1])


def _learn_parameters(
    blocks: Blocks, trainer: MixerTrainer, n_shards: int
) -> np.ndarray:
    """Train on each shard and average the parameters, weighted by their usage counts.

    Texts are sharded by hash, so the result does not depend on the input partitioning.
    """

    def train_shard(rows: pa.Table) -> Columns:
        rows = rows.group_by("text", use_threads=False).aggregate([("copies", "sum")])
        tokenized = TokenByteEvents(rows["text"])
        events = tokenized.events()
        sample_weights = np.repeat(
            rows["copies_sum"].to_numpy(), np.diff(tokenized.offsets)
        )
        values, usage_counts = trainer.learn(
            events.distinct, events.occurrences(sample_weights)
        )
        used_indices = np.flatnonzero(usage_counts)
        return {
            "place": used_indices,
            "value": values[used_indices],
            "uses": usage_counts[used_indices],
        }

    sharded_texts = _count_distinct_texts(blocks).withColumn(
        "shard", pmod(xxhash64("text"), n_shards)
    )
    means = (
        map_groups(
            sharded_texts,
            ["shard"],
            train_shard,
            "place int, value double, uses double",
        )
        .groupBy("place")
        .agg(expr("sum(value * uses) / sum(uses)").alias("value"))
        .toArrow()
    )
    parameters = init_parameters()
    parameters[means["place"].to_numpy()] = means["value"].to_numpy()
    return parameters


def _count_distinct_texts(blocks: Blocks) -> DataFrame:
    """Pre-aggregate identical training texts per block, so duplicates do not skew a shard."""
    schema = "text binary, copies bigint"
    build_table = make_table_builder(schema)

    def count_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in _training_texts(batch):
                distinct_texts, counts = texts.value_counts().flatten()
                yield from build_table(
                    {"text": distinct_texts, "copies": counts}
                ).to_batches()

    return blocks.packed.mapInArrow(count_texts, schema)


def _training_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return all distinct token hashes in a block and their counts in the training rows."""
    tokenized = TokenByteEvents(rows["text"])
    keys, key_indices = np.unique_inverse(hash_words(tokenized.vocabulary))
    is_training = np.repeat(~rows["held_out"].to_numpy(), np.diff(tokenized.offsets))
    return keys, np.bincount(
        key_indices[tokenized.tokens[is_training]], minlength=len(keys)
    )
