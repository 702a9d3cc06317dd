"""A byte-level logistic context-mixing model, in the family of Mahoney's PAQ compressors.

Each byte is modeled as a sequence of binary decisions, the bits of its Huffman code. For each
decision, several hashed contexts look up their counts of zeros and ones. A mixer takes a weighted
sum of their log-odds, with weights gated on how frequent each context is, and an adaptive
probability map (APM) refines the sum. The weights and APM are trained online by gradient descent
on leave-one-out predictions. Shards are trained in parallel and their parameters are averaged.

See Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005).
"""

import heapq
from collections.abc import Iterator
from itertools import zip_longest

import numpy as np

from starmart.llm.spelling import NUM_CONTEXTS, get_event_bytes, get_event_contexts

_NODES = 255
# The most specific contexts select the weight set. A context's frequency level rises by one at each
# threshold, expressed as a multiple of the typical slot count in its table.
_GATING_CONTEXTS = 3
_COUNT_THRESHOLDS = (2, 8, 40, 400)
_NUM_GATES = (len(_COUNT_THRESHOLDS) + 1) ** _GATING_CONTEXTS
_REFINER_STEPS = 32
_EVENT_BATCH_SIZE = 1 << 14
_STEPS_PER_SHARD = 512
# Identical events are grouped into weighted samples, capped so they spread across training steps.
_REPEATS_PER_BATCH = 32
_LEARNING_RATE = 0.05


class CounterLayout:
    """Layout of the count tables, which hold counts of zeros and ones per context and slot."""

    def __init__(self, byte_counts: np.ndarray, table_bits: int):
        self._table_bits = table_bits
        self._origins = np.arange(NUM_CONTEXTS)[:, None] * ((1 << table_bits) + _NODES)
        self.size = 2 * NUM_CONTEXTS * ((1 << table_bits) + _NODES)
        paths = _huffman_paths(byte_counts + byte_counts.sum() // 4096 + 1)
        self._lengths = np.array([len(path) for path in paths], np.uint8)
        # Huffman path steps, indexed by depth and byte and encoded as 2 * node + bit.
        self._steps = np.array(list(zip_longest(*paths, fillvalue=0)))

    def count(
        self, counts: np.ndarray, events: np.ndarray, frequencies: np.ndarray
    ) -> None:
        """Add each event's decisions to ``counts`` in place, weighted by ``frequencies``."""
        for indices, slots, steps_by_depth in self.decisions(events, _EVENT_BATCH_SIZE):
            batch_frequencies = frequencies[indices]
            for steps in steps_by_depth:
                for base_slots in slots[:, : len(steps)]:
                    np.add.at(
                        counts, 2 * base_slots + steps, batch_frequencies[: len(steps)]
                    )

    def decisions(
        self, events: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """Yield each batch's event indices, base slots per context and Huffman steps per depth.

        Events are sorted by descending code length, so each depth covers a prefix of the batch.
        """
        for start in range(0, len(events), batch_size):
            lengths = self._lengths.take(
                get_event_bytes(events[start : start + batch_size])
            )
            indices = start + np.argsort(~lengths, kind="stable")
            hashes = (
                get_event_contexts(events[indices]) * 0x9E3779B97F4A7C15
                >> 64 - self._table_bits
            )
            data, active_counts = (
                get_event_bytes(events[indices]),
                len(indices) - np.bincount(lengths).cumsum(),
            )
            steps_by_depth = [
                self._steps[depth].take(data[:n])
                for depth, n in enumerate(active_counts[:-1])
            ]
            yield indices, hashes.view(np.int64) + self._origins, steps_by_depth


class MixerTrainer:
    """Trains the parameter vector: the gated mixer weights followed by the APM cells."""

    def __init__(self, layout: CounterLayout, counts: np.ndarray):
        self._counters = layout
        self._familiarity = _familiarity(counts, left_out=1)
        # Leave-one-out log-odds by slot and bit, excluding the decision being predicted.
        zeros, ones = counts[::2], counts[1::2]
        self._log_odds = np.empty(len(counts), np.float32)
        self._log_odds[::2] = _log_odds(zeros - (zeros > 0), ones)
        self._log_odds[1::2] = _log_odds(zeros, ones - (ones > 0))

    def learn(
        self, events: np.ndarray, frequencies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train for one epoch on a shard; return the parameters and how many decisions used each.

        ``frequencies`` holds each event's number of occurrences in the shard. The count tables
        must already include all of them.
        """
        parameters = init_parameters()
        usage_counts = np.zeros(len(parameters))
        weights, refinements = _parts(parameters)
        weight_accumulators, refiner_accumulator = _parts(np.ones_like(parameters))
        weight_usage, refiner_usage = _parts(usage_counts)
        samples_per_event = -(-frequencies // _REPEATS_PER_BATCH)
        order = np.random.default_rng(0).permutation(
            np.repeat(np.arange(len(events)), samples_per_event)
        )
        events = events[order]
        frequencies = (frequencies / samples_per_event).astype(np.float32)[order]
        batch_size = len(events) // _STEPS_PER_SHARD + 1
        for indices, slots, steps_by_depth in self._counters.decisions(
            events, batch_size
        ):
            event_indices = np.concatenate(
                [np.arange(len(steps)) for steps in steps_by_depth]
            )
            steps, sample_weights = np.concatenate(steps_by_depth), frequencies.take(
                indices
            ).take(event_indices)
            bits = (steps & 1).astype(np.float32)
            gates = _gate_indices(
                self._familiarity.take(slots[-_GATING_CONTEXTS:])
            ).take(event_indices)
            inputs = self._log_odds.take(
                (2 * slots).take(event_indices, axis=1) + steps
            )
            logits, cells = _mix(inputs, weights.take(gates, axis=1), steps >> 1)
            error = sample_weights * (bits - 1 / (1 + np.exp(-logits)))
            for context_weights, accumulator, context_inputs in zip(
                weights, weight_accumulators, inputs, strict=True
            ):
                _adagrad_step(
                    context_weights, accumulator, gates, error * context_inputs
                )
            error = sample_weights * (
                bits - 1 / (1 + np.exp(-logits - refinements.take(cells)))
            )
            _adagrad_step(refinements, refiner_accumulator, cells, error)
            weight_usage += np.bincount(gates, sample_weights, _NUM_GATES)
            refiner_usage += np.bincount(cells, sample_weights, len(refinements))
        return parameters, usage_counts


class ContextMixer:
    """The trained model. Its parameters are frozen, so each text is scored independently."""

    def __init__(
        self, layout: CounterLayout, counts: np.ndarray, parameters: np.ndarray
    ):
        self._counters = layout
        self._familiarity = _familiarity(counts)
        self._weights, self._refinements = _parts(parameters)
        self._log_odds = _log_odds(counts[::2], counts[1::2])

    def costs(self, events: np.ndarray) -> np.ndarray:
        """Return the negative log-likelihood of each event's byte, in nats."""
        costs = np.empty(len(events))
        for indices, slots, steps_by_depth in self._counters.decisions(
            events, _EVENT_BATCH_SIZE
        ):
            gates = _gate_indices(self._familiarity.take(slots[-_GATING_CONTEXTS:]))
            weights = self._weights.take(gates, axis=1)
            inverse_probs = np.ones(len(indices))
            for steps in steps_by_depth:
                active, nodes = slice(len(steps)), steps >> 1
                inputs = self._log_odds.take(slots[:, active] + nodes)
                logits, cells = _mix(inputs, weights[:, active], nodes)
                refined_logits = logits + self._refinements.take(cells)
                inverse_probs[active] *= 1 + np.exp(
                    refined_logits * (1 - 2 * (steps & 1))
                )
            costs[indices] = np.log(inverse_probs)
        return costs


def init_parameters() -> np.ndarray:
    """Return initial parameters: uniform mixer weights and an identity APM."""
    parameters = np.zeros(
        NUM_CONTEXTS * _NUM_GATES + _NODES * _REFINER_STEPS, np.float32
    )
    parameters[: NUM_CONTEXTS * _NUM_GATES] = 1.2 / NUM_CONTEXTS
    return parameters


def _parts(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split the parameters into views of the weights (by context and gate) and the APM."""
    weights, refinements = np.split(parameters, [NUM_CONTEXTS * _NUM_GATES])
    return weights.reshape(NUM_CONTEXTS, _NUM_GATES), refinements


def _huffman_paths(weights: np.ndarray) -> list[list[int]]:
    """Return each byte's path from the root. Frequent nodes get low ids for cache locality."""
    paths = [[] for _ in weights]
    trees = sorted((int(weight), [byte]) for byte, weight in enumerate(weights))
    for node in reversed(range(_NODES)):
        left = heapq.heappop(trees)
        right = heapq.heappop(trees)
        for bit, (_, leaves) in enumerate((left, right)):
            for byte in leaves:
                paths[byte].insert(0, 2 * node + bit)
        heapq.heappush(trees, (left[0] + right[0], left[1] + right[1]))
    return paths


def _log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones.astype(np.float32) + 0.3) / (zeros.astype(np.float32) + 0.3))


def _familiarity(counts: np.ndarray, left_out: int = 0) -> np.ndarray:
    """Quantize each slot's count to a level from 0 to 4, relative to its table's collision noise."""
    totals = (counts[::2] + counts[1::2]).reshape(NUM_CONTEXTS, -1)
    baseline = np.array([[np.median(table) + 0.5] for table in totals])
    levels = (
        (totals >= factor * baseline + left_out).view(np.uint8)
        for factor in _COUNT_THRESHOLDS
    )
    return sum(levels).ravel()


def _gate_indices(frequency_levels: np.ndarray) -> np.ndarray:
    return np.ravel_multi_index(
        frequency_levels, [len(_COUNT_THRESHOLDS) + 1] * _GATING_CONTEXTS
    )


def _mix(
    inputs: np.ndarray, weights: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mixed log-odds and the APM cell index for each decision."""
    limit = _REFINER_STEPS / 2
    logits = np.einsum("kn,kn->n", inputs, weights).clip(0.5 - limit, limit - 0.5)
    return logits, nodes * _REFINER_STEPS + (logits + limit).astype(np.int32)


def _adagrad_step(
    parameters: np.ndarray,
    accumulator: np.ndarray,
    indices: np.ndarray,
    gradients: np.ndarray,
) -> None:
    """Apply one in-place AdaGrad update to ``parameters`` at ``indices``."""
    gradient = np.bincount(indices, gradients, len(parameters))
    accumulator += gradient**2
    parameters += _LEARNING_RATE * gradient / np.sqrt(accumulator)
