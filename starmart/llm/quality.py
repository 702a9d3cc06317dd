"""A document quality classifier co-trained on text and metadata views.

See Blum and Mitchell, "Combining Labeled and Unlabeled Data with Co-Training" (1998). One logistic
model uses only text features and the other only metadata. Both are first fit on a bounded sample of
labelled documents. In each co-training round, every unlabelled document that one view classifies
confidently becomes a pseudo-labelled example for the other view. Each view is calibrated on
held-out labelled rows, so a weak view is rarely confident and has little effect on the final score.

Each round is one pass over the persisted features. Tasks sum a quadratic upper bound on the loss of
their pseudo-labelled rows (Jaakkola and Jordan, 2000), so only two small matrices are collected.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log2, pmod, rint, struct, xxhash64
from pyspark.sql.types import NumericType

from starmart.functions.columns import quoted
from starmart.llm.arrays import from_binaries, from_lists, row_numbers, to_binaries
from starmart.llm.logistic import fit_logistic, sample_labels, sigmoid, with_intercept
from starmart.llm.tasks import (
    Columns,
    id_column,
    map_chunks,
    chunked_udf,
    sum_over_partitions,
    text_bytes,
)
from starmart.llm.text_features import NUM_FEATURES, text_features
from starmart.runtime import pin

METADATA_COLUMNS = ("source", "lang", "n_chars")
SCORES_SCHEMA = (
    "text_score double, metadata_score double, score double, accepted boolean"
)

_METADATA_BUCKETS = 127
# Per-view settings, ordered as (text, metadata).
_FEATURE_DIMS = (NUM_FEATURES + 1, _METADATA_BUCKETS + 1)
_RIDGE_PENALTIES = (0.02, 3.0)
_CALIBRATION_FOLD = 4


@dataclass(frozen=True)
class ViewModel:
    """A view's coefficients, Platt calibration and number of pseudo-labels used in training."""

    coefficients: np.ndarray
    calibration: np.ndarray
    pseudo_labels: int = 0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log-odds of good quality."""
        return with_intercept(features @ self.coefficients) @ self.calibration


@dataclass(frozen=True)
class QualityModel:
    """The text and metadata view models, with the prior log-odds of good quality."""

    views: tuple[ViewModel, ViewModel]
    prior_logit: float
    metadata: tuple[str, ...]

    def scores(self, documents: DataFrame) -> Column:
        """Return a `SCORES_SCHEMA` struct for each row of ``documents``, with scores from 0 to 1.

        ``score`` combines the likelihood ratios of the two calibrated views, and ``accepted`` is
        true when it is at least 0.5. Null text is treated as empty, and null metadata as a regular
        value. Rows with equal text and metadata get equal scores, regardless of ids and other columns.
        """

        def score_chunk(chunk: pa.Table) -> Columns:
            features = _build_view_features(text_features(chunk["text"]), chunk)
            text_logits, metadata_logits = map(ViewModel.logits, self.views, features)
            combined_score = sigmoid(text_logits + metadata_logits - self.prior_logit)
            return {
                "text_score": sigmoid(text_logits),
                "metadata_score": sigmoid(metadata_logits),
                "score": combined_score,
                "accepted": combined_score >= 0.5,
            }

        buckets = _metadata_buckets(documents, self.metadata)
        return chunked_udf(
            score_chunk, SCORES_SCHEMA, text=text_bytes(), buckets=buckets
        )


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = METADATA_COLUMNS,
    exchanges: int = 3,
    min_confidence: float = 0.95,
    max_labelled: int = 20_000,
) -> QualityModel:
    """Co-train a model on ``documents`` and ``labels`` (``doc_id`` and ``quality``, 1 for good).

    At most ``max_labelled`` labels are used (see `sample_labels`), with a quarter held out for
    calibration; all other documents are unlabelled. In each of the ``exchanges`` rounds, a view
    pseudo-labels a document if either class has a probability of at least ``min_confidence``. The
    total weight of the unlabelled rows never exceeds that of the labelled rows. Labelled rows are
    deduplicated by id. With no labels or no documents, the model scores every row 0.5.
    """

    def extract_features(chunk: pa.Table) -> Columns:
        features = to_binaries(text_features(chunk["text"]), np.arange(len(chunk) + 1))
        return {
            "doc_id": chunk["doc_id"],
            "features": features,
            "buckets": chunk["buckets"],
        }

    input_df = documents.select(
        id_column(), text_bytes(), _metadata_buckets(documents, metadata_cols)
    )
    features_df = map_chunks(
        input_df, extract_features, "doc_id bigint, features binary, buckets array<int>"
    )
    sampled_labels = sample_labels(documents, labels, "quality", max_labelled)
    features_df = pin(features_df.join(sampled_labels, "doc_id", "left"))
    labelled = (
        features_df.dropna(subset="label")
        .groupBy("doc_id")
        .agg(F.min(struct("features", "buckets", "label")).alias("row"))
        .select("row.*", xxhash64("doc_id").alias("place"))
        .toArrow()
        .sort_by("place")
    )
    features = _load_view_features(labelled)
    y = labelled["label"].to_numpy()
    views = tuple(
        _fit_view(x, y, ridge)
        for x, ridge in zip(features, _RIDGE_PENALTIES, strict=True)
    )
    for _ in range(exchanges):
        num_unlabelled, view_stats = _exchange_pseudo_labels(
            features_df.filter("label IS NULL"), views, min_confidence
        )
        weight = min(1.0, len(y) / max(num_unlabelled, 1))
        views = tuple(
            replace(
                _fit_view(x, y, ridge, weight * hessian, weight * linear_term),
                pseudo_labels=count,
            )
            for x, ridge, (hessian, linear_term, count) in zip(
                features, _RIDGE_PENALTIES, view_stats, strict=True
            )
        )
    prior_logit = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    return QualityModel(views, prior_logit, tuple(metadata_cols))


def _metadata_buckets(documents: DataFrame, metadata_cols: Sequence[str]) -> Column:
    """Hash each metadata value into a bucket, first binning numeric values on a log2 scale."""
    buckets = []
    for name in metadata_cols:
        value = col(quoted(name))
        if isinstance(documents.schema[name].dataType, NumericType):
            value = rint(log2(F.abs(value.cast("double")) + 1))
        buckets.append(pmod(xxhash64(lit(name), value), _METADATA_BUCKETS))
    return array(*buckets).cast("array<int>").alias("buckets")


def _build_view_features(
    text_matrix: np.ndarray, batch: pa.Table | pa.RecordBatch
) -> list[np.ndarray]:
    buckets, offsets = from_lists(batch["buckets"])
    metadata_matrix = np.zeros((len(batch), _METADATA_BUCKETS))
    metadata_matrix[row_numbers(offsets), buckets] = 1
    return [with_intercept(text_matrix), with_intercept(metadata_matrix)]


def _load_view_features(batch: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return _build_view_features(
        from_binaries(batch["features"], np.float16)[0].reshape(-1, NUM_FEATURES), batch
    )


def _fit_view(
    features: np.ndarray,
    labels: np.ndarray,
    ridge: float,
    hessian: np.ndarray | float = 0.0,
    linear_term: np.ndarray | float = 0.0,
) -> ViewModel:
    """Fit a view on the training split and pseudo-label loss bound; calibrate on the holdout."""
    dim = features.shape[1]
    is_holdout = np.arange(len(labels)) % _CALIBRATION_FOLD == _CALIBRATION_FOLD - 1
    coefficients = fit_logistic(
        features[~is_holdout],
        labels[~is_holdout],
        ridge * np.eye(dim) + hessian,
        np.zeros(dim) + linear_term,
    )
    logits = with_intercept(features[is_holdout] @ coefficients)
    return ViewModel(
        coefficients,
        fit_logistic(logits, labels[is_holdout], np.eye(2), np.array([0.0, 1.0])),
    )


def _exchange_pseudo_labels(
    unlabelled_df: DataFrame, views: Sequence[ViewModel], min_confidence: float
) -> tuple[int, list[tuple[np.ndarray, np.ndarray, int]]]:
    """Aggregate each view's loss bound over the rows pseudo-labelled by the other view.

    Returns the total row count and a (Hessian, linear term, pseudo-label count) tuple per view.
    """
    sizes = [size for dim in _FEATURE_DIMS for size in (dim * dim, dim, 1)]

    def split_by_view(sums: np.ndarray) -> list[list[np.ndarray]]:
        slices = np.split(sums, np.cumsum(sizes))
        return [slices[:3], slices[3:6]]

    def accumulate_batch(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        features = _load_view_features(batch)
        sums[-1] += len(batch)
        for student_idx, (hessian, linear_term, count) in enumerate(
            split_by_view(sums)
        ):
            teacher_probs = sigmoid(
                views[1 - student_idx].logits(features[1 - student_idx])
            )
            is_confident = (
                np.maximum(teacher_probs, 1 - teacher_probs) >= min_confidence
            )
            examples = features[student_idx][is_confident]
            margin = np.abs(examples @ views[student_idx].coefficients) + 1e-9
            scaled = examples * np.sqrt(np.tanh(margin / 2) / (2 * margin))[:, None]
            hessian += (scaled.T @ scaled).ravel()
            linear_term += examples.T @ ((teacher_probs[is_confident] > 0.5) - 0.5)
            count += len(examples)

    sums = sum_over_partitions(
        unlabelled_df, accumulate_batch, sum(sizes) + 1, np.float64
    )
    return int(sums[-1]), [
        (hessian.reshape(len(linear_term), -1), linear_term, int(count[0]))
        for hessian, linear_term, count in split_by_view(sums)
    ]
