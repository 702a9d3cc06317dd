"""Fit small logistic regression models on a bounded sample of labelled documents."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from starmart.llm.tasks import id_column
from starmart.runtime import pin

_MAX_STEPS = 50


def sample_labels(
    documents: DataFrame, labels: DataFrame, label_column: str, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` (``doc_id``, ``label``) rows by id hash, with a broadcast hint.

    Null ids, null labels and labels with no document are dropped. Duplicates are averaged per id.
    """
    label = (col(label_column).cast("double") > 0).cast("double").alias("label")
    mean_labels = (
        labels.select(id_column(), label).dropna().groupBy("doc_id").avg("label")
    )
    matched_labels = mean_labels.toDF("doc_id", "label").join(
        documents.select(id_column()).distinct(), "doc_id"
    )
    return broadcast(
        pin(matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_size))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def with_intercept(features: np.ndarray) -> np.ndarray:
    """Prepend an intercept column of ones to the features."""
    return np.column_stack([np.ones(len(features)), features])


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    precision: np.ndarray,
    information_vector: np.ndarray,
) -> np.ndarray:
    """Fit ``b`` to minimize the log loss plus ``b @ precision @ b / 2 - information_vector @ b``.

    The penalty is a Gaussian prior in information form. With no rows, the prior mean is returned.
    """

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        penalty = (
            coefficients @ precision @ coefficients / 2
            - information_vector @ coefficients
        )
        return np.logaddexp(0, logits).sum() - labels @ logits + penalty

    coefficients = np.linalg.solve(precision, information_vector)
    for _ in range(_MAX_STEPS):
        probs = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (probs - labels)
            + precision @ coefficients
            - information_vector
        )
        weighted_features = features * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            weighted_features.T @ weighted_features + precision, gradient
        )
        if step @ gradient < 1e-6:
            break
        current_loss = compute_loss(coefficients)
        while compute_loss(coefficients - step) > current_loss:
            step /= 2
        coefficients = coefficients - step
    return coefficients
