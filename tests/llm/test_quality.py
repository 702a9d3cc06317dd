import random

import numpy as np
import pytest

from starmart.llm.logistic import fit_logistic, sample_labels, sigmoid, with_intercept
from starmart.llm.quality import train_quality
from tests.frames import create_df, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, make_sentences, with_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int"


def make_document(doc_id, source, separator=None):
    """Build a document row, optionally replacing spaces with `separator` to simulate low-quality text."""
    text = make_sentences(doc_id, 40 + doc_id % 50).replace(" ", separator or " ")
    return (doc_id, text, "xx", source, 300)


def scores(model, df):
    scored_df = df.select("doc_id", model.scores(df).alias("by")).select(
        "doc_id", "by.*"
    )
    return scored_df.orderBy("doc_id").collect()


def test_logistic_regression_recovers_true_coefficients():
    rng = np.random.default_rng(1)
    coefficients = np.array([-1.0, 2.0, 0.5])
    features = with_intercept(rng.normal(size=(20_000, 2)))
    labels = (rng.random(20_000) < sigmoid(features @ coefficients)).astype(float)
    assert fit_logistic(features, labels, np.eye(3), np.zeros(3)) == pytest.approx(
        coefficients, abs=0.08
    )


def test_uninformative_metadata_does_not_reduce_held_out_accuracy(spark):
    rng = random.Random(1)
    separators = rng.choices([None, " | ", "$$$ ", "!! "], [17, 1, 1, 1], k=1200)
    df = create_df(
        DOCUMENTS_SCHEMA,
        [make_document(n, f"s{rng.randrange(9)}", s) for n, s in enumerate(separators)],
    )
    labels_df = create_df(
        LABELS_SCHEMA,
        [(doc_id, int(separators[doc_id] is None)) for doc_id in range(400)],
    )
    held_out_rows = scores(train_quality(df, labels_df), df)[400:]
    assert [row.accepted for row in held_out_rows] == [
        separator is None for separator in separators[400:]
    ]
    assert np.mean([row.metadata_score for row in held_out_rows]) == pytest.approx(
        0.85, abs=0.06
    )


def test_co_training_extends_metadata_view_to_unlabeled_sources(spark):
    sources = ["press", "farm"] * 100 + ["new press", "new farm"] * 300
    df = create_df(
        DOCUMENTS_SCHEMA,
        [make_document(n, s, " | " * ("farm" in s)) for n, s in enumerate(sources)],
    )
    labels_df = create_df(
        LABELS_SCHEMA,
        [(doc_id, int(sources[doc_id] == "press")) for doc_id in range(200)],
    )
    baseline_model, co_trained_model = (
        train_quality(df, labels_df, exchanges=rounds) for rounds in (0, 2)
    )
    assert all(
        abs(row.metadata_score - 0.5) < 0.3 for row in scores(baseline_model, df)[-2:]
    )
    press_score, farm_score = (
        row.metadata_score for row in scores(co_trained_model, df)[-2:]
    )
    assert press_score > 0.9 and farm_score < 0.1
    assert all(view.pseudo_labels > 0 for view in co_trained_model.views)


def test_label_sample_is_bounded_with_one_row_per_matching_document(spark):
    df = create_df(
        DOCUMENTS_SCHEMA, [make_document(doc_id, "a") for doc_id in (1, 1, 2, 3, 4)]
    )
    labels_df = create_df(
        LABELS_SCHEMA, [(1, 1), (1, 0), (2, None), (None, 1), (3, 1), (4, 0), (9, 1)]
    )
    assert collect_sorted_rows(sample_labels(df, labels_df, "quality", 9)) == [
        (1, 0.5),
        (3, 1.0),
        (4, 0.0),
    ]
    assert sample_labels(df, labels_df, "quality", 2).count() == 2


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    edge_cases = [
        (n, text, None, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, make_sentences(1, 90_000)])
    ]
    df = create_df(
        DOCUMENTS_SCHEMA, [(None, "a", "xx", "s", -1), *edge_cases, edge_cases[-1]]
    )
    df = with_conflicting_columns(
        df, "label", "quality", "features", "buckets", "score"
    )
    labels_df = with_conflicting_columns(
        create_df(LABELS_SCHEMA, [(0, 0), (1, 0), (7, 1), (7, 1)]), "text"
    )
    results = scores(train_quality(df, labels_df, exchanges=1), df)
    assert len(results) == 10 and results[-1] == results[-2]
    assert all(0 <= row.score <= 1 for row in results)
    untrained_model = train_quality(df.limit(0), labels_df.limit(0), exchanges=1)
    assert {(row.score, row.accepted) for row in scores(untrained_model, df)} == {
        (0.5, True)
    }
    assert scores(untrained_model, df.limit(0)) == []
