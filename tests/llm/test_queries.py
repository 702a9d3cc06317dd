"""Validate corpus queries on the supplied tables against SQL, plain Python or held-out labels."""

import hashlib
import html
import re
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from starmart.llm import queries, sql
from tests.comparison import assert_matches_sql
from tests.frames import collect_sorted_rows
from tests.llm.test_repeats import brute_force_repeats
from tests.llm.test_token_files import encode_texts, get_tokenizer_path
from tests.llm.texts import collect_by_id


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def read_column_by_id(folder, table_name, column):
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(
        sorted(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))
    )


def assign_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
        (queries.similar_documents, sql.SIMILAR_DOCUMENTS),
        (queries.nearest_embeddings, sql.NEAREST_EMBEDDINGS),
    ],
    ids=["contamination", "similarity", "embeddings"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    assert_matches_sql(query.__name__, query(spark, folder), statement, folder)


def test_stored_tokens(spark, folder):
    texts = read_column_by_id(folder, "documents", "text")
    token_ids = encode_texts(texts.values(), get_tokenizer_path())
    offsets = accumulate(map(len, token_ids), initial=0)
    checksums = (zlib.crc32(np.array(ids, "<u4")) for ids in token_ids)
    expected = list(zip(texts, offsets, map(len, token_ids), checksums))
    assert collect_sorted_rows(queries.stored_tokens(spark, folder)) == expected


def test_repeated_passages(spark, data_root):
    folder = str(data_root / "sf0.001")
    texts = read_column_by_id(folder, "documents", "text")
    assert collect_sorted_rows(queries.repeated_passages(spark, folder)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, kept_bytes) in zip(
            texts, brute_force_repeats(texts.values(), 200), strict=True
        )
    ]


def test_source_mix(spark, folder):
    results = collect_by_id(queries.source_mix(spark, folder))
    assert results.keys() == read_column_by_id(folder, "documents", "text").keys()
    assert all(row.release <= row.slot < row.deadline for row in results.values())


def test_language_model_scores(spark, folder):
    results = collect_by_id(queries.language_model_scores(spark, folder))
    assert all(
        row.held_out == (assign_fold(doc_id) == 1) for doc_id, row in results.items()
    )
    assert (
        np.median([row.bits_per_byte for row in results.values() if row.held_out]) < 2.5
    )


def test_quality_scores(spark, folder):
    results = collect_by_id(queries.quality_scores(spark, folder))
    labels = read_column_by_id(folder, "labels", "quality")
    assert (
        np.mean([results[doc_id].accepted == label for doc_id, label in labels.items()])
        > 0.97
    )


def test_toxicity_scores(spark, folder):
    results = collect_by_id(queries.toxicity_scores(spark, folder))
    assert all(
        row.held_out == (assign_fold(doc_id) == 0) for doc_id, row in results.items()
    )
    labels = read_column_by_id(folder, "labels", "toxic").items()
    assert (
        np.mean(
            [
                results[doc_id].predicted == label
                for doc_id, label in labels
                if assign_fold(doc_id) == 0
            ]
        )
        > 0.95
    )


def test_page_texts(spark, folder):
    results = collect_by_id(queries.page_texts(spark, folder), "page_id")
    for page_id, page in read_column_by_id(folder, "pages", "html").items():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (results[page_id].text, results[page_id].n_chars) == (text, len(text))
