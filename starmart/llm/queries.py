"""Queries that run the corpus operators with production settings, given ``(spark, data_dir)``.

``data_dir`` holds the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings`` and
``pages``. When an operator returns texts, spans or files, its query reduces them to digests.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from starmart.llm.decontamination import find_contamination
from starmart.llm.html_text import extract_main_text
from starmart.llm.jaccard import SimilarityConfig, cluster_near_duplicates
from starmart.llm.lm_scoring import score_texts
from starmart.llm.mixing import schedule_sources
from starmart.llm.quality import train_quality
from starmart.llm.repeats import remove_duplicate_substrings
from starmart.llm.token_files import token_manifest, write_token_files
from starmart.llm.top_k import quantize, top_inner_products
from starmart.llm.toxicity import train_toxicity
from starmart.runtime import scratch_folder
from starmart.sources.storage import Storage

TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def fold() -> Column:
    """Hash ``doc_id`` into one of five folds."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's 13-gram benchmark overlap: words covered and items matched."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to ORC files and return the manifest."""
    return store_and_list_tokens(read_table(spark, data_dir, "documents"))


def store_and_list_tokens(
    documents: DataFrame, output_dir: str | None = None, order_by: Sequence[str] = ()
) -> DataFrame:
    """Write token files using the `TOKENIZER` in ``$TOKENIZER_DIR`` and return their manifest.

    Without ``output_dir``, files go to shared scratch space and are deleted on application exit.
    Documents are sorted by the ``order_by`` columns, if any, and then by id.
    """
    spark = documents.sparkSession
    target_dir = output_dir or scratch_folder(spark, "tokens")
    tokenizer_path = f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER}"
    write_token_files(documents, target_dir, tokenizer_path, END_ID, order_by=order_by)
    if not output_dir:
        Storage(spark, target_dir).remove_at_exit()
    return token_manifest(spark, target_dir)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a block and slot in a mix that downweights oversized sources."""
    return schedule_sources(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a language model trained with fold 1 held out."""
    return score_texts(read_table(spark, data_dir, "documents"), held_out=fold() == 1)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text, metadata and combined quality scores for each document."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality(documents, read_table(spark, data_dir, "labels"))
    return documents.select("doc_id", model.scores(documents).alias("by")).select(
        "doc_id", "by.*"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(3, 0.9)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with the fold 0 labels held out."""
    documents = read_table(spark, data_dir, "documents")
    model = train_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(fold() != 0)
    )
    return documents.select("doc_id", model.scores().alias("found")).select(
        "doc_id",
        (fold() == 0).alias("held_out"),
        "found.score",
        (col("found.score") >= 0.5).cast("int").alias("predicted"),
        "found.abuse",
        "found.quotation",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing duplicate substrings of at least 200 bytes."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner products for every 20th embedding, with vectors quantized to 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text().alias("text")
    )
    return pages.withColumn("n_chars", length("text").cast("bigint"))
