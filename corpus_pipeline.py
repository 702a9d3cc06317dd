"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last return rows of ``documents`` with their columns unchanged; mixing adds each
document's position in the mix, which determines its order in the token files. See the operators'
docstrings for how null, empty and duplicate rows are handled. Other columns pass through, and an
empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from starmart.llm.decontamination import find_contamination
from starmart.llm.jaccard import drop_near_duplicates
from starmart.llm.mixing import MIX_ORDER, apply_mix_schedule, schedule_sources
from starmart.llm.quality import train_quality
from starmart.llm.queries import read_table, store_and_list_tokens
from starmart.runtime import spool


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier co-trained on ``docs`` and ``labels``."""
    model = train_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.scores(docs)["accepted"])


def keep_one_of_each_kind(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest id in each cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 on five-word shingles.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with ``benchmark`` passages."""
    packed_docs = docs.select("text", struct("*").alias("row"))
    flagged_docs = find_contamination(
        packed_docs, read_table(spark, sf_dir, "benchmark")
    )
    return flagged_docs.filter("NOT contaminated").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, downsampling overrepresented ones to their target weights."""
    return apply_mix_schedule(docs, schedule_sources(docs), with_places=True)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token ids to ORC files and return each document's position and checksum.

    The files are sorted in mix order, or by document id if the documents were not mixed.
    """
    return store_and_list_tokens(
        docs, folder, [name for name in MIX_ORDER if name in docs.columns]
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_kind),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(
    spark: SparkSession, sf_dir: str, tokens_folder: str | None = None
) -> DataFrame:
    """Run `STAGES` on ``documents``, materializing each stage's output as Parquet.

    Token files persist after the application exits only if ``tokens_folder`` is a new directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        options = {"folder": tokens_folder} if stage is write_tokens else {}
        docs = spool(stage(spark, docs, sf_dir, **options))
    return docs
