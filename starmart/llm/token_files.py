"""Store tokenized documents as ORC files that a trainer can read by stripe or by document id.

The files contain ``doc_id`` and ``ids``, sorted by ascending ``doc_id`` or by custom sort keys,
both within each file and across files in path order. ORC stores both columns and the list lengths
with integer run-length encoding. Each row group has its min and max ``doc_id`` in the row index,
and a Bloom filter on ``doc_id``.
"""

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs, orc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    format_string,
    input_file_block_start,
    input_file_name,
    isnull,
    lit,
    raise_error,
    regexp_extract,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from starmart.llm.arrays import from_lists, to_lists, as_contiguous_array
from starmart.llm.encoding import Encoder
from starmart.llm.tasks import (
    Columns,
    id_column,
    map_chunks,
    make_table_builder,
    text_bytes,
)
from starmart.operators.ordered import row_number, lag, running_sum, sliced_window
from starmart.runtime import pin, pin_and_observe

SCHEMA = "doc_id bigint, ids array<int>"

_PORTION_BYTES = 8 << 20
_BROADCAST_SPLITS = 1 << 20


def tokenize(
    documents: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's integer ``keys`` and the token ``ids`` of its full ``text``.

    ``eos_token_id`` is appended to every document. ``tokenizer_path`` is read on the driver, so
    executors do not need a copy of the file.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def encode(chunk: pa.Table) -> Columns:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        ids_with_eos = [
            to_lists(
                np.insert(ids, offsets[1:], eos_token_id),
                offsets + np.arange(len(offsets)),
            )
            for ids, offsets in broadcast_state.value["encoder"].encode(
                as_contiguous_array(chunk["text"])
            )
        ]
        return {
            **{key: chunk[key] for key in keys},
            "ids": pa.chunked_array(ids_with_eos),
        }

    schema = "".join(f"{key} bigint, " for key in keys) + "ids array<int>"
    input_df = documents.select(*map(id_column, keys), text_bytes())
    return map_chunks(input_df, encode, schema, _PORTION_BYTES)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_token_id: int,
    stripe_bytes: int = 4 << 20,
    rows_per_index_entry: int = 1000,
    false_positive_rate: float = 0.01,
    order_by: Sequence[str] = (),
) -> None:
    """Tokenize ``doc_id`` and ``text`` into a new ``folder``; other columns are ignored.

    A null or empty text is just ``end_id``, and no text is cut. Every row is written: null ids come
    first, and rows that share an id follow each other. An empty table gives a readable folder
    without rows. Files appear through Spark's commit protocol, so a lost executor leaves none half
    written. Texts are shuffled by id unless their files already divide them that way.

    ``order_by`` names integer columns that decide the order before ``doc_id`` does, such as a
    document's place in a mix. They are not stored.
    """
    keys = ["shard", *order_by, "doc_id"]
    tokens_df = tokenize(
        _assign_shards(documents, order_by), tokenizer_path, eos_token_id, keys
    )
    formatted_df = tokens_df.withColumn("shard", format_string("%08d", "shard"))
    options = {
        "compression": "zstd",
        "orc.compression.zstd.level": 1,
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 256,
        "orc.row.index.stride": rows_per_index_entry,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": false_positive_rate,
    }
    sorted_df = formatted_df.sortWithinPartitions(*keys, "ids")
    sorted_df.write.options(**options).orc(folder, partitionBy="shard")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read the tokenized documents, optionally filtered to ``doc_ids``.

    Spark splits large files at stripe boundaries and reads them in parallel. Filters on ``doc_id``
    are pushed down, so the reader skips stripes and row groups using statistics and Bloom filters.
    """
    tokens_df = spark.read.schema(SCHEMA).orc(folder, recursiveFileLookup=True)
    return (
        tokens_df
        if doc_ids is None
        else tokens_df.filter(col("doc_id").isin(list(doc_ids)))
    )


def token_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Build a manifest with each document's offset in the global token stream and its checksum.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the CRC-32 of the ids as
    little-endian 32-bit integers. Stripes are distributed across tasks and read with Arrow, as a
    trainer would read them, so ``folder`` must be on a file system that Arrow supports.
    """
    schema = "doc_id bigint, n_tokens bigint, ids_crc32 bigint, file int, stripe int, row int"
    build_table = make_table_builder(schema)

    def count_stripes(paths: pa.Array) -> pa.Array:
        counts = []
        for path in paths.to_pylist():
            with _open_input_file(path) as file:
                counts.append(orc.ORCFile(file).nstripes)
        return pa.array(counts, pa.int32())

    def summarize_stripes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for stripe_info in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open_input_file(stripe_info["path"]) as file:
                rows = orc.ORCFile(file).read_stripe(stripe_info["stripe"])
            ids, offsets = from_lists(rows["ids"])
            summary = {
                "doc_id": rows["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids_crc32": [
                    zlib.crc32(ids[a:b].astype("<u4")) for a, b in pairwise(offsets)
                ],
                "row": np.arange(len(rows)),
                **{
                    name: np.full(len(rows), stripe_info[name])
                    for name in ("file", "stripe")
                },
            }
            yield from build_table(summary).to_batches()

    stripes_df = (
        spark.read.format("binaryFile")
        .load(folder, recursiveFileLookup=True)
        .select("path", arrow_udf(count_stripes, "int")("path").alias("count"))
        .withColumn("stripe", explode(sequence(lit(0), "count")))
        .filter("stripe < count")
        .withColumn(
            "file", regexp_extract("path", r"shard=(\d+)/[^/]*$", 1).cast("int")
        )
        .repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "file", "stripe"
        )
    )
    summaries_df = pin(stripes_df.mapInArrow(summarize_stripes, schema))
    offsets_df = sliced_window(
        summaries_df, [], ["file", "stripe", "row"], stop=running_sum("n_tokens")
    )
    start = (col("stop") - col("n_tokens")).alias("start")
    return offsets_df.select("doc_id", start, "n_tokens", "ids_crc32")


def _assign_shards(documents: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Assign each row a ``shard`` number. A shard is a sort key range within a single partition."""
    if (
        not order_by
        and (sharded_df := _try_shard_by_input_splits(documents)) is not None
    ):
        return sharded_df
    input_df = documents.select(*map(id_column, order_by), id_column(), text_bytes())
    partitioned_df = input_df.repartitionByRange(*order_by, "doc_id", xxhash64("text"))
    return partitioned_df.withColumn("shard", spark_partition_id())


def _try_shard_by_input_splits(documents: DataFrame) -> DataFrame | None:
    """Use the input splits as shards if a scan finds their id ranges disjoint, or return None."""
    file_name = input_file_name()
    split_id = when(
        file_name != "", xxhash64(file_name, input_file_block_start())
    ).alias("split")
    input_df = documents.select(
        id_column(), text_bytes(), spark_partition_id().alias("task")
    )
    try:
        doc_splits_df = input_df.select("doc_id", col("task").alias("reader"), split_id)
    except AnalysisException:
        # Spark cannot resolve the input file name for rows produced by a join.
        return None
    id_ranges_df = doc_splits_df.groupBy("reader", "split").agg(
        F.min("doc_id").alias("low"),
        F.max("doc_id").alias("high"),
        bool_or(isnull("doc_id")).alias("has_null"),
    )
    shards_df, metrics = pin_and_observe(
        sliced_window(
            id_ranges_df, [], ["low", "reader"], shard=row_number(), before=lag("high")
        ),
        count=count("*"),
        unfit=count_if(expr("split IS NULL OR has_null OR before >= low")),
    )
    if metrics["unfit"] or metrics["count"] > _BROADCAST_SPLITS:
        return None
    join_condition = expr("task = reader AND doc_id BETWEEN low AND high")
    shard = coalesce("shard", raise_error("the documents changed between two reads"))
    return input_df.join(broadcast(shards_df), join_condition, "left").withColumn(
        "shard", shard
    )


def _open_input_file(hadoop_path: str) -> pa.NativeFile:
    filesystem, path = fs.FileSystem.from_uri(
        re.sub("^s3a:", "s3:", quote(hadoop_path, safe="/:@"))
    )
    return filesystem.open_input_file(path)
