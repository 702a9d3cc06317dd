import os
import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from starmart.llm.token_files import (
    read_token_files,
    token_manifest,
    tokenize,
    write_token_files,
)
from tests.frames import create_df, collect_sorted_rows, settings
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)


def get_tokenizer_path(name="word_bpe_49k.json"):
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def encode_texts(texts, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def count_scanned_rows(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_whole_text_encoding(spark, name):
    rng = random.Random(2)
    fragments = [
        *"aBz.,!'s|<>19 \t\n\x0b\x01\x1c\x85 ́ΣİéÉßÿ×Å字😀",
        "<|endoftext|>",
        "'ll",
        " the",
    ]
    noise = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *noise,
        "<|ENDOFTEXT|>",
        make_random_text(1, 30_000),
        "x" * 5000,
    ]
    results = collect_sorted_rows(
        tokenize(make_documents_df(texts).repartition(20), get_tokenizer_path(name), 1)
    )
    assert [ids for _, ids in results] == encode_texts(texts, get_tokenizer_path(name))


def test_writes_all_rows_sorted_by_doc_id(spark, tmp_path, as_if_large):
    texts = [*EDGE_CASE_TEXTS, *(make_random_text(seed, seed) for seed in range(100))]
    rows = [(None, "no id"), (-3, "twice"), (-3, "twice"), *enumerate(texts)]
    shuffled_df = create_df(
        "doc_id bigint, text string", random.Random(1).sample(rows, len(rows))
    )
    output_dir = str(tmp_path / "all tokens")
    write_token_files(
        with_conflicting_columns(shuffled_df, "ids", "start"),
        output_dir,
        get_tokenizer_path(),
        1,
    )

    token_ids = encode_texts([text for _, text in rows], get_tokenizer_path())
    files = sorted(Path(output_dir).rglob("*.orc"))
    assert len(files) > 1
    assert [
        row["ids"] for file in files for row in orc.read_table(file).to_pylist()
    ] == token_ids
    offsets = accumulate(map(len, token_ids), initial=0)
    manifest = token_manifest(spark, output_dir).orderBy("start").collect()
    assert manifest == [
        (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, _), offset, ids in zip(rows, offsets, token_ids)
    ]


@pytest.mark.parametrize("layout", ["ordered", "overlapping", "shuffled", "joined"])
def test_shuffles_stored_documents_only_when_required(spark, tmp_path, layout):
    (tmp_path / "in").mkdir()
    for name, start in zip("bca", (0, 10, 20), strict=True):
        doc_ids = (
            range(start // 10, 30, 3)
            if layout == "overlapping"
            else range(start, start + 10)
        )
        table = pa.table(
            {
                "doc_id": doc_ids[::-1],
                "text": [make_random_text(n, n) for n in doc_ids[::-1]],
            }
        )
        pq.write_table(table, tmp_path / f"in/{name}.parquet")
    source_df = spark.read.parquet(str(tmp_path / "in"))
    output_dir = tmp_path / "out"
    derived_dfs = {
        "shuffled": source_df.repartition(4),
        "joined": source_df.join(source_df, "doc_id", "semi"),
    }
    write_token_files(
        derived_dfs.get(layout, source_df), str(output_dir), get_tokenizer_path(), 1
    )

    token_ids_per_file = [
        orc.read_table(file)["ids"].to_pylist()
        for file in sorted(output_dir.rglob("*.orc"))
    ]
    expected = encode_texts(
        [make_random_text(n, n) for n in range(30)], get_tokenizer_path()
    )
    assert sum(token_ids_per_file, []) == expected
    assert len(token_ids_per_file) == (3 if layout == "ordered" else 1)
    offsets = accumulate(map(len, expected[:-1]), initial=0)
    assert collect_sorted_rows(
        token_manifest(spark, str(output_dir)), "doc_id", "start"
    ) == list(enumerate(offsets))


def test_stripes_are_read_in_parallel_and_pruned_by_doc_id(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    df = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "sha1(string(id)) AS text"
    )
    options = {"stripe_bytes": 100_000, "rows_per_index_entry": 1000}
    write_token_files(df.coalesce(1), output_dir, get_tokenizer_path(), 1, **options)
    files = list(Path(output_dir).rglob("*.orc"))
    assert sum(orc.ORCFile(file).nstripes for file in files) > len(files)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        partition_ids_df = (
            read_token_files(spark, output_dir)
            .selectExpr("spark_partition_id()")
            .distinct()
        )
        assert partition_ids_df.count() > len(files)
    assert collect_sorted_rows(
        read_token_files(spark, output_dir, [12_346]), "doc_id"
    ) == [(12_346,)]
    assert 0 < count_scanned_rows(read_token_files(spark, output_dir, [12_346])) <= 1000
    # This odd ID is absent but within a row group's min/max range, so only the Bloom filter can prune the group.
    assert count_scanned_rows(read_token_files(spark, output_dir, [12_347])) == 0


def test_empty_input_writes_readable_files(spark, tmp_path):
    write_token_files(
        make_documents_df([]), str(tmp_path / "none"), get_tokenizer_path(), 1
    )
    assert token_manifest(spark, str(tmp_path / "none")).collect() == []
