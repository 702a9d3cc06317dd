import corpus_pipeline
from starmart.llm.mixing import schedule_sources
from starmart.runtime import spool
from tests.frames import create_df, collect_sorted_rows
from tests.llm.texts import make_random_text, make_sentences, with_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
MIX_POSITION_FIELDS = [("mix_slot", "bigint"), ("mix_start", "bigint")]
BENCHMARK_TEXT = make_sentences(999, 30)


def write_tables(data_dir, docs_df, labels):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_df("doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df("item_id int, text string", [(1, BENCHMARK_TEXT)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def ids(df):
    return {doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")}


def test_each_stage_drops_expected_documents(spark, tmp_path):
    texts = [make_sentences(seed, 200) for seed in range(300)]
    # Add synthetic low-quality text, an exact duplicate, a near-duplicate and a benchmark leak.
    texts += [make_random_text(seed, 200).replace(" ", " ### ") for seed in range(40)]
    texts += [
        texts[0],
        texts[1] + " Bado.",
        f"{make_sentences(500, 170)} {BENCHMARK_TEXT}",
    ]
    sources = ["big"] * 2 + list("abc")
    rows = [(i, text, "xx", sources[i % 5], len(text)) for i, text in enumerate(texts)]
    docs_df = with_conflicting_columns(
        create_df(DOCUMENTS_SCHEMA, rows), "row", "spans", "score", "slot", "ids"
    )
    write_tables(
        tmp_path, docs_df, [(doc_id, int(doc_id < 300)) for doc_id in range(0, 340, 2)]
    )

    dropped_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = spool(stage(spark, docs_df, str(tmp_path)))
        assert output_df.dtypes == docs_df.dtypes + (
            MIX_POSITION_FIELDS if name == "mixing" else []
        )
        dropped_ids.append(ids(docs_df) - ids(output_df))
        docs_df = output_df
    assert dropped_ids[:3] == [set(range(300, 340)), {340, 341}, {342}]
    assert {sources[doc_id % 5] for doc_id in dropped_ids[3]} == {"big"}
    assert ids(corpus_pipeline.write_tokens(spark, docs_df, str(tmp_path))) == ids(
        docs_df
    )


def test_token_files_preserve_mixing_order(spark, tmp_path, as_if_large):
    docs_df = create_df(
        DOCUMENTS_SCHEMA,
        [(i, make_sentences(i, 200), "xx", "abc"[i // 40], 0) for i in range(120)],
    )
    mixed_df = spool(
        corpus_pipeline.mix_sources(spark, docs_df, str(tmp_path))
    ).repartition(3)
    manifest_df = corpus_pipeline.write_tokens(spark, mixed_df, str(tmp_path))
    written_ids = [
        doc_id for _, doc_id in collect_sorted_rows(manifest_df, "start", "doc_id")
    ]
    scheduled_rows = collect_sorted_rows(
        schedule_sources(docs_df).filter("in_mix"), "slot", "start", "doc_id"
    )
    assert written_ids == [doc_id for _, _, doc_id in scheduled_rows]
    assert {doc_id // 40 for doc_id in written_ids[:30]} == {0, 1, 2}


def test_handles_null_and_duplicate_rows(spark, tmp_path):
    rows = [(None,) * 5, (1, "", None, "s", 0), *[(2, "a b", "xx", None, 3)] * 2]
    write_tables(tmp_path, create_df(DOCUMENTS_SCHEMA, rows), [])
    manifest_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_sorted_rows(manifest_df, "doc_id", "start", "n_tokens") == [
        (1, 4, 1),
        (2, 1, 3),
        (None, 0, 1),
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_tables(tmp_path, create_df(DOCUMENTS_SCHEMA, []), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
