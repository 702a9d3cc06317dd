"""Run one of the corpus queries over a folder of tables, and write its result as Parquet."""

import argparse

from starmart.llm import queries
from starmart.runtime import build_session

_QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.language_model_scores,
        queries.similar_documents,
        queries.repeated_passages,
        queries.benchmark_contamination,
        queries.nearest_embeddings,
        queries.source_mix,
        queries.stored_tokens,
    )
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(prog="starmart.llm", description=__doc__)
    parser.add_argument("query", choices=_QUERIES)
    parser.add_argument("data_dir", help="the folder of Parquet tables")
    parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args()
    _QUERIES[options.query](build_session(), options.data_dir).write.parquet(
        options.output
    )
