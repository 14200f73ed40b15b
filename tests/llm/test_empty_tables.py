"""Every corpus query answers empty tables with an empty result."""

import pytest

from tabclass.llm import queries

QUERIES = [
    queries.license_notices, queries.token_digests, queries.benchmark_overlap, queries.page_texts, queries.similar_documents,
    queries.quality_verdicts, queries.unigram_token_counts, queries.domain_scores, queries.repeated_lines, queries.language_predictions,
]


@pytest.fixture(scope="module")
def empty(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "benchmark", "pages", "labels"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_give_no_rows(spark, empty, query):
    assert query(spark, empty).count() == 0
