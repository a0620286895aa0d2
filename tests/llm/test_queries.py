"""Tests for the corpus queries against their reference SQL and on empty tables."""

import pytest

from tests.llm.texts import (
    assert_query_matches_sql,
    write_corpus,
    make_edge_case_rows,
    generate_text,
)
from tollbook.llm import queries

QUERIES_WITH_SQL = [
    queries.benchmark_overlap,
    queries.exact_duplicate_groups,
    queries.repeated_passages,
]
QUERIES_WITHOUT_SQL = [
    queries.training_shards,
    queries.license_findings,
    queries.document_quality,
    queries.near_duplicate_groups,
    queries.packed_pieces,
    queries.document_toxicity,
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    passage = generate_text("quoted", 50)
    docs = [
        (1, passage),
        (2, f" {passage}\n"),
        (3, f"Before:\n{passage}  after"),
        *make_edge_case_rows(),
    ]
    items = [
        (10, passage.upper()),
        (9, " ".join(passage.split()[:3])),
        (7, None),
        (6, "two words"),
    ]
    return write_corpus(tmp_path_factory.mktemp("odd"), documents=docs, benchmark=items)


@pytest.mark.parametrize("corpus", ["odd_dir", "sample_dir"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, query, corpus):
    assert_query_matches_sql(spark, query, request.getfixturevalue(corpus))


@pytest.mark.parametrize("query", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_corpus(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
