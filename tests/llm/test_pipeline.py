"""Tests for the pipeline on a synthetic corpus with documents for each filter stage to drop."""

import pytest

import corpus_pipeline
from tests.llm.texts import (
    make_documents_df,
    normalize_rows,
    write_corpus,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import collect_sorted_rows

CLEAN_DOCS = [(n, generate_text(n, 400)) for n in range(60)]
LOW_QUALITY_DOCS = [
    (n, " ".join(f"{word}$$$" for word in generate_text(n, 200).split()))
    for n in range(60, 90)
]
LONG_TEXT = generate_text("original", 6000)
BENCHMARK_QUESTION = generate_text("question", 15)
INJECTED_DOCS = [
    (100, LONG_TEXT),
    (101, CLEAN_DOCS[7][1] + "\n"),
    (102, LONG_TEXT + " w1"),
]
INJECTED_DOCS += [
    (103, f"{generate_text(103, 200)} {BENCHMARK_QUESTION} {generate_text(-103, 200)}")
]
DROPPED_IDS_BY_STAGE = {
    "quality_classifier": {n for n, _ in LOW_QUALITY_DOCS},
    "exact_dedup": {7},
    "simhash_near_dedup": {102},
    "benchmark_decontamination": {103},
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    labels = [(n, 1) for n, _ in CLEAN_DOCS[:50]] + [
        (n, 0) for n, _ in LOW_QUALITY_DOCS[:20]
    ]
    tables = {
        "documents": CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS,
        "labels": labels,
        "benchmark": [(1, BENCHMARK_QUESTION)],
    }
    return write_corpus(tmp_path_factory.mktemp("planted"), **tables)


def test_pipeline_packs_exactly_the_clean_documents(spark, corpus_dir):
    pieces = corpus_pipeline.run_pipeline(spark, corpus_dir).collect()
    expected_ids = {n for n, _ in CLEAN_DOCS + INJECTED_DOCS} - set.union(
        *DROPPED_IDS_BY_STAGE.values()
    )
    assert {piece.doc_id for piece in pieces} == expected_ids
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_drops_expected_documents_and_handles_edge_cases(
    spark, corpus_dir, name, stage
):
    injected_rows = [
        row for row in INJECTED_DOCS if row[0] != 101 or name == "exact_dedup"
    ]
    docs = make_documents_df(
        spark,
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            *injected_rows,
            CLEAN_DOCS[0],
            *make_edge_case_rows(),
        ],
    )
    filtered_docs = stage(spark, docs, corpus_dir)
    input_rows = collect_sorted_rows(docs)
    output_rows = collect_sorted_rows(filtered_docs)

    assert filtered_docs.dtypes == docs.dtypes
    assert set(output_rows) <= set(input_rows)
    dropped_ids = {row[0] for row in set(input_rows) - set(output_rows)}
    assert dropped_ids - set(range(900, 1000)) == {None, *DROPPED_IDS_BY_STAGE[name]}
    assert [row[0] for row in output_rows].count(0) == (
        2 if name == "quality_classifier" else 1
    )
    blank_duplicate_ids = {"exact_dedup": {900, 901}, "simhash_near_dedup": {901, 902}}
    assert name == "quality_classifier" or dropped_ids & set(
        range(900, 1000)
    ) == blank_duplicate_ids.get(name, set())


def test_packing_handles_edge_case_and_duplicate_rows(spark, corpus_dir):
    rows = [(1, ""), (1, ""), *make_edge_case_rows()]
    pieces = corpus_pipeline.pack_sequences(
        spark, make_documents_df(spark, rows), corpus_dir
    )
    assert collect_sorted_rows(pieces.filter("start = 0"), "doc_id") == [
        (n,) for n, _ in normalize_rows(rows)
    ]


def test_pipeline_returns_no_rows_for_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path)).collect() == []
