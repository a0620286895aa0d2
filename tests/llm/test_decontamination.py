"""Tests for the FM-index and benchmark contamination search against brute-force scans."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    make_documents_df,
    normalize_rows,
    make_edge_case_rows,
    plain_words,
    generate_text,
)
from tests.support.compare import collect_sorted_rows
from tollbook.llm.decontamination import find_contamination, remove_contamination
from tollbook.llm.fm_index import NO_SYMBOL, FMIndex, WaveletTree


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "1 AS doc_id"
    )


def test_wavelet_ranks_match_prefix_counts():
    symbols = np.random.default_rng(0).integers(0, 11, 256)
    tree = WaveletTree(symbols, 13)
    positions = np.arange(257)
    for symbol in range(13):
        expected = np.r_[0, np.cumsum(symbols == symbol)]
        assert list(tree.rank(np.full(257, symbol), positions)) == list(expected)
    assert list(tree.access(positions[:-1])[0]) == list(symbols)


@settings(max_examples=150, deadline=None, database=None)
@given(
    text=st.lists(st.integers(1, 3), max_size=150),
    phrase=st.lists(st.integers(1, 4), min_size=1, max_size=4),
    sample_rate=st.sampled_from([1, 3, 16, 200]),
)
def test_fm_index_locates_every_occurrence(text, phrase, sample_rate):
    index = FMIndex(np.array(text, int), 5, sample_rate)
    [first], [count] = index.search(np.array([[*phrase, NO_SYMBOL]]))
    expected = [
        pos for pos in range(len(text)) if text[pos : pos + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 700, "block_chars": 150}])
def test_contamination_matches_brute_force_across_shard_and_block_sizes(spark, sizes):
    rng = random.Random(3)
    items = [(n, generate_text(f"item{n}", rng.randint(3, 14), 6)) for n in range(12)]
    items += [items[0], (50, items[1][1]), (None, "one"), (51, None), (52, "?!")]
    items += [(53, "two, words")]
    rows = [(n, generate_text(n, rng.randint(0, 300), 6).upper()) for n in range(30)]
    rows += [
        (40, "ends with two"),
        (41, "words it starts with"),
        rows[1],
        *make_edge_case_rows(),
    ]

    def reference_scan(words):
        matched_positions, matched_ids = set(), set()
        for item_id, item in ((item_id, plain_words(text)) for item_id, text in items):
            size = min(4, len(item))
            ngrams = {
                tuple(item[pos : pos + size]) for pos in range(len(item) - size + 1)
            } - {()}
            for pos in range(len(words)):
                if tuple(words[pos : pos + size]) in ngrams:
                    matched_positions.update(range(pos, pos + size))
                    matched_ids.add(item_id)
        return (
            len(words),
            sorted(matched_positions),
            sorted(map(str, matched_ids - {None})),
        )

    contamination = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), 4, **sizes
    )
    actual = [
        (doc_id, n_words, [pos for span in spans for pos in range(*span)], item_ids)
        for doc_id, n_words, spans, item_ids in collect_sorted_rows(
            contamination.drop("edition")
        )
    ]
    assert actual == sorted(
        (n, *reference_scan(plain_words(text))) for n, text in set(normalize_rows(rows))
    )


def test_adjacent_matches_are_removed_as_one_span(spark):
    docs = make_documents_df(
        spark, [(1, "Keep, this:\nRED fox; blue-jay!\nAnd this."), (2, " Clean. ")]
    )
    contamination = find_contamination(
        docs, make_benchmark_df(spark, [(1, "red fox"), (2, "Blue jay")])
    )
    assert collect_sorted_rows(
        remove_contamination(docs, contamination), "doc_id", "spans", "text"
    ) == [
        (1, [(2, 6)], "Keep, this:\nAnd this."),
        (2, [], " Clean. "),
    ]


def test_empty_benchmark_produces_no_matches(spark):
    contamination = find_contamination(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(contamination.drop("edition")) == [(1, 2, [], [])]
