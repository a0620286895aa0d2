"""Tests for relative Lempel-Ziv parsing and substring dedup against brute-force n-gram counts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    blank_words,
    make_documents_df,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import collect_sorted_rows
from tollbook.llm.relative_lz import ReferenceBlock
from tollbook.llm.substring_dedup import remove_repeated_spans
from tollbook.llm.words import WHITESPACE, Words


def make_reference_block(*texts):
    return ReferenceBlock(Words(pa.array(texts), WHITESPACE))


def find_repeated_positions(texts, window):
    ngrams_by_text = [
        [tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)]
        for words in map(blank_words, texts)
    ]
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    return [
        {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(window)
        }
        for ngrams in ngrams_by_text
    ]


def test_parse_is_greedy_and_finds_repeats_across_factor_boundaries():
    block = make_reference_block("a b c d e new", "a b c", "b c d e")
    _, starts, lengths = block.factors(np.array([0]))
    assert list(zip(starts, lengths, strict=True)) == [(0, 3), (3, 2), (5, 0)]
    assert np.array(block.repeats(np.array([0]), 4)).T.tolist() == [[0, 1, 5]]


@settings(max_examples=200, deadline=None, database=None)
@given(
    texts=st.lists(st.text("ab", max_size=25).map(" ".join), min_size=1, max_size=4),
    window=st.integers(1, 7),
)
def test_spans_cover_exactly_the_repeated_windows(texts, window):
    covered_positions = [set() for _ in texts]
    spans = make_reference_block(*texts).repeats(np.arange(len(texts)), window)
    for text_index, start, end in zip(*spans, strict=True):
        covered_positions[text_index].update(range(start, end))
    assert covered_positions == find_repeated_positions(texts, window)


@pytest.mark.parametrize(
    ("window", "variants_per_anchor"), [(35, 4096), (35, 2), (6, 8), (1, 8)]
)
def test_span_removal_matches_brute_force(spark, window, variants_per_anchor):
    rng = random.Random(window)
    passage = blank_words(generate_text("passage", 120))
    rows = []
    for n in range(40):
        start = rng.randrange(60)
        excerpt = "\n".join(passage[start : start + rng.choice([20, 34, 35, 36, 60])])
        rows.append(
            (
                n,
                f"{generate_text(n, rng.randrange(50))} {excerpt} {generate_text(-n, rng.randrange(50))}",
            )
        )
    rows += [
        (50, "ha " * 36),
        (51, "ho " * 35),
        (52, "x y " * 400),
        (53, generate_text(53, 600, 3)),
    ]
    rows += [
        (54, f"{generate_text(54, 40)} between {generate_text(54, 40)}"),
        *[(55, generate_text(55, 90))] * 2,
    ]
    rows += [
        (56, generate_text(56, 50)),
        (56, generate_text(57, 50)),
        (58, generate_text(56, 50).upper()),
        *make_edge_case_rows(),
    ]

    ids, texts = zip(*normalize_rows(rows), strict=True)
    expected = [
        (
            doc_id,
            sorted(removed),
            [w for pos, w in enumerate(blank_words(text)) if pos not in removed],
        )
        for doc_id, text, removed in zip(
            ids, texts, find_repeated_positions(texts, window), strict=True
        )
    ]
    deduplicated = remove_repeated_spans(
        make_documents_df(spark, rows), window, variants_per_anchor
    )
    assert sorted(expected) == sorted(
        (doc_id, [pos for span in spans for pos in range(*span)], blank_words(text))
        for doc_id, spans, text in collect_sorted_rows(
            deduplicated, "doc_id", "spans", "text"
        )
    )


def test_remaining_text_preserves_whitespace(spark):
    docs = make_documents_df(
        spark, [(1, " Title\n\na b c\nEnd.\n"), (2, "a  b\tc"), (3, "a b\n")]
    )
    actual = collect_sorted_rows(
        remove_repeated_spans(docs, window=3), "doc_id", "text"
    )
    assert actual == [(1, " Title\n\nEnd.\n"), (2, ""), (3, "a b\n")]
