"""Tests for polynomial fingerprints and exact deduplication, including hash collisions."""

import random
from collections import defaultdict

import pytest

from tests.llm.texts import (
    blank_words,
    make_documents_df,
    normalize_rows,
    make_edge_case_rows,
)
from tests.support.compare import collect_sorted_rows
from tollbook.llm.exact_dedup import (
    POLYNOMIALS,
    find_exact_duplicates,
    compute_fingerprints,
)


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in set(normalize_rows(rows)):
        groups["".join(blank_words(text))].append((-len(text), doc_id))
    return sorted(
        (member[1], min(group)[1], len(group), member == min(group))
        for group in groups.values()
        for member in group
    )


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1000])
def test_chunked_fingerprint_matches_full_text_hash(spark, chunk_bytes):
    text = "A long-ish text,\nwith ünïcödé 😀 that chunks cut through. " * 3
    body = "".join(blank_words(text)).encode()
    hashes = [
        sum(b * base**i for i, b in enumerate(body)) % prime
        for base, prime in POLYNOMIALS
    ]
    actual = compute_fingerprints(
        make_documents_df(spark, [(1, text), (1, text)]), chunk_bytes
    )
    assert collect_sorted_rows(actual, "n_chars", "fingerprint") == [
        (len(text), [len(body), *hashes])
    ]


def test_keeps_longest_text_and_breaks_ties_by_lowest_id(spark):
    long_text = make_edge_case_rows()[-2][1]
    rows = [
        (5, "a b"),
        (3, "ab "),
        (2, "ab"),
        (4, "a\u00a0b"),
        (6, "AB"),
        (6, "AB"),
        (6, "other"),
    ]
    rows += [
        (-(2**63), long_text),
        (8, long_text + "\n"),
        (9, long_text[:-1] + "!"),
        *make_edge_case_rows(),
    ]
    actual = find_exact_duplicates(make_documents_df(spark, rows))
    assert collect_sorted_rows(actual.drop("edition")) == reference_duplicate_groups(
        rows
    )


def test_fingerprint_collisions_are_resolved_by_comparing_chunks(spark):
    rng = random.Random(1)
    rows = [
        (n, "same " + " " * (n % 3) + "".join(rng.choices("ab", k=3)))
        for n in range(40)
    ]
    actual = find_exact_duplicates(
        make_documents_df(spark, rows), chunk_bytes=2, polynomials=[(2, 3)]
    )
    assert collect_sorted_rows(actual.drop("edition")) == reference_duplicate_groups(
        rows
    )
