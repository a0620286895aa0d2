"""Tests for SimHash, bit-sliced Hamming search and connected components against brute force."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from tests.llm.texts import (
    blank_words,
    make_documents_df,
    normalize_rows,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import collect_sorted_rows
from tollbook.llm.bit_planes import find_pairs_within_radius
from tollbook.llm.components import find_component_roots
from tollbook.llm.simhash import group_fingerprints, find_near_duplicates


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = blank_words(lower_ascii(text))
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_components(rows, radius):
    groups = [{row} for row in set(rows)]
    for a, b in combinations(set(rows), 2):
        if (a[1] ^ b[1]).bit_count() <= radius:
            to_merge = [group for group in groups if a in group or b in group]
            groups = [group for group in groups if group not in to_merge] + [
                set.union(*to_merge)
            ]
    component_ids = {row: min(group)[0] for group in groups for row in group}
    return sorted(
        (doc_id, to_signed_int64(value), component_ids[doc_id, value])
        for doc_id, value in rows
    )


def generate_similar_fingerprints(rng, count):
    """Generate four random fingerprints, then more by flipping up to 4 bits of an earlier one."""
    fingerprints = [rng.getrandbits(64) for _ in range(4)]
    while len(fingerprints) < count:
        bits_to_flip = rng.sample(range(64), rng.randint(0, 4))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_pairs_within_hamming_radius_match_brute_force(radius):
    fingerprints = generate_similar_fingerprints(random.Random(radius), 300)
    limits = np.repeat([1, 64, 70, 299, 300], [1, 63, 6, 229, 1])
    actual = [
        pair
        for left, right in find_pairs_within_radius(
            np.array(fingerprints, np.uint64), limits, radius
        )
        for pair in zip(left, right, strict=True)
    ]
    assert sorted(actual) == [
        (i, j)
        for i, j in combinations(range(300), 2)
        if j < limits[i] and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize(("radius", "slice_size"), [(2, 4096), (2, 5), (3, 16), (0, 5)])
def test_splitting_skewed_buckets_preserves_components(spark, radius, slice_size):
    rows = list(enumerate(generate_similar_fingerprints(random.Random(7), 250)[::-1]))
    df = spark.createDataFrame(
        [(doc_id, to_signed_int64(value)) for doc_id, value in rows],
        "doc_id long, fingerprint long",
    )
    assert collect_sorted_rows(
        group_fingerprints(df, radius, slice_size)
    ) == reference_components(rows, radius)


def test_long_chain_forms_one_component_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chain = random.Random(2).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)] + [(501, 500)]
    roots = find_component_roots(spark.createDataFrame(edges, "node long, root long"))
    assert collect_sorted_rows(roots) == [
        *((node, 0) for node in range(1, 300)),
        (501, 500),
    ]


def test_documents_are_grouped_by_fingerprint(spark):
    original = generate_text(0, 3000)
    rows = [
        (1, original),
        (2, original.upper()),
        (3, original + " more"),
        (4, generate_text(1, 3000)),
    ]
    rows += [
        (5, "a b c d"),
        (5, "a b c d"),
        (5, "same id"),
        (6, "la " * 70_000),
        *make_edge_case_rows(),
    ]
    expected = reference_components(
        [(n, reference_simhash(text)) for n, text in normalize_rows(rows)], 2
    )
    assert [component for *_, component in expected[:4]] == [1, 1, 1, 4]
    assert (
        collect_sorted_rows(
            find_near_duplicates(make_documents_df(spark, rows)).drop("edition")
        )
        == expected
    )
