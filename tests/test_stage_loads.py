"""Test the block range operations used to load staging tables."""

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.rows import update
from tollbook import BlockRange
from tollbook.operators.gaps import find_missing_ranges, subtract_blocks


def test_finds_gaps_across_chunks_of_large_range(spark):
    existing_blocks = [-9, 3, 3, 4, 6, 2**14 - 1, 2**14, 10**12, 10**16]
    blocks_df = spark.createDataFrame(
        [(block,) for block in existing_blocks], "block_number long"
    )
    expected_gaps = [
        (0, 2),
        (5, 5),
        (7, 2**14 - 2),
        (2**14 + 1, 10**12 - 1),
        (10**12 + 1, 10**15),
    ]
    assert (
        collect_sorted_rows(find_missing_ranges(blocks_df, BlockRange(0, 10**15)))
        == expected_gaps
    )


def test_subtracts_blocks_from_ranges_of_any_size(spark):
    ranges = [(-3, 2, "a"), (7, 8, None), (9, 9, "b"), (10, 10, "c"), (20, 10**15, "d")]
    ranges_df = spark.createDataFrame(
        ranges, "first_block long, last_block long, reason string"
    )
    blocks_df = spark.createDataFrame(
        [(n,) for n in (-1, 2, 5, 9, 11, 10**9)], "block_number long"
    )
    assert collect_sorted_rows(subtract_blocks(ranges_df, blocks_df)) == [
        (-3, -2, "a"),
        (0, 1, "a"),
        (7, 8, None),
        (10, 10, "c"),
        (20, 10**9 - 1, "d"),
        (10**9 + 1, 10**15, "d"),
    ]
