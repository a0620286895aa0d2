"""Test that results are independent of block bucketing and that hex packing is lossless."""

import pytest
from pyspark.sql.functions import col, lit

from tests.support.awkward import EDGE_CASE_TEXTS
from tests.support.compare import assert_matches_reference, collect_sorted_rows
from tollbook import lots
from tollbook.catalog import QUERIES
from tollbook.functions.hex_text import packed, unpack_hex_columns
from tollbook.skew import BUCKET


def test_hex_packing_round_trips_without_collisions(spark):
    full_address = "0x" + "0f" * 32
    texts = [
        full_address,
        "0x",
        "0x0",
        "0x00",
        "0xa",
        "0x0a",
        "0xA",
        "0Xa",
        "0xg",
        "0xa\n",
        "0xé",
        "a",
    ]
    rows = list(enumerate({*texts, *EDGE_CASE_TEXTS, "", None}))
    packed_df = packed(spark.createDataFrame(rows, "id long, contract string"))
    assert collect_sorted_rows(unpack_hex_columns(packed_df)) == rows
    assert packed_df.select("contract").distinct().count() == len(rows)
    assert (
        len(
            packed(spark.createDataFrame([(full_address,)], "contract string")).first()[
                0
            ]
        )
        == 33
    )


def test_dense_range_is_split_and_skewed_block_is_not_bucketed(spark, monkeypatch):
    monkeypatch.setattr(lots, "ROWS_PER_LOT", 100)
    df = spark.range(1000).selectExpr("IF(id < 400, 7, id) AS block_number", "id")

    def add_bucket_id(subset_df):
        return subset_df.withColumn(
            "lot", col(BUCKET) if BUCKET in subset_df.columns else lit(-1)
        )

    df = df.union(spark.range(1, 4).selectExpr("id * 1000", "999 + id"))
    bucketed_df = lots.apply_in_buckets(df, add_bucket_id)
    assert collect_sorted_rows(bucketed_df, "id") == [(n,) for n in range(1003)]
    bucket_sizes = dict(bucketed_df.groupBy("lot").count().collect())
    assert [bucket_sizes.pop(bucket) for bucket in (-1, 1000, 2000, 3000)] == [
        400,
        1,
        1,
        1,
    ]
    assert max(bucket_sizes.values()) <= 100


@pytest.mark.parametrize(
    "name",
    [
        "call_subtree_rollup",
        "reentrant_calls",
    ],
)
def test_skewed_and_bucketed_blocks_match_reference(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(lots, "ROWS_PER_LOT", 40)
    assert_matches_reference(QUERIES[name](spark, awkward_dir), name, awkward_dir)
