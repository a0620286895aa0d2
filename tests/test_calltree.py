"""Tests for exclusive step counts and ancestry in call trees."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, spark_partition_id

from tollbook.analytics.calls import (
    build_folded_stacks,
    rank_calls_by_path,
    find_reentrant_calls,
    compute_subtree_stats,
)
from tollbook.functions.paths import links_to_top
from tollbook.models.missing_steps import impute_steps
from tollbook.operators.calltree import (
    explode_ancestor_paths,
    with_exclusive_steps,
    with_ancestry,
)

SEGMENTS = st.lists(st.sampled_from(["0", "1", "v", "f"]), max_size=4)
PATHS = SEGMENTS.map(lambda segments: "_".join(["7", *segments]))
FORESTS = st.dictionaries(PATHS, st.integers(-5, 10**12), min_size=15, max_size=60)

# Two call forests with known results, mapping trace ID to (inclusive steps, exclusive steps).
KNOWN_FORESTS = [
    {
        "10_7": (100, 67),
        "10_7_0": (10, 10),
        "10_7_1": (11, 11),
        "10_7_2": (12, 2),
        "10_7_2_0": (10, 10),
        "10_f": (20, 15),
        "10_f_0": (5, 5),
    },
    {
        "10_7": (6662, 2055),
        "10_7_0": (177, 177),
        "10_7_1": (4430, 60),
        "10_7_1_0": (4370, 2820),
        "10_7_1_0_0": (94, 94),
        "10_7_1_0_1": (866, 866),
        "10_7_1_0_2": (590, 60),
        "10_7_1_0_2_0": (530, 530),
        "10_7_v": (1619, 1619),
        "10_7_f": (590, 60),
        "10_7_f_0": (530, 530),
    },
]


def make_calls_df(spark, steps_by_trace_id):
    rows = [
        (7, trace_id, steps, "0xa") for trace_id, steps in steps_by_trace_id.items()
    ]
    schema = "block_number long, trace_id string, steps long, contract string"
    return spark.createDataFrame(rows, schema)


def collect_by_trace_id(df, column):
    return dict(df.select("trace_id", column).collect())


def find_parent_id(forest, trace_id):
    parent_id, separator, last_segment = trace_id.rpartition("_")
    return (
        parent_id
        if separator and last_segment not in ("v", "f") and parent_id in forest
        else None
    )


@pytest.mark.parametrize("forest", KNOWN_FORESTS)
def test_exclusive_steps_match_known_results(spark, forest):
    calls_df = make_calls_df(
        spark, {trace_id: steps for trace_id, (steps, _) in forest.items()}
    )
    rows = with_exclusive_steps(calls_df).collect()
    assert {row.trace_id: (row.steps, row.individual_steps) for row in rows} == forest


def test_only_direct_children_are_subtracted(spark):
    steps = {
        "7_0": 900,
        "7_0_0": 100,
        "7_0_1": 500,
        "7_0_1_0": 450,
        "7_0_1_0_0": 50,
        "7_0_10": 1,
    }
    expected = {
        "7_0": 299,
        "7_0_0": 100,
        "7_0_1": 50,
        "7_0_1_0": 400,
        "7_0_1_0_0": 50,
        "7_0_10": 1,
    }
    assert (
        collect_by_trace_id(
            with_exclusive_steps(make_calls_df(spark, steps)), "individual_steps"
        )
        == expected
    )


def test_validation_and_fee_calls_form_separate_trees(spark):
    steps = {"7_0": 100, "7_0_v": 30, "7_0_f": 20, "7_0_f_0": 15}
    expected = {"7_0": 100, "7_0_v": 30, "7_0_f": 5, "7_0_f_0": 15}
    assert (
        collect_by_trace_id(
            with_exclusive_steps(make_calls_df(spark, steps)), "individual_steps"
        )
        == expected
    )


def test_orphans_are_not_subtracted_and_exclusive_steps_may_be_negative(spark):
    steps = {"7_0": 100, "7_0_1_0": 30, "7_1": 0, "7_1_0": 7}
    expected = {"7_0": 100, "7_0_1_0": 30, "7_1": -7, "7_1_0": 7}
    assert (
        collect_by_trace_id(
            with_exclusive_steps(make_calls_df(spark, steps)), "individual_steps"
        )
        == expected
    )


def test_paths_sort_lexicographically_with_parents_first(spark):
    sorted_paths = ["1_10", "1_10_0", "1_10_f", "1_10_v", "1_100", "1_2"]
    positions = collect_by_trace_id(
        rank_calls_by_path(make_calls_df(spark, dict.fromkeys(sorted_paths, 1))),
        "path_position",
    )
    assert positions == {
        trace_id: position for position, trace_id in enumerate(sorted_paths, start=1)
    }


def test_deep_call_chain_is_traversed_without_partition_skew(spark):
    depth = 1200
    calls_df = spark.range(1, depth + 1, numPartitions=1).selectExpr(
        "7L AS block_number",
        "concat('7', repeat('_0', int(id))) AS trace_id",
        "hex(id % 3) AS contract",
        "1L AS steps",
        f"nullif({depth + 1} - id, {depth}) AS n_steps",
        *(f"'x' AS {name}" for name in ("function", "tx_hash", "trace_type")),
    )
    partition_counts_df = (
        explode_ancestor_paths(calls_df, links_to_top("trace_id"))
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(count for _, count in partition_counts_df.collect()) < 0.3 * depth**2 / 2

    root = compute_subtree_stats(calls_df).filter("call_depth = 0").first()
    assert (root.subtree_calls, root.subtree_height, root.subtree_contracts) == (
        depth,
        depth - 1,
        3,
    )
    assert find_reentrant_calls(calls_df).filter("distance = 3").count() == depth - 3
    assert (
        build_folded_stacks(calls_df).agg(F.max(length("call_stack"))).first()[0]
        == 2 * depth - 1
    )
    assert impute_steps(calls_df).first().predicted_steps == pytest.approx(depth)


@settings(max_examples=6, deadline=None, database=None)
@given(forest=FORESTS)
def test_exclusive_steps_sum_to_root_inclusive_steps(spark, forest):
    exclusive_steps = collect_by_trace_id(
        with_exclusive_steps(make_calls_df(spark, forest)), "individual_steps"
    )
    assert exclusive_steps.keys() == forest.keys()
    assert sum(exclusive_steps.values()) == sum(
        steps
        for trace_id, steps in forest.items()
        if not find_parent_id(forest, trace_id)
    )


@settings(max_examples=6, deadline=None, database=None)
@given(forest=FORESTS)
def test_ancestry_matches_recursive_parent_traversal(spark, forest):
    def get_ancestors(trace_id):
        parent_id = find_parent_id(forest, trace_id)
        return [parent_id, *get_ancestors(parent_id)] if parent_id else []

    calls_df = make_calls_df(spark, forest)
    ancestry_df = with_ancestry(calls_df, calls_df, col("trace_id"))
    assert collect_by_trace_id(ancestry_df, "ancestry") == {
        trace_id: get_ancestors(trace_id) for trace_id in forest
    }
