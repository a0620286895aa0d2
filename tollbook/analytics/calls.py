"""Analyze call tree structure and step usage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    first,
    lit,
    reverse,
    size,
    try_divide,
    when,
)

from tollbook.functions.addresses import canonical_address
from tollbook.functions.dates import utc_date
from tollbook.functions.paths import (
    call_phase,
    last_segment,
    path_prefix,
    segment_count,
    segments,
)
from tollbook.operators.calltree import (
    NODE_HASH,
    NODE_KEY,
    explode_ancestor_paths,
    with_exclusive_steps,
    filter_execution_calls,
    apply_in_depth_weighted_buckets,
    explode_ancestors,
    with_ancestry,
    with_child_count,
    with_node_hash,
    with_parent,
)
from tollbook.operators.ordering import with_position
from tollbook.skew import BUCKET, no_broadcast, with_group_totals
from tollbook.sources.schemas import CALL_KEY

ENTRY_SEGMENTS = 3


def add_parent_links(calls: DataFrame) -> DataFrame:
    """Return each call with its ``parent_id`` (null for a root) and child count."""
    return with_parent(with_child_count(calls), calls, "trace_id").select(
        *CALL_KEY,
        last_segment("trace_id").alias("last_segment"),
        col("parent_trace_id").alias("parent_id"),
        "n_children",
    )


def rank_calls_by_path(calls: DataFrame) -> DataFrame:
    """Rank each block's calls in preorder, comparing path segments lexicographically."""
    ranked_calls = with_position(
        calls.select(*CALL_KEY), [segments("trace_id")], ["block_number"]
    )
    return ranked_calls.select(
        *CALL_KEY,
        col("position").alias("path_position"),
        segment_count("trace_id").alias("n_segments"),
    )


def steps_by_phase(calls: DataFrame) -> DataFrame:
    """Sum calls and exclusive steps per UTC day and phase (validation, execution, fee payment)."""
    phase_totals = (
        with_exclusive_steps(calls)
        .groupBy(
            utc_date("block_time").alias("call_date"),
            call_phase("trace_id").alias("phase"),
        )
        .agg(
            count("*").alias("n_calls"),
            count_distinct("tx_hash").alias("n_transactions"),
            F.sum("individual_steps").alias("own_steps"),
        )
    )
    daily_steps = F.sum("own_steps").over(Window.partitionBy("call_date"))
    return phase_totals.withColumn("step_share", try_divide("own_steps", daily_steps))


def steps_by_entry_contract(calls: DataFrame) -> DataFrame:
    """Attribute each execution call to the first contract the account called on its path."""
    entry_key = ["block_number", "entry_id"]
    entry_totals = (
        filter_execution_calls(with_exclusive_steps(calls))
        .filter(segment_count("trace_id") >= ENTRY_SEGMENTS)
        .withColumn("entry_id", path_prefix("trace_id", ENTRY_SEGMENTS))
        .groupBy(*entry_key, canonical_address("contract").alias("contract"))
        .agg(
            count("*").alias("n_calls"),
            F.sum("individual_steps").alias("own_steps"),
            expr("bool_or(trace_id = entry_id) AS is_entry"),
        )
    )
    entry_contract = first(when(col("is_entry"), col("contract")), ignorenulls=True)
    return (
        with_group_totals(entry_totals, entry_key, {"entry_contract": entry_contract})
        .filter("entry_contract IS NOT NULL")
        .groupBy("entry_contract", "contract")
        .agg(
            F.sum("n_calls").alias("n_calls"),
            count("*").alias("n_entry_calls"),
            F.sum("own_steps").alias("own_steps"),
        )
    )


def build_folded_stacks(calls: DataFrame) -> DataFrame:
    """Aggregate calls and steps per call stack, in the root-first folded format of flame graphs."""
    frame = coalesce("function", lit("?"))
    stack = concat_ws(";", reverse("ancestry"), frame)
    return (
        with_ancestry(with_exclusive_steps(calls), calls, frame)
        .groupBy(stack.alias("call_stack"))
        .agg(
            count("*").alias("n_calls"),
            F.sum("individual_steps").alias("own_steps"),
            F.sum("steps").alias("inclusive_steps"),
        )
    )


def find_reentrant_calls(calls: DataFrame) -> DataFrame:
    """Return reentrant calls and their nearest same-contract ancestor, excluding self-calls."""
    normalized_calls = calls.withColumn("contract", canonical_address("contract"))
    ancestor_distances = apply_in_depth_weighted_buckets(
        normalized_calls, _find_same_contract_ancestors
    )
    ancestor_id = path_prefix("trace_id", segment_count("trace_id") - col("distance"))
    return ancestor_distances.filter("distance > 1").select(
        *CALL_KEY, "contract", ancestor_id.alias("ancestor_id"), "distance"
    )


def _find_same_contract_ancestors(calls: DataFrame) -> DataFrame:
    if BUCKET in calls.columns:
        matches = explode_ancestors(calls, col("contract")).filter(
            "links > 0 AND ancestor_value = contract"
        )
        return matches.groupBy(BUCKET, *CALL_KEY, "contract").agg(
            F.min("links").alias("distance")
        )
    distance = expr("int(array_position(ancestry, contract)) AS distance")
    return with_ancestry(calls, calls, col("contract")).select(
        *CALL_KEY, "contract", distance
    )


def compute_subtree_stats(calls: DataFrame) -> DataFrame:
    """Compute each call's root and depth, and its subtree's call count, contract count and height.

    Each call emits a row for itself and for each ancestor. These rows are pre-aggregated per
    contract before the per-ancestor aggregation, so the root of a very large tree receives only
    partial aggregates.
    """
    root_id = path_prefix("trace_id", segment_count("trace_id") - col("call_depth"))
    return apply_in_depth_weighted_buckets(calls, _aggregate_subtrees).select(
        *CALL_KEY,
        root_id.alias("root_id"),
        "call_depth",
        "subtree_calls",
        "subtree_contracts",
        "subtree_height",
    )


def _aggregate_subtrees(calls: DataFrame) -> DataFrame:
    call_depth = col("depth") - col("links")
    aggregations = (
        count("*").alias("subtree_calls"),
        count_distinct("contract").alias("subtree_contracts"),
        F.max("links").alias("subtree_height"),
    )
    if BUCKET in calls.columns:
        ancestors = explode_ancestors(
            calls.withColumn("contract", canonical_address("contract")), lit(True)
        )
        ancestors = ancestors.withColumns(
            {"trace_id": col("ancestor_id"), "call_depth": call_depth}
        )
        return ancestors.groupBy(BUCKET, *CALL_KEY, "call_depth").agg(*aggregations)
    calls_with_depth = with_ancestry(calls, calls, lit(True)).select(
        *CALL_KEY,
        canonical_address("contract").alias("contract"),
        size("ancestry").alias("depth"),
    )
    subtrees = (
        explode_ancestor_paths(calls_with_depth, col("depth"))
        .withColumn("call_depth", call_depth)
        .groupBy(*NODE_KEY, "call_depth")
        .agg(*aggregations)
    )
    nodes = with_node_hash(calls.select(*CALL_KEY))
    return nodes.join(no_broadcast(subtrees), NODE_KEY).drop(*NODE_HASH)
