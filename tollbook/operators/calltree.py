"""DataFrame operations on call trees.

All functions take one row per call, keyed by ``block_number`` and ``trace_id``. They group and
join by call, never by block or transaction, so large blocks and trees do not cause skew.
Calls that are already bucketed (see ``tollbook.lots``) are processed without another shuffle.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    lit,
    posexplode,
    reverse,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tollbook.functions.paths import (
    expects_parent,
    is_execution,
    links_to_top,
    parent_path,
    path_hash,
    path_prefix,
    piece_hash,
    segment_count,
    segments,
)
from tollbook.lots import apply_in_buckets
from tollbook.skew import BUCKET, join_skewed, no_broadcast, repartition_for_explode
from tollbook.sources.schemas import CALL_KEY
from tollbook.sources.scratch import materialize

# A node is a path within a block, identified by a 128-bit hash regardless of path length.
NODE_HASH = ["node_high", "node_low"]
NODE_KEY = ["block_number", *NODE_HASH]
# Length in characters at which a path takes about as much space as the rest of its row.
SHORT_PATH_LENGTH = 100


def filter_execution_calls(calls: DataFrame) -> DataFrame:
    """Drop the validation and fee-payment subtrees."""
    return calls.filter(is_execution("trace_id"))


def child_totals(calls: DataFrame, metrics: Mapping[str, str]) -> DataFrame:
    """Sum ``metrics`` (output to input column) by parent key, even if the parent is missing."""
    # Roots are summed as nulls, not filtered out, so that this reuses the shuffle of ``calls``.
    parent = coalesce(parent_path("trace_id"), lit(""))
    is_child = expects_parent("trace_id")
    sums = [F.sum(when(is_child, col(src))).alias(dst) for dst, src in metrics.items()]
    return no_broadcast(
        calls.groupBy("block_number", parent.alias("trace_id")).agg(*sums)
    )


def with_exclusive_usage(calls: DataFrame, metrics: Mapping[str, str]) -> DataFrame:
    """Add each call's exclusive usage: its inclusive metrics minus those of its children.

    ``metrics`` maps each output column to its inclusive column. A child's metric already
    covers its whole subtree, so no recursion is needed: children are summed by parent, which
    pre-aggregates high fan-out calls before the shuffle, and the sums are subtracted.
    """
    child_metrics = {f"_below_{name}": metric for name, metric in metrics.items()}
    exclusive = {
        name: col(src) - zeroifnull(f"_below_{name}") for name, src in metrics.items()
    }
    return (
        _with_child_totals(calls, child_metrics)
        .withColumns(exclusive)
        .drop(*child_metrics)
    )


def _with_child_totals(calls: DataFrame, metrics: Mapping[str, str]) -> DataFrame:
    if BUCKET not in calls.columns:
        return calls.join(child_totals(calls, metrics), CALL_KEY, "left")
    # A join would reshuffle the buckets, so emit each call under its own key and its parent's.
    key = [BUCKET, *CALL_KEY]
    to_parent = col("_links") == 1
    payload = struct(*(name for name in calls.columns if name not in key))
    target_ids = posexplode(array("trace_id", parent_path("trace_id"))).alias(
        "_links", "_to"
    )
    exploded = calls.select("*", target_ids).filter("_to IS NOT NULL")
    exploded = exploded.withColumn("trace_id", col("_to")).select(
        *key,
        when(~to_parent, payload).alias("_call"),
        *(when(to_parent, col(src)).alias(dst) for dst, src in metrics.items()),
    )
    sums = (F.sum(name).alias(name) for name in metrics)
    totals = exploded.groupBy(*key).agg(
        first("_call", ignorenulls=True).alias("_call"), *sums
    )
    return totals.filter("_call IS NOT NULL").select(*key, "_call.*", *metrics)


def with_exclusive_steps(calls: DataFrame) -> DataFrame:
    """Add ``individual_steps``: a call's ``steps`` minus its children's. It may be negative."""
    return with_exclusive_usage(calls, {"individual_steps": "steps"})


def with_child_count(calls: DataFrame) -> DataFrame:
    """Add ``n_children``, which is 0 for a leaf."""
    child_counts = child_totals(
        calls.withColumn("_one", lit(1)), {"n_children": "_one"}
    )
    return calls.join(child_counts, CALL_KEY, "left").fillna(0, "n_children")


def with_parent(df: DataFrame, calls: DataFrame, column: str) -> DataFrame:
    """Add ``parent_<column>`` to ``df`` by looking up each row's parent in ``calls``.

    It is null for roots: top-level, validation and fee calls, and calls whose parent is missing.
    """
    output_col = f"parent_{column}"
    # Roots join to themselves, because a shared null join key would be a hot key.
    keyed = df.withColumn(
        "_above", coalesce(parent_path("trace_id"), "trace_id", lit(""))
    )
    parents = calls.selectExpr(
        "block_number", "trace_id AS _above", f"{column} AS {output_col}"
    )
    joined = join_skewed(
        keyed, no_broadcast(parents), ["block_number", "_above"], "left"
    )
    parent_value = when(expects_parent("trace_id"), col(output_col))
    return joined.select(*df.columns, parent_value.alias(output_col))


def with_node_hash(calls: DataFrame) -> DataFrame:
    """Add the ``NODE_HASH`` of each call's own path."""
    return calls.withColumns(
        {name: path_hash("trace_id", i) for i, name in enumerate(NODE_HASH)}
    )


def explode_ancestor_paths(calls: DataFrame, max_levels: Column) -> DataFrame:
    """Explode each call into rows for its own path and up to ``max_levels`` ancestor paths.

    ``links`` is the distance from the call (0 for itself), and each path's ``NODE_HASH`` replaces
    ``trace_id``. At most one small row per segment keeps time and output linear in input bytes.
    """
    nodes = repartition_for_explode(
        with_node_hash(calls).withColumn("_last", segment_count("trace_id") - 1),
        NODE_KEY,
    )
    leaf_first = F.slice(reverse(segments("trace_id")), 1, max_levels + 1)
    paths = nodes.select("*", posexplode(leaf_first).alias("links", "_piece")).drop(
        "trace_id"
    )

    # A call's exploded rows are already in the same partition, so the window needs no shuffle.
    call_window = Window.partitionBy(*NODE_HASH, "block_number").orderBy("links")
    preceding_window = call_window.rowsBetween(Window.unboundedPreceding, -1)

    def ancestor_hash(name: str, seed: int) -> Column:
        segment_hash = piece_hash(col("_piece"), col("_last") - col("links"), seed)
        return col(name).bitwiseXOR(
            zeroifnull(bit_xor(segment_hash).over(preceding_window))
        )

    hashes = {name: ancestor_hash(name, seed) for seed, name in enumerate(NODE_HASH)}
    return paths.withColumns(hashes).drop("_piece", "_last")


def with_ancestry(df: DataFrame, calls: DataFrame, value: Column) -> DataFrame:
    """Add ``ancestry`` to ``df``: the ``value`` of each ancestor in ``calls``, parent first.

    The array is empty for a root and stops at the first missing call. A path encodes all its
    ancestors, so one join finds them all, and the array length is bounded by the path length.
    """
    hash_cols = {f"_own_{name}": name for name in NODE_HASH}
    nodes = with_node_hash(calls.select(*CALL_KEY, value.alias("_value")))
    call_keys = nodes.select(
        *CALL_KEY, *(col(src).alias(dst) for dst, src in hash_cols.items())
    )
    paths = explode_ancestor_paths(call_keys, links_to_top("trace_id")).filter(
        "links > 0"
    )
    matched = join_skewed(paths, no_broadcast(nodes.drop("trace_id")), NODE_KEY)

    ancestors = sort_array(collect_list(struct("links", "_value")))
    contiguous = F.filter(
        ancestors, lambda ancestor, index: ancestor["links"] == index + 1
    )
    chains = matched.groupBy("block_number", *hash_cols).agg(
        contiguous["_value"].alias("ancestry")
    )
    chains = no_broadcast(chains.withColumnsRenamed(hash_cols))
    joined = with_node_hash(df).join(chains, NODE_KEY, "left")
    return joined.select(*df.columns, coalesce("ancestry", array()).alias("ancestry"))


def apply_in_depth_weighted_buckets(
    calls: DataFrame, func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``apply_in_buckets`` with each call weighted by its depth and path length."""
    calls = materialize(calls)
    weight = segment_count("trace_id") * expr(
        f"1 + length(trace_id) DIV {SHORT_PATH_LENGTH}"
    )
    return apply_in_buckets(
        calls, func, calls.groupBy("block_number").agg(F.sum(weight).alias("count"))
    )


def explode_ancestors(calls: DataFrame, value: Column) -> DataFrame:
    """Explode bucketed ``calls`` into one row for the call itself and one per ancestor.

    ``ancestor_id`` is ``links`` levels above the call, and ``ancestor_value`` is its ``value``.
    The chain ends ``depth`` levels up, before any missing call. Rows stay within their bucket.
    """
    ancestor_path = path_prefix("trace_id", segment_count("trace_id") - col("links"))
    paths = calls.withColumn(
        "links", explode(sequence(lit(0), links_to_top("trace_id")))
    )
    path_window = Window.partitionBy(BUCKET, "block_number", "ancestor_id")
    lookup = first(
        when(col("links") == 0, struct(value.alias("value"))), ignorenulls=True
    )
    paths = paths.withColumn("ancestor_id", ancestor_path).withColumn(
        "_found", lookup.over(path_window)
    )

    call_window = Window.partitionBy(BUCKET, *CALL_KEY)
    depth_before_gap = expr("min(IF(_found IS NULL, links - 1, NULL))").over(
        call_window
    )
    depth = coalesce(depth_before_gap, F.max("links").over(call_window))
    contiguous = paths.withColumn("depth", depth).filter("links <= depth")
    return contiguous.withColumn("ancestor_value", col("_found.value")).drop("_found")
