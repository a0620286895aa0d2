"""Find connected components and strongly connected components (call cycles)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    count,
    count_if,
    expr,
    lit,
    min_by,
    xxhash64,
)

from tollbook.graph.edges import IndexedGraph, aggregate_messages
from tollbook.skew import join_skewed
from tollbook.sources.scratch import (
    IterationStore,
    materialize,
    materialize_with_metric,
)

HOPS_PER_PASS = 4


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each contract a weakly connected ``component``, labelled by its smallest address.

    Uses local contraction (Lacki, Mirrokni and Wlodarczyk, 2018). Each pass merges every node into
    a nearby leader and keeps only the arcs between different leaders. The graph shrinks
    geometrically, and a component needs no further work once it is a single node.
    """
    graph = IndexedGraph.of(edges)
    arcs = graph.arcs.select("src", "dst")
    iterations = IterationStore()
    levels = []
    while True:
        leaders = materialize(_elect_leaders(arcs, seed=len(levels)))
        arcs, n_arcs = iterations.store_measured(
            _contract_graph(arcs, leaders), count("*")
        )
        if not n_arcs:
            break
        levels.append(leaders)
    for level_leaders in reversed(levels):
        joined = join_skewed(
            level_leaders, leaders.toDF("leader", "above"), ["leader"], "left"
        )
        leaders = joined.selectExpr("node", "coalesce(above, leader) AS leader")
    return graph.name_groups(
        leaders.toDF("node", "group"), "component", "component_size"
    )


def find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Find groups of two or more mutually reachable contracts.

    Computes each node's minimum and maximum ancestor and descendant. A node that is both an
    ancestor and a descendant shares a cycle with it, which identifies their component. Members
    of a component agree on all four values, so arcs between nodes that disagree are dropped, and
    the search repeats on the remaining subgraphs.
    """
    graph = IndexedGraph.of(edges)
    resolved = graph.nodes.selectExpr("node", "node AS group").limit(0)
    arcs, n_arcs = _trim_sources_and_sinks(graph.arcs.select("src", "dst"))
    while n_arcs:
        signatures = materialize(_compute_reachability_signatures(arcs))
        resolved = resolved.union(
            signatures.filter("group IS NOT NULL").select("node", "group")
        )
        unresolved = signatures.filter("group IS NULL").select("node", "horizon")
        matching_arcs = join_skewed(arcs, unresolved.toDF("src", "horizon"), ["src"])
        matching_arcs = join_skewed(
            matching_arcs, unresolved.toDF("dst", "horizon"), ["dst", "horizon"]
        )
        arcs, n_arcs = _trim_sources_and_sinks(matching_arcs.select("src", "dst"))
    return graph.name_groups(resolved, "cycle_group", "group_size").filter(
        "group_size > 1"
    )


def find_min_max_ancestors(arcs: DataFrame) -> DataFrame:
    """Find the minimum and maximum ancestor id of each ``node``, including the node itself.

    Each pass adds shortcut arcs from the ancestors found so far. The distance covered multiplies
    with every pass, so long chains need only a logarithmic number of passes.
    """
    candidates = arcs.selectExpr(
        "stack(3, src, src, dst, dst, dst, src) AS (node, source)"
    )
    bounds = materialize(
        candidates.groupBy("node").agg(
            F.min("source").alias("low"), F.max("source").alias("high")
        )
    )
    bound_aggregations = F.min("low").alias("low"), F.max("high").alias("high")
    has_widened = expr(
        "max(high) - min(low) > max(high - low) FILTER (WHERE src = dst) AS widened"
    )
    iterations = IterationStore()
    while True:
        shortcuts = bounds.selectExpr(
            "explode(array_distinct(array(node, low, high))) AS src", "node AS dst"
        )
        augmented_arcs = arcs.union(shortcuts)
        for _ in range(HOPS_PER_PASS):
            bounds = aggregate_messages(
                bounds, augmented_arcs, *bound_aggregations, has_widened
            )
        bounds, n_widened = iterations.store_measured(bounds, count_if("widened"))
        if not n_widened:
            return bounds.drop("widened")


def _elect_leaders(arcs: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` a ``leader``: the node within two hops with the lowest seeded hash."""
    min_hash_leader = min_by("leader", xxhash64("leader", lit(seed))).alias("leader")
    bidirectional_arcs = arcs.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
    candidates = bidirectional_arcs.selectExpr(
        "src AS node", "stack(2, src, dst) AS leader"
    )
    return aggregate_messages(
        candidates.groupBy("node").agg(min_hash_leader),
        bidirectional_arcs,
        min_hash_leader,
    )


def _contract_graph(arcs: DataFrame, leaders: DataFrame) -> DataFrame:
    leader_arcs = join_skewed(arcs, leaders.toDF("src", "one"), ["src"])
    leader_arcs = join_skewed(
        leader_arcs, leaders.toDF("dst", "other"), ["dst"]
    ).filter("one != other")
    return leader_arcs.selectExpr(
        "least(one, other) AS src", "greatest(one, other) AS dst"
    ).distinct()


def _compute_reachability_signatures(arcs: DataFrame) -> DataFrame:
    """Hash each node's ancestor and descendant bounds as ``horizon``; set ``group`` if resolved."""
    # Add a reversed copy of the graph with complemented ids to compute both directions at once.
    combined_arcs = arcs.selectExpr("stack(2, src, dst, ~dst, ~src) AS (src, dst)")
    bounds = find_min_max_ancestors(combined_arcs)
    upstream = bounds.filter("node >= 0").selectExpr("node", "array(low, high) AS up")
    downstream = bounds.filter("node < 0").selectExpr(
        "~node AS node", "array(~low, ~high) AS down"
    )
    return upstream.join(downstream, "node").select(
        "node",
        xxhash64("up", "down").alias("horizon"),
        array_min(array_intersect("up", "down")).alias("group"),
    )


def _trim_sources_and_sinks(arcs: DataFrame) -> tuple[DataFrame, int]:
    """Drop arcs incident to a source or sink; return the remaining arcs and their count."""
    internal_nodes = (
        arcs.select("src").distinct().intersect(arcs.select("dst").distinct())
    )
    trimmed_arcs = join_skewed(arcs, internal_nodes.toDF("src"), ["src"], "left_semi")
    trimmed_arcs = join_skewed(
        trimmed_arcs, internal_nodes.toDF("dst"), ["dst"], "left_semi"
    )
    return materialize_with_metric(trimmed_arcs.select("src", "dst"), count("*"))
