"""Detect communities (ecosystems) of contracts and accounts that mostly call each other.

Implements the Louvain method (Blondel et al., 2008) with parallel node moves. Nodes join the
neighbouring community with the highest modularity gain; communities then become the nodes of the
next level. Modularity discounts the calls expected by chance, so a widely called token does not
merge the whole chain into one community. Iterations and levels continue until no move improves it.

Each level's ``links`` contain every edge in both directions and a self-loop on every node. They are
not reshuffled between iterations (see ``tollbook.graph.shards``). Its ``assignments`` map each
``node`` to a ``community``. Node ids are assigned in ``address_hash`` order.
"""

from contextlib import AbstractContextManager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tollbook.functions.amounts import stable_sum, wei_to_eth
from tollbook.functions.hex_text import packed, unpack_hex_columns
from tollbook.graph.shards import ShardedGraph, sharded
from tollbook.operators.attribution import total_fee
from tollbook.operators.ordering import with_position
from tollbook.skew import join_skewed, with_group_totals
from tollbook.sources.scratch import (
    IterationStore,
    materialize,
    materialize_with_metric,
)

# Skip a different fifth of the nodes in each iteration so that neighbours don't oscillate.
INACTIVE_NODE_MODULUS = 5
# Gains below this fraction of a node's degree are rounding errors.
EPSILON = 1e-12


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign each contract a ``community``, labelled by the member with the most calls.

    ``n_calls`` counts the calls that the contract made or received, and ``inside_share`` is the
    fraction of those calls within its community.
    """
    calls = edges.select("caller", "callee", "n_calls")
    calls, total = materialize_with_metric(calls, 2 * F.sum("n_calls"))
    endpoints = calls.select(explode(array("caller", "callee")).alias("contract"))
    addresses = unpack_hex_columns(packed(endpoints).distinct()).withColumn(
        "address_hash", xxhash64("contract")
    )
    addresses = materialize(addresses)
    ranked = with_position(
        addresses.select("address_hash").distinct(), ["address_hash"]
    )
    node_ids = materialize(
        ranked.selectExpr("address_hash", "bigint(position) AS node")
    )

    arcs = calls.selectExpr(
        "xxhash64(caller) AS caller", "xxhash64(callee) AS callee", "n_calls"
    )
    arcs = join_skewed(arcs, node_ids.toDF("caller", "src"), ["caller"])
    arcs = join_skewed(arcs, node_ids.toDF("callee", "dst"), ["callee"])
    bidirectional_sql = "stack(2, src, dst, dst, src) AS (src, dst)"
    links = _aggregate_links(arcs.selectExpr(bidirectional_sql, "n_calls AS weight"))
    labelled_links = _join_endpoint_communities(
        links, _run_louvain(links, node_ids, float(total))
    )

    internal_weight = F.sum(
        when(col("src_in") == col("dst_in"), col("weight")).otherwise(0)
    )
    nodes = labelled_links.groupBy(
        col("dst").alias("node"), col("dst_in").alias("place")
    ).agg(
        F.sum("weight").alias("n_calls"),
        (internal_weight / F.sum("weight")).alias("inside_share"),
    )
    contracts = unpack_hex_columns(
        nodes.join(node_ids, "node").join(packed(addresses), "address_hash")
    )
    most_active_contract = min_by("contract", struct(-col("n_calls"), "contract"))
    aggregations = {"community": most_active_contract, "community_size": F.count("*")}
    labelled_contracts = with_group_totals(contracts, ["place"], aggregations)
    return labelled_contracts.select(
        "contract", "community", "community_size", "n_calls", "inside_share"
    )


def fees_by_community(assignments: DataFrame, contract_fees: DataFrame) -> DataFrame:
    """Aggregate ``detect_communities`` output into size, cohesion, ETH fees and top earner."""
    earnings = assignments.join(contract_fees, "contract", "left").withColumn(
        "fee", zeroifnull(total_fee())
    )
    return earnings.groupBy("community", "community_size").agg(
        expr("sum(n_calls * inside_share) / sum(n_calls) AS inside_share"),
        wei_to_eth(stable_sum("fee")).alias("fee_eth"),
        min_by("contract", struct(-col("fee"), "contract")).alias("top_earner"),
        wei_to_eth(F.max("fee")).alias("top_earner_fee_eth"),
    )


def _run_louvain(links: DataFrame, node_ids: DataFrame, total: float) -> DataFrame:
    """Coarsen until no merge improves modularity, then refine on the original graph."""
    empty_assignments = node_ids.selectExpr("node", "node AS community").limit(0)
    with _build_level_graph(links, node_ids) as base_graph:
        assignments, has_moved = _run_local_moves(base_graph, empty_assignments, total)
        level_links, level_assignments = links, assignments
        while has_moved:
            labelled_links = _join_endpoint_communities(level_links, level_assignments)
            level_links = _aggregate_links(
                labelled_links.selectExpr("src_in AS src", "dst_in AS dst", "weight")
            )
            with _build_level_graph(level_links, node_ids) as level_graph:
                level_assignments, has_moved = _run_local_moves(
                    level_graph, empty_assignments, total
                )
            merge_mapping = level_assignments.selectExpr(
                "node AS community", "community AS merged_into"
            )
            assignments = join_skewed(
                assignments, merge_mapping, ["community"]
            ).selectExpr("node", "merged_into AS community")
        return _run_local_moves(base_graph, assignments, total)[0]


def _aggregate_links(links: DataFrame) -> DataFrame:
    with_self_loops = links.selectExpr(
        "src", "stack(2, dst, weight, src, 0L) AS (dst, weight)"
    )
    return materialize(
        with_self_loops.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    )


def _build_level_graph(
    links: DataFrame, node_ids: DataFrame
) -> AbstractContextManager[ShardedGraph]:
    nodes = links.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("degree"), F.count("*").alias("n_links")
    )
    return sharded(links, materialize(nodes.join(node_ids, "node")))


def _join_endpoint_communities(links: DataFrame, assignments: DataFrame) -> DataFrame:
    node_communities = assignments.select("node", "community")
    with_src_community = join_skewed(
        links, node_communities.toDF("src", "src_in"), ["src"]
    )
    return join_skewed(
        with_src_community, node_communities.toDF("dst", "dst_in"), ["dst"]
    )


def _run_local_moves(
    graph: ShardedGraph, assignments: DataFrame, total: float
) -> tuple[DataFrame, bool]:
    """Move nodes until no move improves modularity; return assignments and whether any moved.

    Nodes missing from ``assignments`` start as singletons. Parallel moves can conflict, so an
    iteration that does not improve modularity is retried with only the moves that share no
    community, whose gains are additive.
    """
    iterations = IterationStore(keep=4)

    def evaluate_moves(moves: DataFrame, previous_state: DataFrame | None) -> tuple:
        state = iterations.store(graph.moved(moves, previous_state))
        scores = iterations.store(_score_moves(graph, state, total))
        return state, scores, *scores.agg(F.sum("fit"), count_if("restless")).first()

    state, scores, fit, n_candidates = evaluate_moves(assignments, None)
    for iteration in count():
        if not n_candidates:
            return materialize(graph.members(state)), iteration > 0
        candidates = scores.filter("restless")
        is_active = (
            pmod(xxhash64("address_hash", lit(iteration)), INACTIVE_NODE_MODULUS) != 0
        )
        # When two singletons target each other, only the lower-volume one moves.
        should_move = when(col("is_alone"), col("joins_heavier")).otherwise(is_active)
        trial = evaluate_moves(_to_assignments(candidates.filter(should_move)), state)
        if trial[2] <= fit + EPSILON * total:
            trial = evaluate_moves(_select_independent_moves(candidates), state)
        state, scores, fit, n_candidates = trial


def _score_moves(graph: ShardedGraph, state: DataFrame, total: float) -> DataFrame:
    """Compute each node's current ``fit`` and its ``gain`` from moving to the best ``target``.

    Nodes with no gain are aggregated into a summary row. The sum of all fits equals the
    modularity up to constants.
    """
    candidates = graph.choices(state, total)
    if graph.has_hubs:
        grouped = candidates.groupBy(*candidates.drop("weight").columns)
        candidates = grouped.agg(F.sum("weight").alias("weight"))
    fit_sql = f"weight - degree * try_divide(volume - IF(is_own, degree, 0), {total}D)"
    candidate_sql = f"struct({fit_sql} AS fit, is_own, volume, community)"
    return (
        candidates.groupBy("node", "address_hash", "degree")
        .agg(
            expr(f"max({candidate_sql}) AS best"),
            expr(f"max(IF(is_own, {candidate_sql}, NULL)) AS own"),
        )
        .selectExpr(
            "node",
            "address_hash",
            "own.community",
            "own.fit",
            "best.community AS target",
            "best.fit - own.fit AS gain",
            f"best.fit - own.fit > {EPSILON} * degree AS restless",
            "own.volume = degree AS is_alone",
            "(best.volume, best.community) > (own.volume, own.community) AS joins_heavier",
        )
    )


def _to_assignments(moves: DataFrame) -> DataFrame:
    return moves.selectExpr("node", "target AS community")


def _select_independent_moves(candidates: DataFrame) -> DataFrame:
    """Select the moves with the highest gain in both their source and target communities."""
    endpoints = candidates.withColumn("end", explode(array("community", "target")))
    best_moves = endpoints.groupBy("end").agg(
        max_by("node", struct("gain", "node")).alias("node")
    )
    best_move_counts = best_moves.groupBy("node").count()
    return _to_assignments(
        candidates.join(best_move_counts.filter("count = 2"), "node", "left_semi")
    )
