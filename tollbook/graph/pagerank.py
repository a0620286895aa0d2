"""PageRank over the call graph, with a proven bound on every score's relative error."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide

from tollbook.graph.edges import IndexedGraph, aggregate_messages
from tollbook.skew import join_skewed, with_group_totals
from tollbook.sources.scratch import (
    IterationStore,
    materialize,
    materialize_with_metric,
)

DAMPING = 0.85
TOLERANCE = 0.01
HOPS_PER_PASS = 6


def pagerank(
    edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute each contract's call-weighted ``score``, with relative error within ``tolerance``.

    A score is proportional to the expected visits from random walks that start once at each node
    and terminate instead of teleporting. Dangling nodes therefore need no special handling.
    """
    if not (0 < damping < 1 and tolerance > 0):
        raise ValueError("damping must lie between 0 and 1, and tolerance above 0")
    graph = IndexedGraph.of(edges)
    weighted = with_group_totals(graph.arcs, ["src"], {"n_out": F.sum("n_calls")})
    arcs = weighted.select(
        "src", "dst", (damping * col("n_calls") / col("n_out")).alias("p")
    )

    # Most nodes are accounts with no incoming calls, so they can be skipped after the first hop.
    initial_state = materialize(
        arcs.groupBy(col("dst").alias("node")).agg(
            F.sum("p").alias("walkers"), (1 + F.sum("p")).alias("visits")
        )
    )
    active_arcs = join_skewed(
        arcs, initial_state.selectExpr("node AS src"), ["src"], "left_semi"
    )
    transitions = materialize(
        active_arcs.union(initial_state.selectExpr("node", "node", "0D"))
    )
    final_state = _walk(
        initial_state, transitions, shortfall=tolerance / (1 + tolerance)
    )

    visits = graph.nodes.join(final_state, "node", "left").select(
        "contract", coalesce("visits", lit(1.0)).alias("visits")
    )
    visits, total_visits = materialize_with_metric(visits, F.sum("visits"))
    return visits.select(
        "contract", try_divide("visits", lit(total_visits)).alias("score")
    )


def _walk(state: DataFrame, transitions: DataFrame, shortfall: float) -> DataFrame:
    """Iterate until every node's visits are underestimated by at most the fraction ``shortfall``.

    If hop ``k`` adds at most the fraction ``e`` to every node's visits, then all later hops
    together add at most ``k * e`` of its final visits.
    """
    walkers = F.sum(col("walkers") * col("p"))
    visits = expr("max(visits) FILTER (WHERE src = dst)") + walkers
    growth_metric = F.max(col("walkers") / (col("visits") - col("walkers")))
    iterations = IterationStore()
    for hops in count(1 + HOPS_PER_PASS, HOPS_PER_PASS):
        for _ in range(HOPS_PER_PASS):
            state = aggregate_messages(
                state, transitions, walkers.alias("walkers"), visits.alias("visits")
            )
        state, max_growth = iterations.store_measured(state, growth_metric)
        if hops * max_growth <= shortfall:
            return state
