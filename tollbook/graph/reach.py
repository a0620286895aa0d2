"""Suggest an owner for unnamed contracts: the nearest named contract that calls them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from tollbook.graph.edges import aggregate_messages
from tollbook.operators.names import first_usable_names
from tollbook.skew import join_skewed
from tollbook.sources.scratch import IterationStore, materialize

HOPS_PER_PASS = 4


def find_nearest_named_contracts(edges: DataFrame, names: DataFrame) -> DataFrame:
    """Return each reachable contract's nearest named contract, its name and distance in ``hops``.

    Runs multi-source shortest paths from all named contracts until convergence, breaking ties by
    smallest address. Each pass adds shortcuts twice as long as the last (pointer doubling), so
    long call chains need only a logarithmic number of passes.
    """
    arcs = materialize(
        edges.selectExpr("caller AS src", "callee AS dst", "1 AS length")
    )
    contracts = arcs.selectExpr("explode(array(src, dst)) AS node").distinct()
    augmented_arcs = materialize(arcs.union(contracts.selectExpr("node", "node", "0")))
    shortcuts = arcs.groupBy("dst", "length").agg(F.min("src").alias("src"))

    owners = first_usable_names(names).withColumnRenamed("contract", "named_contract")
    nearest = owners.selectExpr(
        "named_contract AS node", "struct(0 AS hops, named_contract) AS best"
    )
    best_sql = "min(struct(best.hops + length AS hops, best.named_contract))"
    improved_sql = f"{best_sql} IS DISTINCT FROM first(best) FILTER (WHERE length = 0)"
    aggregations = expr(best_sql).alias("best"), expr(improved_sql).alias("improved")
    iterations = IterationStore()
    while True:
        for _ in range(HOPS_PER_PASS):
            nearest = aggregate_messages(nearest, augmented_arcs, *aggregations)
        nearest, n_improved = iterations.store_measured(nearest, count_if("improved"))
        if not n_improved:
            break
        shortcuts = materialize(_double_pointers(shortcuts))
        augmented_arcs = augmented_arcs.unionByName(shortcuts)

    with_names = join_skewed(
        nearest.select("node", "best.*"), owners, ["named_contract"]
    )
    return with_names.selectExpr("node AS contract", "hops", "named_contract", "names")


def _double_pointers(shortcuts: DataFrame) -> DataFrame:
    """Extend each contract's single incoming shortcut by prepending the one into its source."""
    predecessors = shortcuts.selectExpr(
        "dst AS src", "src AS start", "length AS earlier_length"
    )
    joined = join_skewed(shortcuts, predecessors, ["src"]).filter("start != dst")
    # Lengths double indefinitely on a cycle. Shortcuts are optional, so drop them before overflow.
    doubled = joined.selectExpr(
        "start AS src", "dst", "earlier_length + length AS length"
    )
    return doubled.filter(col("length") < 2**30)
