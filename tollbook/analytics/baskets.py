"""Mine frequent itemsets of two or three contracts that run in the same transaction.

A basket is the set of contracts in one transaction's execution calls. Itemsets are grown from
frequent prefixes, as in parallel FP-growth (Li et al., 2008). Spark ML's FPGrowth cannot cap the
itemset size at three, and would enumerate every subset of a large basket that occurs a few times.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    product,
    row_number,
    size,
    sort_array,
    try_divide,
)

from tollbook.functions.addresses import canonical_address
from tollbook.operators.calltree import filter_execution_calls
from tollbook.skew import join_skewed
from tollbook.sources.scratch import materialize

MIN_SUPPORT_COUNT = 3
MIN_SUPPORT_DENOMINATOR = 1000


def find_frequent_contract_sets(
    traces: DataFrame,
    min_count: int = MIN_SUPPORT_COUNT,
    support_denominator: int = MIN_SUPPORT_DENOMINATOR,
) -> DataFrame:
    """Return frequent contract pairs and triples with their support and lift.

    An itemset must occur in at least ``min_count`` baskets and have a support of at least
    ``1 / support_denominator``. Infrequent contracts are pruned before baskets are built. At most
    ``support_denominator`` times the mean basket size remain, regardless of the transaction count,
    which bounds the size of every array.
    """
    tx_contracts = filter_execution_calls(traces).select(
        "tx_hash", canonical_address("contract").alias("contract")
    )
    tx_contracts = materialize(tx_contracts.distinct())
    n_baskets = tx_contracts.select("tx_hash").distinct().count()
    is_frequent = (col("n") >= min_count) & (
        col("n") * support_denominator >= n_baskets
    )

    counts = (
        tx_contracts.groupBy("contract").agg(count("*").alias("n")).filter(is_frequent)
    )
    frequency_rank = row_number().over(Window.orderBy("n", "contract"))
    items = materialize(counts.withColumn("item", frequency_rank))
    baskets = (
        join_skewed(tx_contracts, items.drop("n"), ["contract"])
        .groupBy("tx_hash")
        .agg(sort_array(collect_list("item")).alias("rest"))
        .select(array().cast("array<int>").alias("prefix"), "rest", lit(1).alias("n"))
    )

    projected_baskets = materialize(_project_baskets(baskets))
    pairs = materialize(_count_extensions(projected_baskets).filter(is_frequent))
    frequent_extensions = pairs.groupBy(F.slice("prefix", 1, 1).alias("prefix")).agg(
        collect_list(col("prefix")[1]).alias("partners")
    )
    pruned_baskets = join_skewed(
        projected_baskets, frequent_extensions, ["prefix"]
    ).withColumn("rest", sort_array(array_intersect("rest", "partners")))
    triples = _count_extensions(_project_baskets(pruned_baskets)).filter(is_frequent)
    return _add_itemset_metrics(pairs.union(triples), items, n_baskets)


def _extend_prefix() -> Column:
    return array_append("prefix", col("item")).alias("prefix")


def _project_baskets(baskets: DataFrame) -> DataFrame:
    """Extend the prefix with each item of ``rest`` and sum the counts of identical projections."""
    exploded = baskets.select("*", posexplode("rest").alias("at", "item"))
    suffix = F.slice("rest", col("at") + 2, size("rest")).alias("rest")
    with_suffix = exploded.filter(col("at") + 1 < size("rest"))
    return with_suffix.groupBy(_extend_prefix(), suffix).agg(F.sum("n").alias("n"))


def _count_extensions(baskets: DataFrame) -> DataFrame:
    """Count the baskets containing each one-item extension of a prefix."""
    exploded = baskets.withColumn("item", explode("rest"))
    return exploded.groupBy(_extend_prefix()).agg(F.sum("n").alias("n"))


def _add_itemset_metrics(
    itemsets: DataFrame, items: DataFrame, n_baskets: int
) -> DataFrame:
    members = itemsets.selectExpr(
        "prefix", "n AS n_transactions", "explode(prefix) AS item"
    )
    contract_sets = (
        members.join(items, "item")
        .groupBy("prefix", "n_transactions")
        .agg(
            array_join(sort_array(collect_list("contract")), ",").alias("contract_set"),
            product(try_divide("n", lit(n_baskets))).alias("if_independent"),
        )
    )
    support = try_divide("n_transactions", lit(n_baskets))
    return contract_sets.select(
        "contract_set",
        size("prefix").alias("set_size"),
        "n_transactions",
        support.alias("support"),
        (support / col("if_independent")).alias("lift"),
    )
