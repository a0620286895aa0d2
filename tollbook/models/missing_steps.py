"""Impute missing step counts for calls, which attribution otherwise treats as zero.

A function's exclusive steps vary little, while its subcalls vary a lot. The model therefore
estimates exclusive steps per contract and function, and sums them over a call's subtree.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expm1,
    expr,
    lit,
    log1p,
    when,
    xxhash64,
    zeroifnull,
)

from tollbook.functions.addresses import canonical_address
from tollbook.functions.paths import links_to_top
from tollbook.operators.calltree import (
    NODE_KEY,
    explode_ancestor_paths,
    with_node_hash,
    with_exclusive_usage,
)
from tollbook.skew import join_skewed, no_broadcast, with_group_totals
from tollbook.sources.schemas import CALL_KEY
from tollbook.sources.scratch import materialize_with_metric

TEST_HASH_SUFFIX = "0"
# Weight, in calls, given to the parent group's mean when smoothing a subgroup's mean.
PRIOR_WEIGHT = 0.5


def impute_steps(calls: DataFrame) -> DataFrame:
    """Return ``predicted_steps`` for each call in the ``missing`` or held-out ``test`` split."""
    calls, global_mean = materialize_with_metric(
        _build_observations(calls), avg("log_own")
    )

    routine_stats = calls.groupBy("kind", "routine").agg(
        F.sum("log_own").alias("total"), F.count("log_own").alias("n")
    )
    pooled_stats = with_group_totals(
        routine_stats, ["kind"], {"kind_total": F.sum("total"), "kind_n": F.sum("n")}
    )
    log_estimate = _smoothed_mean(
        "total", "n", _smoothed_mean("kind_total", "kind_n", lit(global_mean))
    )
    estimates = pooled_stats.select(
        "kind", "routine", expm1(log_estimate).alias("typical")
    )

    call_estimates = join_skewed(calls, estimates, ["kind", "routine"]).select(
        *CALL_KEY, "typical"
    )
    subtree_totals = (
        explode_ancestor_paths(call_estimates, links_to_top("trace_id"))
        .groupBy(*NODE_KEY)
        .agg(F.sum("typical").alias("predicted_steps"))
    )
    calls_to_predict = with_node_hash(calls.filter("data_split != 'train'"))
    return calls_to_predict.join(no_broadcast(subtree_totals), NODE_KEY).select(
        *CALL_KEY, "data_split", "actual_steps", "predicted_steps"
    )


def _build_observations(calls: DataFrame) -> DataFrame:
    """Return each call, with ``log_own`` set only if it and all its children are training calls."""
    split = (
        when(col("n_steps").isNull(), "missing")
        .when(col("tx_hash").endswith(TEST_HASH_SUFFIX), "test")
        .otherwise("train")
    )
    masked = calls.select(
        *CALL_KEY,
        split.alias("data_split"),
        col("n_steps").alias("actual_steps"),
        xxhash64("function").alias("kind"),
        xxhash64(canonical_address("contract"), "trace_type").alias("routine"),
        when(split == "train", col("n_steps")).otherwise(0).alias("known"),
        (split != "train").cast("int").alias("hidden"),
    )
    exclusive_usage = with_exclusive_usage(
        masked, {"known": "known", "hidden": "hidden"}
    )
    is_valid_sample = expr("data_split = 'train' AND hidden = 0 AND known >= 0")
    return exclusive_usage.withColumn(
        "log_own", when(is_valid_sample, log1p("known"))
    ).drop("known", "hidden")


def _smoothed_mean(total: str, count: str, prior: Column) -> Column:
    return (zeroifnull(total) + PRIOR_WEIGHT * prior) / (col(count) + PRIOR_WEIGHT)
