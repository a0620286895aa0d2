"""Aggregate compute and storage usage per block and contract.

``steps`` holds calls with ``individual_steps``; ``diffs`` is the output of ``storage_diff_counts``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tollbook.functions.addresses import canonical_address
from tollbook.lots import apply_in_buckets
from tollbook.skew import BUCKET, join_skewed, no_broadcast, with_group_totals

USAGE_KEY = ["block_number", "contract"]


def step_usage(steps: DataFrame) -> DataFrame:
    """Each call as a contribution to ``steps_per_contract`` of its canonical contract."""
    return steps.select(
        "block_number",
        canonical_address("contract").alias("contract"),
        col("individual_steps").alias("steps_per_contract"),
    )


def diff_usage(diffs: DataFrame) -> DataFrame:
    """Each diff count as its contract's ``diffs_per_contract``."""
    return diffs.select(
        *USAGE_KEY, col("updates_per_block").alias("diffs_per_contract")
    )


def contract_steps(steps: DataFrame) -> DataFrame:
    """Sum exclusive steps per block and contract, and add the ``steps_per_block`` total."""
    total = F.sum("steps_per_contract")
    by_contract = (
        step_usage(steps).groupBy(*USAGE_KEY).agg(total.alias("steps_per_contract"))
    )
    return with_group_totals(by_contract, ["block_number"], {"steps_per_block": total})


def contract_diffs(diffs: DataFrame) -> DataFrame:
    """Return storage entry counts per block and contract, with the ``diffs_per_block`` total."""
    # A block's diffs come from a single input row, so they fit in one task.
    total = F.sum("diffs_per_contract").over(Window.partitionBy("block_number"))
    return diff_usage(diffs).withColumn("diffs_per_block", total)


def merge_usage(
    compute: DataFrame, storage: DataFrame, gather: bool = False
) -> DataFrame:
    """Merge compute and storage usage per block and contract, with 0 for a missing side.

    This is a full outer join written as a union and a sum, which needs a single shuffle and
    allows duplicate keys on either side. With ``gather`` it runs in buckets. That reads both
    sides twice, but ``block_totals`` then shuffles one row per block rather than per task.
    """
    steps = compute.selectExpr(
        *USAGE_KEY, "steps_per_contract", "NULL AS diffs_per_contract"
    )
    diffs = storage.selectExpr(
        *USAGE_KEY, "NULL AS steps_per_contract", "diffs_per_contract"
    )
    combined = steps.union(diffs)
    return apply_in_buckets(combined, _sum_usage) if gather else _sum_usage(combined)


def _sum_usage(df: DataFrame) -> DataFrame:
    key = [BUCKET, *USAGE_KEY] if BUCKET in df.columns else USAGE_KEY
    return df.groupBy(*key).agg(
        expr("coalesce(sum(steps_per_contract), 0) AS steps_per_contract"),
        expr("coalesce(sum(diffs_per_contract), 0) AS diffs_per_contract"),
        expr("sum(steps_per_contract) IS NOT NULL AS has_calls"),
    )


def block_totals(usage: DataFrame) -> DataFrame:
    """Sum steps and diffs per block. ``contracts_per_block`` counts only contracts with diffs."""
    return usage.groupBy("block_number").agg(
        expr("sum(steps_per_contract) AS steps_per_block"),
        expr("sum(diffs_per_contract) AS diffs_per_block"),
        expr("count_if(diffs_per_contract > 0) AS contracts_per_block"),
    )


def usage_with_totals(
    usage: DataFrame, charges: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each usage row with its block's totals and charges."""
    per_block = block_totals(usage).join(no_broadcast(charges), "block_number", how)
    return join_skewed(usage, per_block, ["block_number"])
