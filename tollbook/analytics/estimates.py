"""Approximate fee quantiles with sketches, and the fee ranking with a sample of blocks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    lit,
    percentile_approx,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tollbook.functions.amounts import stable_sum, wei_to_eth
from tollbook.functions.dates import utc_date
from tollbook.operators.attribution import Attribution, stage_usage
from tollbook.operators.calltree import with_exclusive_steps
from tollbook.operators.ordering import top_rows
from tollbook.operators.storage import storage_diff_counts, filter_usable_updates
from tollbook.sources.feeds import Feeds
from tollbook.sources.tables import Table
from tollbook.sources.warehouse import Warehouse

QUANTILES = {"p50_fee": 0.5, "p90_fee": 0.9, "p99_fee": 0.99}
QUANTILE_ACCURACY = 2000
SAMPLE_BLOCKS = 2000


def estimate_fee_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate fee quantiles per UTC day and transaction type, with at most 0.05% rank error."""
    estimates = percentile_approx(
        col("actual_fee").cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        transactions.filter("actual_fee IS NOT NULL")
        .groupBy(utc_date("block_time").alias("fee_date"), "tx_type")
        .agg(
            count("*").alias("n_fees"),
            F.max("actual_fee").alias("max_fee"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def sample_table(warehouse: Warehouse) -> Table:
    """Return the table of sampled blocks with their charges and sampling weights."""
    return warehouse.table(
        "sampled_blocks",
        "block_number bigint, block_fee decimal(38,0), builtin_gas decimal(38,2), weight double",
    )


def sample_blocks(charges: DataFrame, size: int = SAMPLE_BLOCKS) -> DataFrame:
    """Sample at most ``size`` blocks, favoring larger fees, and add their sampling ``weight``.

    Uses priority sampling (Duffield et al., 2007). Weighted sums over the sample are unbiased,
    and a block with a dominant fee is always included, with weight 1. The uniform draw is derived
    from a hash of the block number, so the sample is deterministic.
    """
    abs_fee = F.abs(zeroifnull(col("block_fee").cast("double")))
    uniform_draw = (shiftrightunsigned(xxhash64("block_number"), 11) + 1) / float(2**53)
    with_priority = charges.withColumn("priority", abs_fee / uniform_draw)
    top_blocks = top_rows(with_priority, [desc("priority"), "block_number"], size + 1)

    first_excluded_priority = when(col("row_id") == size, col("priority"))
    threshold = F.max(first_excluded_priority).over(Window.partitionBy())
    weighted_blocks = top_blocks.withColumn(
        "weight", greatest(lit(1.0), try_divide(threshold, abs_fee))
    )
    return weighted_blocks.filter(col("row_id") < size).drop("row_id", "priority")


def estimate_fees(feeds: Feeds, sample: DataFrame) -> DataFrame:
    """Estimate contract fees from the output of ``sample_blocks``, scaling blocks by their weight.

    The sample size is bounded, so its block numbers are pushed down to the scans as a filter.
    """
    block_numbers = ", ".join(
        str(number) for (number,) in sample.select("block_number").collect()
    )
    block_filter = f"block_number IN ({block_numbers or 'NULL'})"
    usage = stage_usage(
        with_exclusive_steps(feeds.calls("contract", "steps").filter(block_filter)),
        storage_diff_counts(
            filter_usable_updates(feeds.update_outlines().filter(block_filter))
        ),
    )
    weighted_fee = (zeroifnull("l1_fee") + zeroifnull("l2_fee")) * col("weight")
    return (
        Attribution(usage, sample)
        .shares()
        .withColumn("scaled", weighted_fee)
        .groupBy("contract")
        .agg(
            count("*").alias("n_sampled_blocks"),
            wei_to_eth(stable_sum("scaled")).alias("estimated_fee_eth"),
        )
    )
