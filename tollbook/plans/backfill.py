"""Backfill the staging tables over several runs, and summarize what each run wrote."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, pmod, zeroifnull

from tollbook.blocks import BlockRange
from tollbook.plans.stage_loads import load_stages
from tollbook.sources.feeds import Feeds
from tollbook.sources.warehouse import Warehouse

SUMMARY_BATCH_BLOCKS = 100


def first_half(blocks: BlockRange) -> BlockRange:
    """Return the first half, rounded down, of the range's 100-block batches."""
    n_batches = len(range(0, blocks.size, SUMMARY_BATCH_BLOCKS))
    return BlockRange(
        blocks.first, blocks.first + n_batches // 2 * SUMMARY_BATCH_BLOCKS - 1
    )


def backfill(
    feeds: Feeds, warehouse: Warehouse, runs: Sequence[BlockRange]
) -> DataFrame:
    """Load each range in order, and summarize the rows each run added per 100-block batch.

    The stored tables are the only state shared between runs. Batches are aligned to the lowest
    block of any run, and ``loaded_by`` is the one-based run number.
    """
    increments = []
    for run, blocks in enumerate(runs, start=1):
        steps_before = warehouse.steps.version()
        diffs_before = warehouse.diffs.version()
        load_stages(feeds, warehouse, blocks.first, blocks.last)
        steps = warehouse.steps.added_since(steps_before.number)
        diffs = warehouse.diffs.added_since(diffs_before.number)
        combined = steps.unionByName(diffs, allowMissingColumns=True)
        increments.append(combined.withColumn("loaded_by", lit(run)))

    start = min(run.first for run in runs)
    end = max(run.last for run in runs)
    first_block = col("block_number") - pmod(
        col("block_number") - start, SUMMARY_BATCH_BLOCKS
    )
    last_block = least(first_block + SUMMARY_BATCH_BLOCKS - 1, lit(end))
    return (
        reduce(DataFrame.union, increments)
        .groupBy(
            first_block.alias("first_block"),
            last_block.alias("last_block"),
            "loaded_by",
        )
        .agg(
            count("individual_steps").alias("n_calls"),
            zeroifnull(F.sum("individual_steps")).alias("own_steps"),
            count("updates_per_block").alias("n_diff_rows"),
            zeroifnull(F.sum("updates_per_block")).alias("n_updates"),
        )
    )
