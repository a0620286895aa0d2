"""Maintain the tables of block ranges that failed to load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit

from tollbook.blocks import BlockRange
from tollbook.operators.gaps import subtract_blocks
from tollbook.operators.storage import failure_reason
from tollbook.sources.tables import Table


def failed_update_ranges(updates: DataFrame) -> DataFrame:
    """Return the unusable responses in ``updates`` as single-block ranges for a failures table."""
    failures = updates.select(
        col("block_number").alias("first_block"),
        col("block_number").alias("last_block"),
        failure_reason().alias("reason"),
        col("error").alias("detail"),
    )
    return failures.filter("reason IS NOT NULL").distinct()


def record_failures(
    failures: Table, batch: BlockRange, new_failures: DataFrame
) -> None:
    """Replace the failures recorded for ``batch``, trimming existing ranges that overlap it."""
    existing = failures.read()
    before_batch = existing.filter(col("first_block") < batch.first).withColumn(
        "last_block", least("last_block", lit(batch.first - 1))
    )
    after_batch = existing.filter(col("last_block") > batch.last).withColumn(
        "first_block", greatest("first_block", lit(batch.last + 1))
    )
    failures.replace(before_batch.union(new_failures).union(after_batch))


def clear_failures(failures: Table, loaded: DataFrame) -> None:
    """Remove the blocks in ``loaded`` from the recorded failure ranges."""
    if failures.version().folders:
        blocks = loaded.select("block_number").distinct()
        failures.replace(subtract_blocks(failures.read(), blocks))
