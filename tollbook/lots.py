"""Run block-local transformations with a single shuffle.

Adjacent blocks are grouped into buckets of bounded size. Any aggregation whose keys include
``BUCKET`` then needs no further shuffle, and the result already has the layout of a block table.
Adjacent blocks repeat hashes and addresses, so the shuffle data also compresses well.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    when,
    zeroifnull,
)

from tollbook.skew import BUCKET, num_shuffle_partitions
from tollbook.sources.scratch import materialize

BLOCKS_PER_BUCKET = 1000
ROWS_PER_LOT = 250_000


def apply_in_buckets(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    block_sizes: DataFrame | None = None,
    span: int = BLOCKS_PER_BUCKET,
) -> DataFrame:
    """Apply ``work`` to all ``rows``, which it gets with a ``LOT`` column and partitioned by it.

    A lot is a run of ``span`` blocks, or a share of the blocks of a busy run. Blocks too large for
    any lot are never gathered: ``work`` gets them in a second call, without that column.
    ``sizes`` has the ``count`` of rows that each block stands for, if that is already known.
    """
    if block_sizes is None:
        block_sizes = df.groupBy("block_number").count()
    range_start = expr(f"block_number - pmod(block_number, {span})")
    oversized_blocks = collect_list(
        when(col("count") > ROWS_PER_LOT, col("block_number"))
    )
    range_stats = block_sizes.groupBy(range_start.alias(BUCKET)).agg(
        F.sum("count").alias("_n"), oversized_blocks.alias("_crowded")
    )
    totals = count("*"), zeroifnull(F.sum("_n")), zeroifnull(F.max("_n"))
    n_ranges, n_rows, max_range_rows = range_stats.agg(*totals).first()
    n_partitions = max(
        min(n_ranges, num_shuffle_partitions(df)), n_rows // ROWS_PER_LOT + 1
    )

    def transform_buckets(bucketed: DataFrame) -> DataFrame:
        return transform(
            bucketed.select(*df.columns, BUCKET).repartition(n_partitions, BUCKET)
        ).drop(BUCKET)

    bucketed = df.withColumn(BUCKET, range_start)
    if max_range_rows <= ROWS_PER_LOT:
        return transform_buckets(bucketed)
    skewed_ranges = materialize(range_stats.filter(col("_n") > ROWS_PER_LOT))
    bucketed = bucketed.join(broadcast(skewed_ranges), BUCKET, "left")
    salt = expr(f"pmod(xxhash64(block_number), coalesce(_n, 0) DIV {ROWS_PER_LOT} + 1)")
    is_oversized = expr("array_contains(_crowded, block_number) IS TRUE")
    bucketed_result = transform_buckets(
        bucketed.filter(~is_oversized).withColumn(BUCKET, col(BUCKET) + salt)
    )
    oversized_result = transform(bucketed.filter(is_oversized).select(*df.columns))
    return bucketed_result.unionByName(
        oversized_result.hint("rebalance", "block_number")
    )
