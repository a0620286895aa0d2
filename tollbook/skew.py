"""Deduplication, joins and group aggregates that tolerate data skew."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, shiftright

ROUTE = "_route"
# DataFrames with this column are partitioned by it, with all rows of a block in the same bucket.
BUCKET = "_lot"


def deduplicate(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per key, assuming rows with equal keys are identical.

    Partial aggregation merges duplicates before the shuffle. ``dropDuplicates`` would do the same,
    but it is replanned for every use of its result, which prevents reuse of downstream shuffles.
    """
    columns = df.columns
    keys = [BUCKET, *keys] if BUCKET in columns else keys
    agg_exprs = [
        F.expr(f"first(`{name}`) AS `{name}`") for name in columns if name not in keys
    ]
    return (
        df.groupBy(*keys).agg(*agg_exprs).select(*columns)
        if agg_exprs
        else df.distinct()
    )


def no_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent broadcasting when an input grows with the feeds.

    Spark estimates size from compressed files, which can be far smaller than the data in memory.
    """
    return df.hint("merge")


def join_skewed(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key in ``left``.

    Spark splits a skewed join partition only if both inputs come directly from a shuffle and no
    downstream operator relies on the join's partitioning. An aggregation on the same key just
    before or after the join silently prevents this. Adding a hash of the keys as an extra join
    key gives the join its own partitioning. A small input is still broadcast.
    """
    schema = left.schema
    cast_keys = ", ".join(
        f"CAST(`{key}` AS {schema[key].dataType.simpleString()})" for key in keys
    )
    key_hash = F.expr(f"xxhash64({cast_keys})")
    left_hashed = left.withColumn(ROUTE, key_hash)
    right_hashed = right.withColumn(ROUTE, key_hash)
    return left_hashed.join(right_hashed, [ROUTE, *keys], how).drop(ROUTE)


def filter_by_blocks(
    df: DataFrame, blocks: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows of ``df`` whose block is in ``blocks``, or exclude them with ``left_anti``.

    The blocks are broadcast as a bitmap, one row per 64 block numbers, to avoid shuffling ``df``.
    """
    word_index = shiftright("block_number", 6)
    bit_mask = F.expr("shiftleft(1L, int(block_number & 63))")
    bitmap = blocks.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    in_bitmap = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(broadcast(bitmap), in_bitmap, how)


def with_group_totals(
    df: DataFrame, keys: list[str], agg_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add named group aggregates to each row without moving a whole group into one task."""
    group_totals = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return join_skewed(df, group_totals, keys)


def repartition_for_explode(df: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions before an explode.

    AQE would size the partitions from the unexploded data and create too few.
    """
    return df.repartition(num_shuffle_partitions(df), *keys)


def num_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
