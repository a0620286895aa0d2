"""Find ranges of block numbers that are missing from a table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lag,
    lit,
    shiftright,
    size,
    sort_array,
    when,
)

from tollbook.blocks import BlockRange

CHUNK_BITS = 14


def find_missing_ranges(df: DataFrame, expected: BlockRange) -> DataFrame:
    """Return the maximal ranges (``first_block``, ``last_block``) of ``expected`` with no rows.

    The expected blocks are never enumerated. Present blocks are compared with their neighbours
    in chunks of 2**14 numbers, and only each chunk's min and max are compared across chunks.
    """
    sentinels = df.sparkSession.range(0, 2, numPartitions=1).select(
        when(col("id") == 0, expected.first - 1)
        .otherwise(expected.last + 1)
        .cast("long")
    )
    present = df.filter(expected.covers()).select("block_number").union(sentinels)
    chunks = present.groupBy(shiftright("block_number", CHUNK_BITS).alias("chunk")).agg(
        sort_array(collect_set("block_number")).alias("blocks")
    )

    adjacent_pairs = arrays_zip("blocks", F.slice("blocks", 2, size("blocks")))
    in_chunk = chunks.select(inline(adjacent_pairs).alias("below", "above"))
    cross_chunk = chunks.select(
        lag(array_max("blocks")).over(Window.orderBy("chunk")).alias("below"),
        array_min("blocks").alias("above"),
    )
    gaps = in_chunk.union(cross_chunk).selectExpr(
        "below + 1 AS first_block", "above - 1 AS last_block"
    )
    return gaps.filter("first_block <= last_block")


def subtract_blocks(ranges: DataFrame, blocks: DataFrame) -> DataFrame:
    """Remove distinct ``blocks`` from ranges (``first_block``, ``last_block``, other columns).

    All blocks in a range share the common bit prefix of its bounds. Using that prefix as the
    join key matches each block to its range without a cross join.
    """
    low_bits = "length(bin(first_block ^ last_block))"
    high_bits = "IF(low_bits = 64, 0L, shiftright({}, low_bits)) AS high_bits".format
    keyed = ranges.selectExpr("*", f"{low_bits} AS low_bits")
    # Safe to collect: there are at most 64 distinct values.
    bit_widths = [n for (n,) in keyed.select("low_bits").distinct().collect()]
    probes = blocks.withColumn("low_bits", explode(lit(bit_widths).cast("array<int>")))
    matched_block = expr(
        "IF(block_number BETWEEN first_block AND last_block, block_number, NULL)"
    )
    subranges = expr(
        """inline(zip_with(array(first_block - 1) || cuts, cuts || array(last_block + 1),
        (below, above) -> struct(below + 1 AS first_block, above - 1 AS last_block)))"""
    )
    other_cols = [
        name for name in ranges.columns if name not in ("first_block", "last_block")
    ]
    return (
        keyed.selectExpr("*", high_bits("first_block"))
        .join(
            probes.selectExpr("*", high_bits("block_number")),
            ["low_bits", "high_bits"],
            "left",
        )
        .groupBy(*ranges.columns)
        .agg(sort_array(collect_set(matched_block)).alias("cuts"))
        .select(subranges, *other_cols)
        .filter("first_block <= last_block")
    )
