"""Row numbers and running totals without a single-partition sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from tollbook.sources.scratch import materialize

SLICE = "_slice"


def top_rows(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in sort order, with a zero-based ``row_id``.

    Each task keeps only its local top rows, so the window processes at most ``limit`` rows.
    """
    top_n = df.orderBy(*order_by).limit(limit)
    row_id = row_number().over(Window.orderBy(*order_by)).cast("long") - 1
    return top_n.select(row_id.alias("row_id"), "*")


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    running: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``position``, a one-based row number within ``group_by``, and optional running sums.

    ``running`` maps each output column to the column to sum, up to and including the current row.

    Rows are range-partitioned, then materialized so that a retry cannot change the partition
    boundaries. Each partition is numbered independently, then offset by the same group's totals
    from earlier partitions. Only one group can continue into a partition, so there is at most
    one offset per partition to broadcast.
    """
    terms = {
        "position": lit(1),
        **{dst: col(src) for dst, src in (running or {}).items()},
    }
    slice_key = [*group_by, SLICE]
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            SLICE, spark_partition_id()
        )
    )

    offset_window = (
        Window.partitionBy(*group_by)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*slice_key)
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
        .select(
            *slice_key, *(F.sum(name).over(offset_window).alias(name) for name in terms)
        )
        .filter("position > 0")
    )

    local_window = (
        Window.partitionBy(*slice_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = [
        (zeroifnull(n) + F.sum(term).over(local_window)).alias(n)
        for n, term in terms.items()
    ]
    return partitioned.join(broadcast(offsets), slice_key, "left").select(
        *df.columns, *totals
    )
