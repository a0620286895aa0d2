"""A monthly ledger of each contract's fees."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tollbook.functions.amounts import stable_sum
from tollbook.functions.dates import utc_month
from tollbook.skew import join_skewed
from tollbook.sources.tables import Table
from tollbook.sources.warehouse import Warehouse


def ledger_table(warehouse: Warehouse) -> Table:
    """Return the ledger table, partitioned by month (e.g. 202401)."""
    return warehouse.table(
        "fee_ledger",
        "round_month date, contract string, n_blocks bigint, l1_fee double, l2_fee double",
        partition_by="year(round_month) * 100 + month(round_month)",
    )


def post_months(
    headers: DataFrame, warehouse: Warehouse, months: Collection[date] | None = None
) -> None:
    """Post the stored fee shares of the given UTC months, or of every month in ``headers``.

    This keeps the ledger consistent with the report, including repairs. Only the posted months are
    overwritten, atomically, so the fee tables should cover those months in full. A block's month
    comes from its header, and only the blocks near those headers are read.
    """
    ledger = ledger_table(warehouse)
    block_months = headers.select(
        "block_number", utc_month("block_time").alias("round_month")
    )
    if months is not None:
        block_months = block_months.filter(
            col("round_month").isin([m.replace(day=1) for m in months])
        )
    shares = join_skewed(
        warehouse.fee_shares.read_near(block_months), block_months, ["block_number"]
    )
    postings = shares.groupBy("round_month", "contract").agg(
        count("*").alias("n_blocks"),
        zeroifnull(stable_sum("l1_fee")).alias("l1_fee"),
        zeroifnull(stable_sum("l2_fee")).alias("l2_fee"),
    )
    ledger.replace(postings, ledger.partitions_of(block_months))


def read_ledger(warehouse: Warehouse) -> DataFrame:
    """Return the ledger with ``fee_to_date``, computed on read so months update independently."""
    to_date_window = Window.partitionBy("contract").orderBy("round_month")
    running_total = F.sum(col("l1_fee") + col("l2_fee")).over(to_date_window)
    return ledger_table(warehouse).read().withColumn("fee_to_date", running_total)
