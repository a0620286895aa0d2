"""Per-contract user analytics.

A contract's users are the senders of the transactions in which it has an execution call; a
contract is never its own user. ``visits`` arguments take the output of ``get_contract_visits``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    min_by,
    months_between,
    row_number,
)

from tollbook.functions.addresses import canonical_address
from tollbook.functions.dates import utc_month
from tollbook.functions.hex_text import packed
from tollbook.operators.calltree import filter_execution_calls
from tollbook.skew import join_skewed
from tollbook.sources.feeds import Feeds, deduplicate_transactions
from tollbook.sources.tables import Table
from tollbook.sources.warehouse import Warehouse

TOP_SENDERS = 10
SKETCH_PRECISION = 13


def get_contract_visits(feeds: Feeds, pack: bool = False) -> DataFrame:
    """Return one row per contract and user transaction, with ``user`` and ``block_time``.

    If ``pack`` is true, hashes and addresses are encoded with ``packed``.
    """
    calls = filter_execution_calls(feeds.traces()).select(
        "tx_hash", canonical_address("contract").alias("contract")
    )
    transactions = feeds.transaction_rows().select(
        "tx_hash", canonical_address("sender").alias("user"), "block_time"
    )
    if pack:
        calls = packed(calls)
        transactions = packed(transactions)
    visits = join_skewed(
        calls.distinct(), deduplicate_transactions(transactions), ["tx_hash"]
    )
    return visits.filter(col("contract") != col("user"))


def compute_top_sender_shares(visits: DataFrame) -> DataFrame:
    """Compute each contract's user count, top sender and top ten senders' share of transactions.

    Spark applies the rank filter in every task before the shuffle, so a popular contract
    contributes ten rows per task to the window rather than all its users.
    """
    per_user = visits.groupBy("contract", "user").agg(count("*").alias("sent"))
    totals = per_user.groupBy("contract").agg(
        count("*").alias("n_users"), F.sum("sent").alias("n_transactions")
    )
    rank_window = Window.partitionBy("contract").orderBy(desc("sent"), "user")
    top_senders = (
        per_user.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= TOP_SENDERS)
        .groupBy("contract")
        .agg(
            min_by("user", "place").alias("top_sender"), F.sum("sent").alias("top_sent")
        )
    )
    share = (col("top_sent") / col("n_transactions")).alias("top_ten_share")
    return totals.join(top_senders, "contract").select(
        *totals.columns, "top_sender", share
    )


def compute_monthly_cohorts(visits: DataFrame) -> DataFrame:
    """Compute active users and retention by contract, cohort month and months since first use."""
    months = collect_set(utc_month("block_time")).alias("months")
    user_months = (
        visits.groupBy("contract", "user")
        .agg(months)
        .select("contract", array_min("months").alias("cohort_month"), "months")
        .withColumn("month", explode("months"))
    )
    month_offset = (
        months_between("month", "cohort_month").cast("int").alias("months_later")
    )
    cohorts = user_months.groupBy("contract", "cohort_month", month_offset).agg(
        count("*").alias("n_users")
    )
    cohort_size = F.max("n_users").over(Window.partitionBy("contract", "cohort_month"))
    return cohorts.withColumn("retention", col("n_users") / cohort_size)


def sketch_table(warehouse: Warehouse) -> Table:
    """Return the table of HyperLogLog user sketches per contract and month."""
    return warehouse.table(
        "user_sketches",
        "contract string, usage_month date, users binary",
        partition_by="year(usage_month) * 100 + month(usage_month)",
    )


def update_user_sketches(warehouse: Warehouse, visits: DataFrame) -> None:
    """Append sketches of ``visits``. Reprocessing the same visits does not double-count users."""
    table = sketch_table(warehouse)
    monthly = visits.groupBy("contract", utc_month("block_time").alias("usage_month"))
    table.append(monthly.agg(hll_sketch_agg("user", SKETCH_PRECISION).alias("users")))


def estimate_distinct_users(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct users per contract, with about 1% error."""
    monthly = sketches.groupBy("contract", "usage_month").agg(
        hll_union_agg("users").alias("users")
    )
    cumulative_sketch = hll_union_agg("users").over(
        Window.partitionBy("contract").orderBy("usage_month")
    )
    return monthly.select(
        "contract",
        "usage_month",
        hll_sketch_estimate("users").alias("approx_users"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_users_to_date"),
    )
