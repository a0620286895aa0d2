"""Streaming jobs that monitor block completeness and lag between feeds."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from tollbook.functions.dates import micros, micros_between
from tollbook.operators.storage import filter_usable_updates
from tollbook.session import run_in_parallel
from tollbook.skew import join_skewed
from tollbook.sources.feeds import FeedStreams
from tollbook.sources.tables import BlockTable
from tollbook.sources.warehouse import Warehouse
from tollbook.streaming.upkeep import follow, refresh_changed_partitions

TRANSACTION_KEY = ["block_number", "tx_hash"]
PAID_TRANSACTION_SCHEMA = (
    "tx_hash string, indexed_at timestamp, actual_fee decimal(38,0)"
)
ALLOWED_LAG = timedelta(hours=1)


def readiness_table(warehouse: Warehouse) -> BlockTable:
    """Return the table of missing data and attribution readiness for each block with a header."""
    return warehouse.block_table(
        "block_readiness",
        """missing_transactions bigint, untraced_transactions bigint,
        has_state boolean, ready boolean""",
    )


def follow_readiness(feeds: FeedStreams, warehouse: Warehouse) -> StreamingQuery:
    """Track which blocks have all their transactions, calls for each, and a usable state update."""
    arrivals_table = warehouse.block_table(
        "block_readiness_sightings", "feed string, tx_hash string, tx_count int"
    )

    def process_batch(*arrival_dfs: DataFrame) -> None:
        arrivals_table.append_unseen(
            reduce(DataFrame.union, arrival_dfs), [*TRANSACTION_KEY, "feed"]
        )
        refresh_changed_partitions(
            readiness_table(warehouse), [arrivals_table], block_status
        )

    input_streams = [
        _to_feed_arrivals(feeds.headers(), "header", tx_count="tx_count"),
        _to_feed_arrivals(feeds.transaction_rows(), "transaction", tx_hash="tx_hash"),
        _to_feed_arrivals(feeds.traces(), "call", tx_hash="tx_hash"),
        _to_feed_arrivals(filter_usable_updates(feeds.update_outlines()), "state"),
    ]
    return follow(feeds, warehouse, "readiness", input_streams, process_batch)


def block_status(arrivals: DataFrame) -> DataFrame:
    """Compute the readiness of each block that has a header in ``arrivals``."""
    per_transaction = arrivals.groupBy(*TRANSACTION_KEY).agg(
        expr("max(tx_count) FILTER (WHERE feed = 'header') AS tx_count"),
        expr("bool_or(feed = 'transaction') AS is_reported"),
        expr("bool_or(feed = 'call') AS is_traced"),
        expr("bool_or(feed = 'state') AS has_state"),
    )
    per_block = per_transaction.groupBy("block_number").agg(
        expr("max(tx_count) - count_if(is_reported) AS missing_transactions"),
        expr("count_if(is_reported AND NOT is_traced) AS untraced_transactions"),
        expr("bool_or(has_state) AS has_state"),
    )
    is_ready = expr(
        "missing_transactions = 0 AND untraced_transactions = 0 AND has_state"
    )
    return per_block.filter("missing_transactions IS NOT NULL").withColumn(
        "ready", is_ready
    )


def alerts_table(warehouse: Warehouse) -> BlockTable:
    """Return the table of paid transactions still missing a call indexed within an hour of them."""
    return warehouse.block_table("lag_alerts", PAID_TRANSACTION_SCHEMA)


def follow_lag_alerts(feeds: FeedStreams, warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that raises an alert for each unmatched paid transaction.

    The alert is cleared if a call indexed within ``ALLOWED_LAG`` of the transaction arrives later.
    """
    paid_tx_table = warehouse.block_table(
        "lag_alerts_transactions", PAID_TRANSACTION_SCHEMA
    )
    calls_table = warehouse.block_table(
        "lag_alerts_calls", "tx_hash string, traced_at timestamp"
    )

    def process_batch(transactions: DataFrame, calls: DataFrame) -> None:
        run_in_parallel(
            feeds.spark,
            lambda: paid_tx_table.append_unseen(transactions, TRANSACTION_KEY),
            lambda: calls_table.append_unseen(calls, calls.columns),
        )
        refresh_changed_partitions(
            alerts_table(warehouse),
            [paid_tx_table, calls_table],
            unmatched_transactions,
        )

    paid_transactions = feeds.transaction_rows().filter("actual_fee > 0")
    input_streams = [
        paid_transactions.select(*TRANSACTION_KEY, "indexed_at", "actual_fee"),
        feeds.traces().select(*TRANSACTION_KEY, col("indexed_at").alias("traced_at")),
    ]
    return follow(feeds, warehouse, "lag_alerts", input_streams, process_batch)


def unmatched_transactions(transactions: DataFrame, calls: DataFrame) -> DataFrame:
    """Return transactions with no call indexed within ``ALLOWED_LAG`` before or after them."""
    within_allowed_lag = F.abs(micros_between("indexed_at", "traced_at")) <= micros(
        ALLOWED_LAG
    )
    matched = join_skewed(calls, transactions, TRANSACTION_KEY).filter(
        within_allowed_lag
    )
    return transactions.join(
        matched.select(TRANSACTION_KEY).distinct(), TRANSACTION_KEY, "anti"
    )


def _to_feed_arrivals(
    df: DataFrame, feed_name: str, tx_hash: str = "''", tx_count: str = "0"
) -> DataFrame:
    return df.selectExpr(
        "block_number",
        f"'{feed_name}' AS feed",
        f"{tx_hash} AS tx_hash",
        f"{tx_count} AS tx_count",
    )
