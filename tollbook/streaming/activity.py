"""Streaming jobs for hourly load per contract and sessionization per sender."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tollbook.functions.addresses import canonical_address
from tollbook.functions.dates import (
    is_late,
    micros,
    micros_between,
    period_number,
    utc_hour,
)
from tollbook.skew import join_skewed
from tollbook.sources.feeds import FeedStreams
from tollbook.sources.schemas import CALL_KEY
from tollbook.sources.tables import Table
from tollbook.sources.warehouse import Warehouse
from tollbook.streaming.upkeep import (
    WEEK_SECONDS,
    weekly_partition_expr,
    merge_new_facts,
    follow,
)

HOURLY_LOAD_SCHEMA = """contract string, hour_start timestamp,
    n_calls bigint, inclusive_steps bigint, n_late bigint"""
SESSIONS_SCHEMA = """sender string, session_start timestamp, session_end timestamp,
    n_transactions bigint, fee_wei decimal(38,0)"""
SESSION_GAP = timedelta(minutes=30)


def hourly_load_table(warehouse: Warehouse) -> Table:
    """Open the table of calls, inclusive steps and late calls per contract and UTC block hour."""
    return warehouse.table(
        "hourly_load", HOURLY_LOAD_SCHEMA, weekly_partition_expr("hour_start")
    )


def follow_hourly_load(feeds: FeedStreams, warehouse: Warehouse) -> StreamingQuery:
    """Start a query that aggregates new calls by contract and hour, with no late-data cutoff."""
    facts = warehouse.block_table(
        "hourly_load_calls", f"trace_id string, {HOURLY_LOAD_SCHEMA}"
    )
    hourly_load = hourly_load_table(warehouse)

    def merge_hourly_totals(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in ("n_calls", "inclusive_steps", "n_late")
        ]
        return (
            existing_df.union(new_df.select(existing_df.columns))
            .groupBy("contract", "hour_start")
            .agg(*sums)
        )

    def process_batch(calls_df: DataFrame) -> None:
        facts.append_unseen(calls_df, CALL_KEY)
        merge_new_facts(
            hourly_load, facts, hourly_load.partitions_of, merge_hourly_totals
        )

    call_metrics_df = feeds.traces().select(
        *CALL_KEY,
        canonical_address("contract").alias("contract"),
        utc_hour("block_time").alias("hour_start"),
        lit(1).alias("n_calls"),
        col("steps").alias("inclusive_steps"),
        is_late().cast("int").alias("n_late"),
    )
    return follow(feeds, warehouse, "hourly_load", [call_metrics_df], process_batch)


def sessions_table(warehouse: Warehouse) -> Table:
    """Open the table of transaction sessions per sender, including sessions still in progress."""
    return warehouse.table(
        "sender_sessions", SESSIONS_SCHEMA, weekly_partition_expr("session_end")
    )


def follow_sessions(feeds: FeedStreams, warehouse: Warehouse) -> StreamingQuery:
    """Start a query that sessionizes transactions. A gap of over 30 minutes ends a session."""
    facts = warehouse.block_table(
        "sender_sessions_transactions", f"tx_hash string, {SESSIONS_SCHEMA}"
    )
    sessions = sessions_table(warehouse)

    def get_affected_partitions(new_df: DataFrame) -> set[int]:
        return {
            *sessions.partitions_of(new_df),
            *sessions.partitions_of(_find_mergeable_sessions(sessions, new_df)),
        }

    def merge_new_sessions(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return merge_sessions(existing_df.union(new_df.select(existing_df.columns)))

    def process_batch(batch_df: DataFrame) -> None:
        facts.append_unseen(batch_df, ["tx_hash"])
        merge_new_facts(sessions, facts, get_affected_partitions, merge_new_sessions)

    transactions_df = feeds.transaction_rows().filter("sender IS NOT NULL")
    single_tx_sessions_df = transactions_df.select(
        "block_number",
        "tx_hash",
        canonical_address("sender").alias("sender"),
        col("block_time").alias("session_start"),
        col("block_time").alias("session_end"),
        lit(1).alias("n_transactions"),
        zeroifnull("actual_fee").alias("fee_wei"),
    )
    return follow(feeds, warehouse, "sessions", [single_tx_sessions_df], process_batch)


def merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge each sender's sessions that overlap or are at most ``SESSION_GAP`` apart.

    Sessions that start in the same half-hour bucket are pre-aggregated before the shuffle, so even
    the busiest sender contributes at most 48 rows per day to the window.
    """
    preaggregated_df = _combine_sessions(
        sessions_df, period_number("session_start", SESSION_GAP)
    )
    window = Window.partitionBy("sender").orderBy("session_start")
    max_prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = micros_between(max_prev_end, "session_start") > micros(SESSION_GAP)
    sessionized_df = preaggregated_df.withColumn(
        "after_pause", is_new_session
    ).withColumn("session", count_if("after_pause").over(window))
    return _combine_sessions(sessionized_df, col("session"))


def _find_mergeable_sessions(sessions: Table, new_df: DataFrame) -> DataFrame:
    """Return existing sessions within ``SESSION_GAP`` of their sender's range in ``new_df``."""
    gap = micros(SESSION_GAP)
    bounds = F.min(unix_micros("session_start") - gap), F.max(
        unix_micros("session_end") + gap
    )
    partitions = sessions.version().folders
    earliest, latest = new_df.agg(*bounds).first() if partitions else (None, None)
    if earliest is None:
        return sessions.read([])
    # In weeks after the new rows, file statistics prune all but sessions that began much earlier.
    weeks = [week for week in partitions if week >= earliest // (WEEK_SECONDS * 10**6)]
    candidates_df = sessions.read(weeks).filter(
        col("session_start") <= timestamp_micros(lit(latest))
    )
    sender_bounds_df = (
        new_df.groupBy("sender").agg(*bounds).toDF("sender", "earliest", "latest")
    )
    return join_skewed(candidates_df, sender_bounds_df, ["sender"]).filter(
        "unix_micros(session_start) <= latest AND unix_micros(session_end) >= earliest"
    )


def _combine_sessions(sessions_df: DataFrame, group_key: Column) -> DataFrame:
    combined_df = sessions_df.groupBy("sender", group_key.alias("group")).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n_transactions").alias("n_transactions"),
        F.sum("fee_wei").alias("fee_wei"),
    )
    return combined_df.drop("group")
