"""Run each streaming job until it has processed all feed files in ``data_dir``.

Each run writes to a new warehouse in the cluster's shared directory and returns its output table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tollbook.sources.feeds import FeedStreams
from tollbook.sources.warehouse import Warehouse
from tollbook.streaming import activity, fees, monitors, stages


def stream_exclusive_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's exclusive steps, corrected for late-arriving child calls."""
    steps = _run_stream_to_completion(stages.follow_steps, spark, data_dir).steps.read()
    return steps.select(
        "block_number", "trace_id", "contract", "steps", "individual_steps"
    )


def stream_storage_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running storage totals per contract from the state update stream."""
    return stages.storage_totals_table(
        _run_stream_to_completion(stages.follow_diffs, spark, data_dir)
    ).read()


def stream_block_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's fee and builtin gas, updated as transactions arrive."""
    return fees.block_fees_table(
        _run_stream_to_completion(fees.follow_block_fees, spark, data_dir)
    ).read()


def stream_contract_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running fee totals per contract, recomputed when late data changes a block."""
    return fees.live_contract_fees(
        _run_stream_to_completion(fees.follow_contract_fees, spark, data_dir)
    )


def stream_block_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each block is complete in all feeds and ready for attribution."""
    return monitors.readiness_table(
        _run_stream_to_completion(monitors.follow_readiness, spark, data_dir)
    ).read()


def stream_trace_lag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid transactions with no call indexed within an hour, which indicates feed lag."""
    alerts = monitors.alerts_table(
        _run_stream_to_completion(monitors.follow_lag_alerts, spark, data_dir)
    ).read()
    return alerts.select("tx_hash", "block_number", "indexed_at", "actual_fee")


def stream_hourly_contract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's call and step counts per hour of block time."""
    warehouse = _run_stream_to_completion(activity.follow_hourly_load, spark, data_dir)
    return activity.hourly_load_table(warehouse).read()


def stream_sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's activity sessions with the fees spent per session."""
    return activity.sessions_table(
        _run_stream_to_completion(activity.follow_sessions, spark, data_dir)
    ).read()


def _run_stream_to_completion(
    start: Callable[[FeedStreams, Warehouse], StreamingQuery],
    spark: SparkSession,
    data_dir: str,
) -> Warehouse:
    warehouse = Warehouse.fresh(spark)
    start(FeedStreams(spark, data_dir), warehouse).awaitTermination()
    return warehouse
