"""Incrementally load calls and state updates into the steps and diffs staging tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollbook.plans.failures import failed_update_ranges
from tollbook.plans.late_calls import merge_calls
from tollbook.plans.stage_loads import append_updates
from tollbook.session import run_in_parallel
from tollbook.sources.feeds import FeedStreams, select_stage_columns
from tollbook.sources.rollups import Rollup
from tollbook.sources.warehouse import Warehouse
from tollbook.streaming.upkeep import follow

STORAGE_TOTALS_SCHEMA = (
    "contract string, n_blocks bigint, n_updates bigint, last_block bigint"
)


def follow_steps(feeds: FeedStreams, warehouse: Warehouse) -> StreamingQuery:
    """Merge calls into the steps staging table, correcting parents for late-arriving children."""
    calls = select_stage_columns(feeds.traces())
    return follow(
        feeds,
        warehouse,
        "steps",
        [calls],
        lambda batch_df: merge_calls(warehouse, batch_df),
    )


def storage_totals_table(warehouse: Warehouse) -> Rollup:
    """Return the per-contract storage write rollup: block count, update count and latest block."""

    def to_partial_totals(diffs: DataFrame) -> DataFrame:
        metric_exprs = (
            "1L AS n_blocks",
            "updates_per_block AS n_updates",
            "block_number AS last_block",
        )
        return diffs.selectExpr("contract", *metric_exprs)

    def aggregate_totals(partial_totals: DataFrame) -> DataFrame:
        return partial_totals.groupBy("contract").agg(
            F.sum("n_blocks").alias("n_blocks"),
            F.sum("n_updates").alias("n_updates"),
            F.max("last_block").alias("last_block"),
        )

    snapshot = warehouse.table("live_storage_snapshot", STORAGE_TOTALS_SCHEMA)
    return Rollup(warehouse.diffs, snapshot, to_partial_totals, aggregate_totals)


def follow_diffs(feeds: FeedStreams, warehouse: Warehouse) -> StreamingQuery:
    """Append diffs to their staging table, record failed updates, and maintain storage totals."""

    def process_batch(updates: DataFrame) -> None:
        run_in_parallel(
            feeds.spark,
            lambda: append_updates(warehouse, updates),
            lambda: warehouse.diffs_failures.append_unseen(
                failed_update_ranges(updates), ["first_block", "reason"]
            ),
        )
        storage_totals_table(warehouse).compact()

    return follow(feeds, warehouse, "diffs", [feeds.update_outlines()], process_batch)
