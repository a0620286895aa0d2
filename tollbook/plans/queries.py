"""Entry points that run each batch job once over all blocks of the feeds in ``data_dir``.

Each run writes to a new warehouse in the cluster's shared folder and returns the stored result.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds, zeroifnull

from tollbook.blocks import ALL_BLOCKS
from tollbook.operators.attribution import (
    Attribution,
    diff_counts_from_feed,
    feed_usage,
)
from tollbook.operators.calltree import with_exclusive_steps
from tollbook.operators.charges import block_charges, filter_metered_blocks
from tollbook.operators.names import look_up_names
from tollbook.operators.usage import contract_diffs, contract_steps, usage_with_totals
from tollbook.plans import ledger, name_files, refetches, rewards, storage_state
from tollbook.plans.backfill import backfill, first_half
from tollbook.session import run_in_parallel
from tollbook.sources.feeds import Feeds
from tollbook.sources.scratch import new_scratch_folder
from tollbook.sources.tables import Table
from tollbook.sources.warehouse import Warehouse

# Only blocks with a transaction have fees, so the calls need not be read to find the range.
ATTRIBUTED_FEEDS = ("chain_transactions", "state_updates")


def stage_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill half the chain, resume over the full range, and show which run loaded each batch."""
    feeds = Feeds(spark, data_dir)
    blocks = feeds.extent("block_headers")
    return backfill(feeds, Warehouse.fresh(spark), runs=[first_half(blocks), blocks])


def block_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the total fee paid in each block, exact to the wei."""
    charges = block_charges(Feeds(spark, data_dir).transaction_rows())
    return _write_and_read(Warehouse.fresh(spark).block_fees, charges)


def builtin_gas_per_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the total gas of the priced builtins used by each block's transactions."""
    charges = block_charges(Feeds(spark, data_dir).transaction_rows())
    return _write_and_read(
        Warehouse.fresh(spark).builtin_gas, filter_metered_blocks(charges)
    )


def steps_per_contract_per_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write exclusive steps per block and contract, with the block total."""
    steps = contract_steps(
        with_exclusive_steps(Feeds(spark, data_dir).calls("contract", "steps"))
    )
    return _write_and_read(Warehouse.fresh(spark).contract_steps, steps)


def diffs_per_contract_per_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write storage entry counts per block and contract, with the block total."""
    diffs = diff_counts_from_feed(Feeds(spark, data_dir))
    return _write_and_read(Warehouse.fresh(spark).contract_diffs, contract_diffs(diffs))


def merged_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write merged step and storage entry counts, including blocks without a transaction."""
    return _write_and_read(
        Warehouse.fresh(spark).merged_usage, feed_usage(Feeds(spark, data_dir))
    )


def block_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each contract's compute and storage usage with its block's totals and fee."""
    feeds = Feeds(spark, data_dir)
    charges = block_charges(feeds.transaction_rows())
    usage = usage_with_totals(feed_usage(feeds), charges)
    return _write_and_read(Warehouse.fresh(spark).block_usage, usage)


def fee_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit trail: each contract's shares of each block's fee, and the amounts."""
    shares = Attribution.of(Feeds(spark, data_dir)).shares()
    return _write_and_read(Warehouse.fresh(spark).fee_shares, shares)


def state_refetch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw node responses, store valid ones, quarantine the rest, and return all outcomes."""
    warehouse = Warehouse.fresh(spark)
    refetches.ingest_responses(
        warehouse, Feeds(spark, data_dir).read("state_refetches")
    )
    return refetches.read_response_outcomes(warehouse)


def fee_ledger_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post every month to the ledger, and return each contract's monthly and cumulative fees."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    warehouse.fee_shares.replace(Attribution.of(feeds).shares())
    ledger.post_months(feeds.headers(), warehouse)
    return ledger.read_ledger(warehouse)


def reward_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish allocations of 10% of each contract's fees, subject to the minimum payout."""
    allocations = rewards.allocate_rewards(
        Attribution.of(Feeds(spark, data_dir)).contract_fees()
    )
    path = rewards.publish_allocations(allocations, new_scratch_folder(spark))
    return rewards.read_allocations(spark, path)


def top_contracts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the contract list used for name lookups, and diff it against the previous list."""
    feeds = Feeds(spark, data_dir)
    fees = Attribution.of(feeds).contract_fees()
    path = name_files.write_contract_list(fees, new_scratch_folder(spark))
    refreshed = name_files.read_contract_list(spark, path)
    return name_files.diff_contract_lists(feeds.read("top_contracts"), refreshed)


def contract_names_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually maintained names, upsert new lookup results, and return the changes."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    name_files.upsert_names(warehouse, feeds.read("contract_names"))
    lookup_results = look_up_names(
        feeds.read("top_contracts"), feeds.read("name_responses")
    )
    return name_files.upsert_names(warehouse, lookup_results)


def storage_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each slot's current value: load the history, then upsert the last week's fetches."""
    updates = Feeds(spark, data_dir).state_updates()
    warehouse = Warehouse.fresh(spark)
    fetched_at = unix_seconds("fetched_at")
    [max_fetched_at] = updates.agg(zeroifnull(F.max(fetched_at))).first()
    is_recent = fetched_at > max_fetched_at - timedelta(weeks=1).total_seconds()
    storage_state.apply_updates(warehouse, updates.filter(~is_recent))
    storage_state.apply_updates(warehouse, updates.filter(is_recent))
    return storage_state.state_table(warehouse).read()


def _write_and_read(table: Table, df: DataFrame) -> DataFrame:
    table.replace(df)
    return table.read()
