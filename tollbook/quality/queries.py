"""Entry points for running each check ad hoc over all blocks of the feeds in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.hex_text import packed, unpack_hex_columns
from tollbook.operators.attribution import Attribution, feed_usage, stored_usage
from tollbook.operators.calltree import with_exclusive_steps
from tollbook.operators.charges import block_charges
from tollbook.operators.usage import usage_with_totals
from tollbook.quality import feeds as feed_checks
from tollbook.quality import reconciliation
from tollbook.sources.feeds import Feeds
from tollbook.sources.warehouse import Warehouse


def failed_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each loader's failed blocks and failure reasons, for refetching."""
    table = feed_checks.dead_letter_table(Warehouse.fresh(spark))
    table.replace(feed_checks.find_undelivered_blocks(Feeds(spark, data_dir)))
    return table.read()


def missing_block_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the block ranges missing from each feed between the first and last header."""
    feeds = Feeds(spark, data_dir)
    return feed_checks.find_feed_gaps(feeds, feeds.extent("block_headers"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of raw rows that would be double-counted without deduplication."""
    return feed_checks.find_duplicate_rows(Feeds(spark, data_dir))


def call_tree_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls with null or negative steps, a missing parent, or a caller/parent mismatch."""
    calls = Feeds(spark, data_dir).calls("caller", "contract", "n_steps", "steps")
    return feed_checks.find_call_tree_defects(calls)


def address_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directory of addresses across the feeds, showing inconsistent formatting."""
    return feed_checks.build_address_directory(Feeds(spark, data_dir))


def reconcile_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each block's traced execution steps against the steps its transactions report."""
    feeds = Feeds(spark, data_dir)
    return reconciliation.step_balance(
        with_exclusive_steps(feeds.calls("steps")), feeds.transactions()
    )


def reconcile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that differ between the trace feed and the transaction feed."""
    feeds = Feeds(spark, data_dir)
    steps = with_exclusive_steps(feeds.calls("tx_hash", "steps"))
    return reconciliation.find_transaction_mismatches(steps, feeds.transactions())


def reconcile_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the fees attributed to contracts add up to the fees collected."""
    feeds = Feeds(spark, data_dir)
    collected_fees = block_charges(feeds.transaction_rows())
    return reconciliation.fee_balance(
        Attribution.of(feeds).contract_fees(), collected_fees
    )


def unattributed_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between collected and attributed fees by block and reason."""
    feeds = Feeds(spark, data_dir)
    return reconciliation.find_unattributed_fees(
        feed_usage(feeds), block_charges(feeds.transaction_rows())
    )
