"""Streaming jobs that incrementally update fees per block and per contract."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollbook.functions.amounts import stable_sum
from tollbook.functions.hex_text import packed, unpack_hex_columns
from tollbook.operators.attribution import Attribution, stage_usage
from tollbook.operators.charges import (
    TRANSACTION_CHARGES_SCHEMA,
    filter_metered_blocks,
    sum_charges,
    transaction_charges,
)
from tollbook.plans.late_calls import merge_calls
from tollbook.plans.stage_loads import append_updates
from tollbook.pricing import DEFAULT_PRICES, GasPrices
from tollbook.session import cached, run_in_parallel
from tollbook.sources.feeds import FeedStreams, select_stage_columns
from tollbook.sources.rollups import Rollup
from tollbook.sources.tables import BlockTable
from tollbook.sources.warehouse import Warehouse
from tollbook.streaming.upkeep import follow, refresh_changed_partitions

POSTING_COLUMNS = ["block_number", "contract", "l1_fee", "l2_fee"]
# Conditional counts of each contract's unreversed postings. After reversals, a sum alone cannot
# distinguish between no postings, only nulls, and an exact zero.
POSTING_COUNTS = {
    "n_postings": "true",
    "n_l1_known": "l1_fee IS NOT NULL",
    "n_l2_known": "l2_fee IS NOT NULL",
    "n_l1_paid": "l1_fee != 0",
    "n_l2_paid": "l2_fee != 0",
}


def block_fees_table(warehouse: Warehouse) -> BlockTable:
    """Open the table of running fee and builtin gas totals and latest ``indexed_at`` per block."""
    return warehouse.block_table(
        "live_block_fees",
        "block_fee decimal(38,0), builtin_gas decimal(38,2), last_indexed_at timestamp",
    )


def follow_block_fees(feeds: FeedStreams, warehouse: Warehouse) -> StreamingQuery:
    """Start a query that upserts each block's fee and builtin gas as its transactions arrive."""
    facts = warehouse.block_table(
        "live_block_fees_transactions", TRANSACTION_CHARGES_SCHEMA
    )

    def aggregate_by_block(charges_df: DataFrame) -> DataFrame:
        return sum_charges(charges_df, F.max("indexed_at").alias("last_indexed_at"))

    def process_batch(charges_df: DataFrame) -> None:
        facts.append_unseen(charges_df, ["tx_hash"])
        refresh_changed_partitions(
            block_fees_table(warehouse), [facts], aggregate_by_block
        )

    inputs = [transaction_charges(feeds.transaction_rows())]
    return follow(feeds, warehouse, "block_fees", inputs, process_batch)


def posted_fees_rollup(warehouse: Warehouse) -> Rollup:
    """Build the rollup of posting sums and counts per contract. Reversals have ``sign`` -1."""

    def to_signed_totals(postings_df: DataFrame) -> DataFrame:
        counts = (
            f"IF({condition}, sign, 0) AS {name}"
            for name, condition in POSTING_COUNTS.items()
        )
        amounts = "sign * l1_fee AS l1_fee", "sign * l2_fee AS l2_fee"
        return postings_df.selectExpr("contract", *amounts, *counts)

    def aggregate_by_contract(totals_df: DataFrame) -> DataFrame:
        amounts = (stable_sum(name).alias(name) for name in ("l1_fee", "l2_fee"))
        counts = (F.sum(name).alias(name) for name in POSTING_COUNTS)
        return (
            totals_df.groupBy("contract")
            .agg(*amounts, *counts)
            .filter("n_postings > 0")
        )

    fees_ddl = "contract string, l1_fee double, l2_fee double"
    counts_ddl = ", ".join(f"{name} bigint" for name in POSTING_COUNTS)
    postings = warehouse.block_table(
        "live_contract_fees_postings", f"{fees_ddl}, sign bigint"
    )
    snapshot = warehouse.table(
        "live_contract_fees_snapshot", f"{fees_ddl}, {counts_ddl}"
    )
    return Rollup(postings, snapshot, to_signed_totals, aggregate_by_contract)


def live_contract_fees(warehouse: Warehouse) -> DataFrame:
    """Return each contract's total L1 and L2 fees in wei over all data ingested so far."""
    amounts = (
        f"IF(n_{layer}_paid > 0, {layer}_fee, IF(n_{layer}_known > 0, 0D, NULL))"
        f" AS {layer}_fee_per_contract"
        for layer in ("l1", "l2")
    )
    return posted_fees_rollup(warehouse).read().selectExpr("contract", *amounts)


def follow_contract_fees(
    feeds: FeedStreams, warehouse: Warehouse, prices: GasPrices = DEFAULT_PRICES
) -> StreamingQuery:
    """Start a query that attributes fees to contracts from calls, state updates and transactions.

    A late row changes the shares of every contract in its block, so each micro-batch recomputes
    the affected blocks, reverses their outdated postings and appends the new ones. This is
    idempotent: a replayed batch adds no postings. The job writes both staging tables itself; don't
    run another job that writes them in the same warehouse.
    """
    transactions = warehouse.block_table(
        "live_contract_fees_transactions", TRANSACTION_CHARGES_SCHEMA
    )
    rollup = posted_fees_rollup(warehouse)

    def post_corrections(blocks_df: DataFrame) -> None:
        tables = warehouse.steps, warehouse.diffs, transactions, rollup.changes
        steps_df, diffs_df, charges_df, postings_df = (
            table.read_listed(blocks_df) for table in tables
        )
        block_charges_df = filter_metered_blocks(sum_charges(charges_df))
        reversals_df = packed(postings_df).selectExpr(*POSTING_COLUMNS, "-sign")
        with cached(stage_usage(steps_df, diffs_df, pack=True)) as usage_df:
            shares_df = Attribution(usage_df, block_charges_df, prices).shares()
            signed_df = shares_df.selectExpr(*POSTING_COLUMNS, "1L AS sign").union(
                reversals_df
            )
            net_df = (
                signed_df.groupBy(*POSTING_COLUMNS)
                .agg(F.sum("sign").alias("sign"))
                .filter("sign != 0")
            )
            rollup.changes.append(unpack_hex_columns(net_df))

    def process_batch(
        calls_df: DataFrame, updates_df: DataFrame, charges_df: DataFrame
    ) -> None:
        run_in_parallel(
            feeds.spark,
            lambda: merge_calls(warehouse, calls_df),
            lambda: append_updates(warehouse, updates_df),
            lambda: transactions.append_unseen(charges_df, ["tx_hash"]),
        )
        affected_block_dfs = (
            df.select("block_number") for df in (calls_df, updates_df, charges_df)
        )
        with cached(
            reduce(DataFrame.union, affected_block_dfs).distinct()
        ) as blocks_df:
            post_corrections(blocks_df)
        rollup.compact()

    inputs = [
        select_stage_columns(feeds.traces()),
        feeds.update_outlines(),
        transaction_charges(feeds.transaction_rows()),
    ]
    return follow(feeds, warehouse, "contract_fees", inputs, process_batch)
