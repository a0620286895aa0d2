"""Ad hoc analytics queries, each run over all blocks of the feeds in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tollbook.analytics import builtin_use, calls, estimates, fees, storage, users
from tollbook.analytics.baskets import find_frequent_contract_sets
from tollbook.analytics.similarity import find_similar_contracts
from tollbook.operators.attribution import (
    Attribution,
    rank_contracts_by_fee,
    diff_counts_from_feed,
)
from tollbook.operators.calltree import with_exclusive_steps
from tollbook.operators.charges import block_charges, filter_metered_blocks
from tollbook.operators.names import label_contracts
from tollbook.operators.storage import filter_usable_updates
from tollbook.plans.report import REPORT_SIZE
from tollbook.sources.feeds import Feeds
from tollbook.sources.warehouse import Warehouse


def fee_ranking_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the published report's rows in a single plan, without writing tables or files."""
    feeds = Feeds(spark, data_dir)
    ranking = rank_contracts_by_fee(Attribution.of(feeds).contract_fees(), REPORT_SIZE)
    return label_contracts(ranking, feeds.read("contract_names"))


def fees_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts with fees from blocks missing a state update, for review before payout."""
    feeds = Feeds(spark, data_dir)
    return fees.fees_in_stateless_blocks(Attribution.of(feeds), feeds.update_outlines())


def gas_price_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract's fees at 0.5x, 1x and 2x the gas per step and per storage diff."""
    scenarios = fees.fees_by_scenario(Attribution.of(Feeds(spark, data_dir)))
    return scenarios.withColumns(
        {
            "gas_per_step": col("gas_per_step").cast("decimal(4,3)"),
            "gas_per_diff": col("gas_per_diff").cast("int"),
        }
    )


def daily_fee_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate collected, storage and compute fees by day, with a rolling 7-day total."""
    feeds = Feeds(spark, data_dir)
    charges = block_charges(feeds.transaction_rows())
    return fees.fees_by_day(Attribution.of(feeds), charges, feeds.headers())


def fee_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank contracts by fees, with the cumulative fee share at each rank."""
    return fees.compute_concentration_curve(
        Attribution.of(Feeds(spark, data_dir)).contract_fees()
    )


def fees_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contract fees by owning team or product."""
    feeds = Feeds(spark, data_dir)
    return fees.fees_by_owner(
        Attribution.of(feeds).contract_fees(), feeds.read("contract_names")
    )


def function_fee_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each contract's steps and compute fees by function."""
    feeds = Feeds(spark, data_dir)
    charges = block_charges(feeds.transaction_rows())
    steps = with_exclusive_steps(feeds.calls("contract", "function", "steps"))
    return fees.fees_by_function(steps, diff_counts_from_feed(feeds), charges)


def transaction_level_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract's fees by allocating every transaction's fee by steps alone."""
    feeds = Feeds(spark, data_dir)
    steps = with_exclusive_steps(feeds.packed_calls("tx_hash", "contract", "steps"))
    return fees.fees_by_transaction_steps(steps, feeds.transactions())


def implied_gas_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the gas model: flag blocks whose fee is under half or over twice the prediction."""
    feeds = Feeds(spark, data_dir)
    return fees.compute_implied_prices(Attribution.of(feeds), feeds.headers())


def builtin_gas_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract's exclusive builtin gas."""
    return builtin_use.compute_exclusive_builtin_gas(Feeds(spark, data_dir).traces())


def builtin_usage_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly usage and gas per builtin, identifying those missing from the price list."""
    return builtin_use.compute_monthly_builtin_usage(
        Feeds(spark, data_dir).transactions()
    )


def call_tree_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the call tree edge list by linking each call to its parent."""
    return calls.add_parent_links(Feeds(spark, data_dir).calls())


def trace_path_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the calls within each block by trace path, parents first."""
    return calls.rank_calls_by_path(Feeds(spark, data_dir).calls())


def phase_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each day's compute is spent on validation and fee payment."""
    return calls.steps_by_phase(
        Feeds(spark, data_dir).calls("block_time", "tx_hash", "steps")
    )


def entry_contract_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each contract's steps by entry contract (the originating application)."""
    return calls.steps_by_entry_contract(
        Feeds(spark, data_dir).calls("contract", "steps")
    )


def call_stack_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate steps by call stack, producing folded stacks for a flame graph."""
    return calls.build_folded_stacks(Feeds(spark, data_dir).calls("function", "steps"))


def reentrant_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls that re-enter a contract already on the call stack."""
    return calls.find_reentrant_calls(Feeds(spark, data_dir).calls("contract"))


def call_subtree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each call's root and depth, and the size, height and contracts of its subtree."""
    return calls.compute_subtree_stats(Feeds(spark, data_dir).calls("contract"))


def sender_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each contract's sender concentration; high values suggest self-generated traffic."""
    return users.compute_top_sender_shares(
        users.get_contract_visits(Feeds(spark, data_dir))
    )


def contract_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract's user retention by monthly cohort."""
    return users.compute_monthly_cohorts(
        users.get_contract_visits(Feeds(spark, data_dir))
    )


def approx_contract_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct users per contract from stored HLL sketches."""
    warehouse = Warehouse.fresh(spark)
    users.update_user_sketches(
        warehouse, users.get_contract_visits(Feeds(spark, data_dir))
    )
    return users.estimate_distinct_users(users.sketch_table(warehouse).read())


def similar_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contract pairs sharing at least half their combined users, suggesting a common owner."""
    return find_similar_contracts(
        users.get_contract_visits(Feeds(spark, data_dir), pack=True)
    )


def co_called_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs and triples of contracts that frequently run in the same transaction."""
    return find_frequent_contract_sets(Feeds(spark, data_dir).traces())


def storage_slot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each storage slot's value history, with the block range in which each was valid."""
    return storage.build_slot_history(
        filter_usable_updates(Feeds(spark, data_dir).state_updates())
    )


def redundant_storage_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each contract's no-op writes, which still earn it a share of the storage fees."""
    return storage.count_noop_writes(
        filter_usable_updates(Feeds(spark, data_dir).state_updates())
    )


def storage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each contract's monthly storage writes, distinguishing new slots from overwrites."""
    feeds = Feeds(spark, data_dir)
    return storage.compute_monthly_growth(
        filter_usable_updates(feeds.state_updates()), feeds.headers()
    )


def heavy_storage_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find storage slots that receive at least 0.1% of all writes."""
    return storage.find_heavy_hitter_slots(
        filter_usable_updates(Feeds(spark, data_dir).state_updates())
    )


def approx_fee_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail fees per day and transaction type."""
    return estimates.estimate_fee_quantiles(Feeds(spark, data_dir).transactions())


def sampled_fee_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fee ranking from a fee-weighted sample of 2,000 blocks, stored with weights."""
    feeds = Feeds(spark, data_dir)
    sample = estimates.sample_table(Warehouse.fresh(spark))
    sample.replace(
        estimates.sample_blocks(
            filter_metered_blocks(block_charges(feeds.transaction_rows()))
        )
    )
    return estimates.estimate_fees(feeds, sample.read())
