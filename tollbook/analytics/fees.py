"""Analyses of attributed fees by day, rank, name and function, and under alternative fee models."""

from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    inline,
    least,
    lit,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tollbook.functions.addresses import canonical_address
from tollbook.functions.amounts import WEI_TYPE, stable_sum, wei_to_eth
from tollbook.functions.dates import utc_date
from tollbook.functions.hex_text import packed, unpack_hex_columns
from tollbook.operators.attribution import Attribution, FeeFormulas, total_fee
from tollbook.operators.charges import filter_metered_blocks
from tollbook.operators.names import UNNAMED, first_name_per_address, is_usable_name
from tollbook.operators.ordering import with_position
from tollbook.operators.storage import filter_usable_updates
from tollbook.operators.usage import diff_usage, merge_usage
from tollbook.pricing import DEFAULT_PRICES, GasPrices
from tollbook.skew import join_skewed, no_broadcast
from tollbook.sources.scratch import materialize, materialize_with_metric

SCENARIOS = tuple(
    GasPrices(Decimal(per_step), Decimal(per_diff))
    for per_step in ("0.005", "0.010", "0.020")
    for per_diff in (512, 1024, 2048)
)
PLAUSIBLE_PRICE_RATIOS = (0.5, 2.0)


def fees_by_scenario(
    attribution: Attribution, scenarios: Sequence[GasPrices] = SCENARIOS
) -> DataFrame:
    """Compute each contract's ``l1_fee`` and ``l2_fee`` for each gas price scenario.

    Usage does not depend on prices, so the scenarios are computed as columns in a single join and
    aggregation, then unpivoted to rows.
    """
    agg_exprs, struct_exprs = [], []
    for i, prices in enumerate(scenarios):
        formulas = FeeFormulas(prices)
        agg_exprs += [
            f"sum({formulas.l1_fee}) AS l1_{i}",
            f"sum({formulas.l2_fee}) AS l2_{i}",
        ]
        struct_exprs.append(f"""struct(
                {prices.gas_per_step}BD AS gas_per_step, {prices.gas_per_diff}BD AS gas_per_diff,
                contract, l1_{i} AS l1_fee, l2_{i} AS l2_fee)""")
    totals = attribution.charged_usage().groupBy("contract").agg(*map(expr, agg_exprs))
    return totals.select(inline(array(*map(expr, struct_exprs))))


def fees_by_day(
    attribution: Attribution, block_fees: DataFrame, headers: DataFrame
) -> DataFrame:
    """Aggregate collected, storage and compute fees by UTC day, with a rolling 7-day total."""
    block_dates = headers.select(
        "block_number", utc_date("block_time").alias("fee_date")
    )
    collected = (
        block_dates.join(block_fees, "block_number", "left")
        .groupBy("fee_date")
        .agg(
            count("*").alias("n_blocks"),
            zeroifnull(F.sum("block_fee")).cast(WEI_TYPE).alias("collected_wei"),
        )
    )
    shares = attribution.only(block_dates).shares()
    attributed = shares.groupBy("fee_date").agg(
        count_distinct("contract").alias("n_contracts"),
        stable_sum("l1_fee").alias("l1_fee"),
        stable_sum("l2_fee").alias("l2_fee"),
    )
    daily_fees = collected.join(attributed, "fee_date", "left").fillna(0)
    # The window needs no partitioning, as there is one row per day.
    rolling_window = Window.orderBy(unix_date("fee_date")).rangeBetween(-6, 0)
    return daily_fees.select(
        "fee_date",
        "n_blocks",
        "n_contracts",
        "collected_wei",
        "l1_fee",
        "l2_fee",
        F.sum("collected_wei").over(rolling_window).alias("collected_7d_wei"),
    )


def compute_concentration_curve(contract_fees: DataFrame) -> DataFrame:
    """Rank all contracts with positive fees and compute their individual and cumulative shares."""
    eth_fees = contract_fees.select(
        "contract", wei_to_eth(total_fee()).alias("fee_eth")
    )
    eth_fees, total = materialize_with_metric(
        eth_fees.filter("fee_eth > 0"), F.sum("fee_eth")
    )
    ranked = with_position(
        eth_fees, [desc("fee_eth"), "contract"], running={"so_far": "fee_eth"}
    )
    return ranked.select(
        "contract",
        "fee_eth",
        col("position").alias("fee_rank"),
        try_divide("fee_eth", lit(total)).alias("fee_share"),
        least(try_divide("so_far", lit(total)), lit(1.0)).alias("cumulative_share"),
    )


def fees_by_owner(contract_fees: DataFrame, names: DataFrame) -> DataFrame:
    """Aggregate contract fees in ETH by name. Contracts without a usable name share one row."""
    named_fees = contract_fees.join(first_name_per_address(names), "contract", "left")
    owner = when(is_usable_name(), col("names")).otherwise(UNNAMED)
    totals = named_fees.groupBy(owner.alias("names")).agg(
        count("*").alias("n_contracts"),
        wei_to_eth(zeroifnull(stable_sum("l1_fee_per_contract"))).alias("l1_fee_eth"),
        wei_to_eth(zeroifnull(stable_sum("l2_fee_per_contract"))).alias("l2_fee_eth"),
    )
    return totals.withColumn("fee_eth", col("l1_fee_eth") + col("l2_fee_eth"))


def fees_in_stateless_blocks(attribution: Attribution, updates: DataFrame) -> DataFrame:
    """Compute how much of each contract's fees comes from blocks without a usable state update.

    The entire fee of such a block is attributed to compute. Totals still reconcile, so balance
    checks do not detect this, but a repair would reattribute much of the fee to other contracts.
    """
    blocks_with_state = (
        filter_usable_updates(updates)
        .selectExpr("block_number", "true AS has_state")
        .distinct()
    )
    charges = attribution.charges.join(blocks_with_state, "block_number", "left")
    amounts = (
        replace(attribution, charges=charges)
        .shares()
        .selectExpr(
            "contract",
            "coalesce(l1_fee, 0) + coalesce(l2_fee, 0) AS fee",
            "IF(has_state, NULL, coalesce(l2_fee, 0)) AS unsure",
        )
    )
    totals = amounts.groupBy("contract").agg(
        count("unsure").alias("n_stateless_blocks"),
        stable_sum("unsure").alias("at_risk_wei"),
        stable_sum("fee").alias("fee_wei"),
    )
    share = try_divide("at_risk_wei", "fee_wei")
    return totals.filter("n_stateless_blocks > 0").withColumn("at_risk_share", share)


def fees_by_function(
    steps: DataFrame,
    diffs: DataFrame,
    charges: DataFrame,
    prices: GasPrices = DEFAULT_PRICES,
) -> DataFrame:
    """Aggregate call counts, exclusive steps and compute fees by contract and function."""
    # Materialize because both the block totals and the final result read this DataFrame.
    per_block = materialize(
        steps.groupBy(
            "block_number", canonical_address("contract").alias("contract"), "function"
        ).agg(
            count("*").alias("n_calls"),
            F.sum("individual_steps").alias("steps_per_contract"),
            F.max("individual_steps").alias("max_own_steps"),
        )
    )
    usage = merge_usage(per_block, diff_usage(diffs))
    blocks = Attribution(usage, filter_metered_blocks(charges)).blocks()
    return (
        join_skewed(per_block, blocks, ["block_number"], "left")
        .withColumn("l2_fee", expr(FeeFormulas(prices).l2_fee))
        .groupBy("contract", "function")
        .agg(
            F.sum("n_calls").alias("n_calls"),
            F.sum("steps_per_contract").alias("own_steps"),
            F.max("max_own_steps").alias("max_own_steps"),
            stable_sum("l2_fee").alias("l2_fee"),
        )
    )


def fees_by_transaction_steps(steps: DataFrame, transactions: DataFrame) -> DataFrame:
    """Allocate each transaction's fee to its contracts, weighted by positive exclusive steps."""
    tx_key = ["block_number", "tx_hash"]
    positive_steps = unpack_hex_columns(steps.filter("individual_steps > 0"))
    weights = (
        packed(positive_steps.withColumn("contract", canonical_address("contract")))
        .groupBy(*tx_key, "contract")
        .agg(F.sum("individual_steps").alias("weight"))
    )
    weights = materialize(weights.sortWithinPartitions(*tx_key))
    tx_fees = packed(
        transactions.filter("actual_fee IS NOT NULL").select(*tx_key, "actual_fee")
    )
    totals = weights.groupBy(*tx_key).agg(F.sum("weight").alias("total_weight"))
    return unpack_hex_columns(
        join_skewed(
            weights, no_broadcast(totals.join(no_broadcast(tx_fees), tx_key)), tx_key
        )
        .withColumn("amount", expr("double(actual_fee) * (weight / total_weight)"))
        .groupBy("contract")
        .agg(count("*").alias("n_transactions"), stable_sum("amount").alias("fee_wei"))
    )


def compute_implied_prices(attribution: Attribution, headers: DataFrame) -> DataFrame:
    """Compare each block's fee per unit of modelled gas with the gas price in its header."""
    gas = expr(FeeFormulas(attribution.prices).block_gas)
    header_price = col("gas_price")
    implied_price = when(gas > 0, try_divide("block_fee_double", gas))
    ratio = when(header_price > 0, try_divide(implied_price, header_price))
    return (
        attribution.blocks()
        .join(headers, "block_number", "left")
        .select(
            "block_number",
            gas.alias("modelled_gas"),
            implied_price.alias("implied_price"),
            "gas_price",
            ratio.alias("price_ratio"),
            coalesce(~ratio.between(*PLAUSIBLE_PRICE_RATIOS), lit(False)).alias(
                "suspect"
            ),
        )
    )
