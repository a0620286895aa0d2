"""Attribute each block's fee to contracts according to their resource usage.

A block's fee is first split by gas. Storage gas covers every entry written, plus one extra entry
per writing contract; compute gas covers the steps and builtins. The storage (L1) part is then
allocated to contracts by their entries, and the compute (L2) part by their exclusive steps.

A missing operand or a zero divisor gives null, and negative steps give negative amounts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc_nulls_last, expr

from tollbook.functions.amounts import stable_sum, wei_to_eth
from tollbook.functions.hex_text import as_text, packed, unpack_hex_columns
from tollbook.operators.calltree import with_exclusive_steps
from tollbook.operators.charges import block_charges, filter_metered_blocks
from tollbook.operators.ordering import top_rows
from tollbook.operators.storage import storage_diff_counts, filter_usable_updates
from tollbook.operators.usage import (
    block_totals,
    diff_usage,
    merge_usage,
    step_usage,
    usage_with_totals,
)
from tollbook.pricing import DEFAULT_PRICES, GasPrices
from tollbook.sources.feeds import Feeds
from tollbook.sources.scratch import materialize

BILLED_DIFFS = "(diffs_per_block + contracts_per_block)"


class FeeFormulas:
    """SQL expressions for fee attribution at the given gas prices.

    They reference usage, its block totals and the columns added by ``with_double_charges``. Gas is
    summed in whole ticks, so that a total of zero has no floating-point error.
    """

    def __init__(self, prices: GasPrices) -> None:
        ticks_per_gas = prices.ticks_per_gas
        ticks_per_diff = int(prices.gas_per_diff * ticks_per_gas)
        ticks_per_step = int(prices.gas_per_step * ticks_per_gas)
        storage_ticks = f"{BILLED_DIFFS} * {ticks_per_diff}D"
        compute_ticks = f"rint(builtin_gas_double * {ticks_per_gas}D) + steps_per_block * {ticks_per_step}D"

        self.block_gas = f"({storage_ticks} + {compute_ticks}) / {ticks_per_gas}D"
        self.block_storage_share = (
            f"try_divide({storage_ticks}, {storage_ticks} + {compute_ticks})"
        )
        self.block_compute_share = (
            f"try_divide({compute_ticks}, {storage_ticks} + {compute_ticks})"
        )
        self.storage_share = f"""IF(diffs_per_contract = 0, 0D,
            try_divide({self.block_storage_share} * (diffs_per_contract + 1), {BILLED_DIFFS}))"""
        self.compute_share = f"try_divide({self.block_compute_share} * steps_per_contract, steps_per_block)"
        self.l1_fee = f"{self.storage_share} * block_fee_double"
        self.l2_fee = f"{self.compute_share} * block_fee_double"


def with_double_charges(charges: DataFrame) -> DataFrame:
    """Add the exact charges as doubles, so the cast runs per block rather than per contract."""
    cast_exprs = (
        f"double({name}) AS {name}_double" for name in ("block_fee", "builtin_gas")
    )
    return charges.selectExpr("*", *cast_exprs)


def total_fee() -> Column:
    """Return the sum of a contract's L1 and L2 fees in wei, or null if either is null."""
    return expr("l1_fee_per_contract + l2_fee_per_contract")


def diff_counts_from_feed(feeds: Feeds) -> DataFrame:
    """Count storage entries per block and contract directly from the feed."""
    return storage_diff_counts(filter_usable_updates(feeds.update_outlines()))


def stage_usage(steps: DataFrame, diffs: DataFrame, pack: bool = False) -> DataFrame:
    """Merge usage from inputs with the stage table schemas; ``pack`` packs the hex columns."""
    usage_dfs = step_usage(steps), diff_usage(diffs)
    return merge_usage(*(map(packed, usage_dfs) if pack else usage_dfs))


def stored_usage(steps: DataFrame, diffs: DataFrame) -> DataFrame:
    """Return merged usage, ``packed`` and bucketed, from stage rows that are cheap to read."""
    return merge_usage(
        packed(step_usage(steps)), packed(diff_usage(diffs)), gather=True
    )


def feed_usage(feeds: Feeds, pack: bool = False) -> DataFrame:
    """Compute merged usage directly from the feeds; ``pack`` packs the hex columns."""
    calls = (feeds.packed_calls if pack else feeds.calls)("contract", "steps")
    return stage_usage(
        unpack_hex_columns(with_exclusive_steps(calls)),
        diff_counts_from_feed(feeds),
        pack,
    )


@dataclass(frozen=True)
class Attribution:
    """The attribution of ``charges`` to ``usage``, as lazy DataFrames at three grains.

    ``usage`` comes from ``merge_usage``. ``charges`` has ``block_fee`` and ``builtin_gas`` for
    each block to attribute, and its other columns pass through. A block must be in both.
    """

    usage: DataFrame
    charges: DataFrame
    prices: GasPrices = DEFAULT_PRICES

    @classmethod
    def of(
        cls, feeds: Feeds, prices: GasPrices = DEFAULT_PRICES, pack: bool = False
    ) -> Attribution:
        """Build from the raw feeds without persisting anything; ``pack`` packs the hex columns."""
        charges = filter_metered_blocks(block_charges(feeds.transaction_rows()))
        return cls(feed_usage(feeds, pack), charges, prices)

    def only(self, blocks: DataFrame) -> Attribution:
        """Restrict the attribution to ``blocks``, whose other columns pass through."""
        return replace(self, charges=self.charges.join(blocks, "block_number"))

    def blocks(self) -> DataFrame:
        """Return one row per block with its usage totals and charges."""
        return block_totals(self.usage).join(
            with_double_charges(self.charges), "block_number"
        )

    def charged_usage(self) -> DataFrame:
        """Return one row per block and contract with its usage and the columns of ``blocks``."""
        return usage_with_totals(self.usage, with_double_charges(self.charges))

    def shares(self) -> DataFrame:
        """Return ``charged_usage`` with all four shares, and ``l1_fee`` and ``l2_fee`` in wei."""
        return self._with_shares(self.charged_usage())

    def trail(self, range_partition: bool = False) -> DataFrame:
        """Return ``shares`` plus the usage of blocks without charges, whose amounts are null.

        If ``range_partition`` is set, rows are range-partitioned by block and contract before the
        share columns widen them.
        """
        df = usage_with_totals(self.usage, with_double_charges(self.charges), "left")
        if range_partition:
            df = df.repartitionByRange("block_number", as_text(df, "contract"))
        return self._with_shares(df)

    def contract_fees(self) -> DataFrame:
        """Return one row per contract with its L1 and L2 fees summed over all blocks."""
        return fees_per_contract(self.shares())

    def _with_shares(self, df: DataFrame) -> DataFrame:
        formulas = FeeFormulas(self.prices)
        return df.selectExpr(
            "*",
            f"{formulas.block_compute_share} AS fee_proportion_per_block_steps",
            f"{formulas.block_storage_share} AS fee_proportion_per_block_diffs",
            f"{formulas.storage_share} AS fee_proportion_per_contract_diffs",
            f"{formulas.compute_share} AS fee_proportion_per_contract_steps",
            f"{formulas.l1_fee} AS l1_fee",
            f"{formulas.l2_fee} AS l2_fee",
        )


def contract_fees_for_join(feeds: Feeds) -> DataFrame:
    """Materialize per-contract fees, since a join's pushed-down filters would break shuffle reuse."""
    return materialize(
        unpack_hex_columns(Attribution.of(feeds, pack=True).contract_fees())
    )


def fees_per_contract(shares: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Sum ``l1_fee`` and ``l2_fee`` by contract. Map-side aggregation handles hot contracts."""
    return shares.groupBy(*extra_keys, "contract").agg(
        stable_sum("l1_fee").alias("l1_fee_per_contract"),
        stable_sum("l2_fee").alias("l2_fee_per_contract"),
    )


def rank_contracts_by_fee(contract_fees: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` contracts by fee in ETH, with nulls last and ties broken by address."""
    l1_eth = wei_to_eth("l1_fee_per_contract")
    l2_eth = wei_to_eth("l2_fee_per_contract")
    fees_eth = contract_fees.select(
        "contract",
        l1_eth.alias("l1_fee_per_contract_eth"),
        l2_eth.alias("l2_fee_per_contract_eth"),
        (l1_eth + l2_eth).alias("fee_per_contract"),
    )
    return top_rows(fees_eth, [desc_nulls_last("fee_per_contract"), "contract"], limit)
