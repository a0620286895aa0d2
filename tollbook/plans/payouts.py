"""Publish a payout version, keeping its report, allocations, ledger and failures consistent."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tollbook.blocks import BlockRange
from tollbook.functions.amounts import stable_sum, wei_to_eth
from tollbook.operators.attribution import total_fee
from tollbook.plans.ledger import ledger_table, post_months
from tollbook.plans.refetches import ingest_responses, repair_diffs
from tollbook.plans.report import publish_report
from tollbook.plans.rewards import (
    allocate_rewards,
    publish_allocations,
    read_allocations,
)
from tollbook.pricing import DEFAULT_PRICES, GasPrices
from tollbook.quality.feeds import dead_letter_table, find_undelivered_blocks
from tollbook.session import run_in_parallel
from tollbook.skew import join_skewed
from tollbook.sources.feeds import Feeds
from tollbook.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Payout:
    """Paths of the two published files, and the contract fees table version they are based on."""

    report: str
    allocations: str
    fees_version: int


def publish_payout(
    feeds: Feeds,
    warehouse: Warehouse,
    start_block: int,
    end_block: int,
    version: str,
    *,
    names_csv: str,
    output_folder: str,
    prices: GasPrices = DEFAULT_PRICES,
) -> Payout:
    """Ingest all landed data for an inclusive block range, and publish it as ``version``.

    Late-arriving rows and refetches restate only the affected blocks. The report, allocations and
    ledger are all derived from the stored fee shares. Earlier published versions are not modified,
    and every step is idempotent, so the job is safe to rerun or restart after an interruption.
    """
    range_feeds = feeds.within(BlockRange(start_block, end_block))
    ingest_responses(warehouse, range_feeds.read("state_refetches"))
    repair_diffs(warehouse, start_block, end_block)
    options = {"names_csv": names_csv, "output_folder": output_folder, "prices": prices}
    report = publish_report(
        feeds, warehouse, start_block, end_block, version, **options
    )

    repaired = warehouse.refetched_updates.read().selectExpr(
        "'diffs' AS loader", "block_number"
    )
    unresolved = find_undelivered_blocks(range_feeds).join(
        repaired, repaired.columns, "left_anti"
    )
    fees = warehouse.contract_fees
    allocations, *_ = run_in_parallel(
        feeds.spark,
        lambda: publish_allocations(
            allocate_rewards(fees.read()), output_folder, version
        ),
        lambda: post_months(range_feeds.headers(), warehouse),
        lambda: dead_letter_table(warehouse).replace(unresolved),
    )
    return Payout(report, allocations, fees.version().number)


def compare_payouts(
    warehouse: Warehouse, previous: Payout, latest: Payout
) -> DataFrame:
    """Compare each contract's fees and published allocation in a previous and the latest payout.

    The result also includes the contract's ledger total and its count of still-failed blocks.
    """

    def read_fees(payout: Payout, output_col: str) -> DataFrame:
        snapshot = warehouse.contract_fees.read(version=payout.fees_version)
        return snapshot.select("contract", wei_to_eth(total_fee()).alias(output_col))

    def read_payout_allocations(payout: Payout, output_col: str) -> DataFrame:
        published = read_allocations(warehouse.spark, payout.allocations)
        return published.select("contract", col("allocation_eth").alias(output_col))

    ledger_total = wei_to_eth(stable_sum("(l1_fee + l2_fee)")).alias("ledger_eth")
    failed = dead_letter_table(warehouse).read().select("block_number")
    affected_shares = join_skewed(
        warehouse.fee_shares.read(), failed, ["block_number"], "left_semi"
    )
    details = [
        read_payout_allocations(previous, "allocation_eth_v1"),
        read_payout_allocations(latest, "allocation_eth_v2"),
        ledger_table(warehouse).read().groupBy("contract").agg(ledger_total),
        affected_shares.groupBy("contract").agg(count("*").alias("n_failed_blocks")),
    ]
    fees = read_fees(previous, "fee_eth_v1").join(
        read_fees(latest, "fee_eth_v2"), "contract", "full"
    )
    joined = reduce(
        lambda acc, detail: acc.join(detail, "contract", "left"), details, fees
    )
    return joined.fillna(0, [detail.columns[1] for detail in details])
