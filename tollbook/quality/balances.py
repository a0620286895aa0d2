"""Reconcile the stored tables used for payouts against each other and the chain."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from tollbook.functions.amounts import stable_sum
from tollbook.quality.reconciliation import FEE_TOLERANCE_WEI, fee_balance, step_balance
from tollbook.sources.warehouse import Warehouse


def find_table_imbalances(
    warehouse: Warehouse, transactions: DataFrame, tolerance: int = FEE_TOLERANCE_WEI
) -> DataFrame:
    """Return one row per ``check_name`` and ``subject`` where ``found`` differs from ``expected``.

    - ``steps``: a block's exclusive execution steps vs. the steps its transactions report.
    - ``diffs``: a block's entry count in the staging table vs. the usage table.
    - ``block_fee``: the fees attributed in a block vs. the fees paid in it.
    - ``contract_fee``: a contract's total vs. the sum of its fee shares.
    - ``total_fee``: the sum of all contract totals vs. all fees paid.

    Stored values are compared without recomputation, so corruption in any table is detected.
    Nulls and missing rows count as 0. Counts must match exactly, and fees within ``tolerance`` wei.
    """
    shares = warehouse.fee_shares.read()
    totals = warehouse.contract_fees.read()
    block_fees = transactions.groupBy("block_number").agg(
        F.sum("actual_fee").alias("block_fee")
    )
    steps = step_balance(warehouse.steps.read(), transactions)
    staged_diffs = (
        warehouse.diffs.read().groupBy("block_number").sum("updates_per_block")
    )
    usage_diffs = (
        warehouse.block_usage.read().groupBy("block_number").sum("diffs_per_contract")
    )
    grand_totals = fee_balance(totals, block_fees).select(
        lit("all"), "attributed_wei", "collected_wei"
    )
    checks = [
        _find_mismatches(
            lit("steps"),
            steps.select("block_number", "actual_steps", "expected_steps"),
            0,
        ),
        _find_mismatches(
            lit("diffs"), staged_diffs.join(usage_diffs, "block_number", "right"), 0
        ),
        _find_mismatches(
            col("check_name"), _share_balances(shares, totals, block_fees), tolerance
        ),
        _find_mismatches(lit("total_fee"), grand_totals, tolerance),
    ]
    return reduce(DataFrame.union, checks)


def _share_balances(
    shares: DataFrame, totals: DataFrame, block_fees: DataFrame
) -> DataFrame:
    """Compute the sums for the ``block_fee`` and ``contract_fee`` checks in one ``shares`` scan."""
    keys = ["check_name", "subject"]
    stack_expr = "stack(2, 'block_fee', string(block_number), 'contract_fee', contract)"
    stacked_shares = shares.selectExpr(stack_expr, "l1_fee", "l2_fee").toDF(
        *keys, "l1", "l2"
    )
    contract_totals = totals.selectExpr(
        "'contract_fee'", "contract", "l1_fee_per_contract", "l2_fee_per_contract"
    )
    block_totals = block_fees.selectExpr(
        "'block_fee'", "string(block_number)", "double(block_fee)", "NULL"
    )
    reported = contract_totals.union(block_totals).toDF(*stacked_shares.columns)
    joined = _sum_fees_by(stacked_shares, keys, "shared").join(
        _sum_fees_by(reported, keys, "stated"), keys, "full"
    )
    # Check every contract, but only blocks with at least one transaction.
    return joined.filter(
        "check_name = 'contract_fee' OR stated IS NOT NULL"
    ).selectExpr(
        "subject",
        "IF(check_name = 'block_fee', shared, stated) AS found",
        "IF(check_name = 'block_fee', stated, shared) AS expected",
        "check_name",
    )


def _sum_fees_by(df: DataFrame, keys: list[str], alias: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        stable_sum("(coalesce(l1, 0) + coalesce(l2, 0))").alias(alias)
    )


def _find_mismatches(check_name: Column, sums: DataFrame, tolerance: int) -> DataFrame:
    """Return the rows whose found and expected sums differ by more than ``tolerance``.

    The first three columns of ``sums`` are read by position as (subject, found, expected).
    """
    found = zeroifnull("found")
    expected = zeroifnull("expected")
    return (
        sums.toDF("subject", "found", "expected", *sums.columns[3:])
        .filter(F.abs(found - expected) > tolerance)
        .select(
            check_name.alias("check_name"),
            col("subject").cast("string"),
            found.cast("double").alias("found"),
            expected.cast("double").alias("expected"),
        )
    )
