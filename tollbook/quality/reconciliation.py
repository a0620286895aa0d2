"""Reconcile computed steps and fees with the values that the chain reports independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
    zeroifnull,
)

from tollbook.functions.amounts import WEI_TYPE, stable_sum
from tollbook.functions.paths import is_execution
from tollbook.operators.attribution import FeeFormulas, total_fee, with_double_charges
from tollbook.operators.calltree import filter_execution_calls
from tollbook.operators.usage import block_totals
from tollbook.pricing import DEFAULT_PRICES, GasPrices

FEE_TOLERANCE_WEI = 10**8


def step_balance(steps: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compare exclusive execution steps with reported steps for each block with transactions."""
    actual = (
        filter_execution_calls(steps)
        .groupBy("block_number")
        .agg(F.sum("individual_steps").alias("actual_steps"))
    )
    expected = transactions.groupBy("block_number").agg(
        F.sum("n_steps").alias("expected_steps")
    )
    difference = col("actual_steps") - col("expected_steps")
    joined = actual.join(expected, "block_number", "right")
    return joined.withColumns({"step_gap": difference, "ok": difference.eqNullSafe(0)})


def find_transaction_mismatches(steps: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return one ``finding`` per transaction whose calls and transaction row do not match."""
    keys = ["block_number", "tx_hash"]
    traced = steps.groupBy(*keys).agg(
        count("*").alias("n_calls"),
        F.sum(when(is_execution("trace_id"), col("individual_steps"))).alias(
            "traced_steps"
        ),
    )
    reported = transactions.selectExpr(
        *keys, "n_steps AS reported_steps", "actual_fee", "true AS is_reported"
    )
    finding = (
        when(col("is_reported").isNull(), "no_transaction")
        .when(col("n_calls") == 0, "no_calls")
        .when(col("reported_steps").isNull(), "no_reported_steps")
        .when(col("traced_steps") != col("reported_steps"), "steps_differ")
    )
    metric_cols = ["n_calls", "traced_steps", "reported_steps", "actual_fee"]
    joined = traced.join(reported, keys, "full").fillna(0, ["n_calls", "traced_steps"])
    return joined.select(*keys, finding.alias("finding"), *metric_cols).filter(
        "finding IS NOT NULL"
    )


def fee_balance(
    contract_fees: DataFrame, block_fees: DataFrame, tolerance: int = FEE_TOLERANCE_WEI
) -> DataFrame:
    """Return one row showing whether attributed and collected fees match within ``tolerance`` wei.

    Contracts with a null amount are excluded from the sum and counted in ``n_skipped``.
    """
    attributed = contract_fees.select(
        total_fee().alias("given"), total_fee().isNull().alias("skipped")
    )
    combined = attributed.unionByName(
        block_fees.select("block_fee"), allowMissingColumns=True
    )
    totals = combined.agg(
        zeroifnull(stable_sum("given")).alias("attributed_wei"),
        zeroifnull(F.sum("block_fee")).cast(WEI_TYPE).alias("collected_wei"),
        count_if("skipped").alias("n_skipped"),
    )
    difference = col("attributed_wei").try_cast(WEI_TYPE) - col("collected_wei")
    return totals.withColumn("ok", coalesce(F.abs(difference) <= tolerance, lit(False)))


def find_unattributed_fees(
    usage: DataFrame, charges: DataFrame, prices: GasPrices = DEFAULT_PRICES
) -> DataFrame:
    """Return the ``reason`` and ``lost_wei`` for each block whose fee is not fully attributed.

    For ``zero_steps`` only the compute share is unattributed; otherwise the entire fee is.
    """
    formulas = FeeFormulas(prices)
    reason = (
        when(col("steps_per_block").isNull(), "no_usage")
        .when(~col("has_builtins"), "no_builtins")
        .when(col("builtin_gas").isNull(), "unpriced_builtins")
        .when(expr(formulas.block_gas) == 0, "zero_gas")
        .when(col("steps_per_block") == 0, "zero_steps")
    )
    unattributed_share = expr(
        f"IF(reason = 'zero_steps', {formulas.block_compute_share}, 1)"
    )
    unattributed_wei = (col("block_fee_double") * unattributed_share).alias("lost_wei")
    return (
        with_double_charges(charges.filter("block_fee != 0"))
        .join(block_totals(usage), "block_number", "left")
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .select("block_number", "reason", "block_fee", unattributed_wei)
    )
