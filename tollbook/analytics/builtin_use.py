"""Builtin usage and gas costs by contract and by month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, zeroifnull

from tollbook.functions.addresses import canonical_address
from tollbook.functions.amounts import builtin_cost
from tollbook.functions.dates import utc_month
from tollbook.operators.calltree import with_exclusive_usage
from tollbook.operators.charges import flatten_builtins
from tollbook.pricing import BUILTIN_GAS
from tollbook.sources.schemas import CALL_KEY


def compute_exclusive_builtin_gas(traces: DataFrame) -> DataFrame:
    """Compute usage and gas per contract and priced builtin, excluding usage by callees.

    Attribution allocates builtin gas in proportion to steps; this shows which contract incurred it.
    """
    priced_builtins = list(BUILTIN_GAS)
    usage_cols = [
        zeroifnull(col("builtins")[name]).alias(name) for name in priced_builtins
    ]
    call_usage = traces.select(*CALL_KEY, "contract", *usage_cols).distinct()
    return (
        with_exclusive_usage(call_usage, {name: name for name in priced_builtins})
        .groupBy(canonical_address("contract").alias("contract"))
        .agg(*(F.sum(name).alias(name) for name in priced_builtins))
        .unpivot("contract", priced_builtins, "builtin", "own_uses")
        .filter("own_uses != 0")
        .withColumn("builtin_gas", builtin_cost(col("builtin"), col("own_uses")))
    )


def compute_monthly_builtin_usage(transactions: DataFrame) -> DataFrame:
    """Compute usage, gas and gas share per builtin and UTC month. Gas is null if unpriced."""
    monthly_usage = (
        flatten_builtins(transactions)
        .filter("uses > 0")
        .groupBy(utc_month("block_time").alias("usage_month"), "builtin")
        .agg(count("*").alias("n_transactions"), F.sum("uses").alias("n_uses"))
        .withColumn("builtin_gas", builtin_cost(col("builtin"), col("n_uses")))
    )
    monthly_gas = F.sum("builtin_gas").over(Window.partitionBy("usage_month"))
    gas_share = try_divide(
        col("builtin_gas").cast("double"), monthly_gas.cast("double")
    )
    return monthly_usage.withColumn("gas_share", gas_share)
