"""Aggregate transaction fees and builtin gas per block."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr

from tollbook.functions.amounts import GAS_TYPE
from tollbook.pricing import BUILTIN_GAS
from tollbook.sources.feeds import deduplicate_transactions

TRANSACTION_CHARGES_SCHEMA = f"""tx_hash string, indexed_at timestamp, actual_fee decimal(38,0),
    has_builtins boolean, {", ".join(f"{name} bigint" for name in BUILTIN_GAS)}"""


def flatten_builtins(transactions: DataFrame) -> DataFrame:
    """Explode each transaction's ``builtins`` map into (``builtin``, ``uses``) rows."""
    entries = explode("builtins").alias("builtin", "uses")
    return transactions.select("*", entries).drop("builtins")


def transaction_charges(transactions: DataFrame) -> DataFrame:
    """Project to ``block_number`` and ``TRANSACTION_CHARGES_SCHEMA`` to avoid shuffling maps."""
    return transactions.selectExpr(
        "block_number",
        "tx_hash",
        "indexed_at",
        "actual_fee",
        "coalesce(size(builtins) > 0, false) AS has_builtins",
        *(f"builtins['{name}'] AS {name}" for name in BUILTIN_GAS),
    )


def sum_charges(charges: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum deduplicated ``transaction_charges`` by block. A sum of only nulls is null."""
    usage_sums = ", ".join(f"sum({name})" for name in BUILTIN_GAS)
    gas = " + ".join(
        f"coalesce(sum({name}), 0) * {price}" for name, price in BUILTIN_GAS.items()
    )
    return charges.groupBy("block_number").agg(
        expr("sum(actual_fee) AS block_fee"),
        expr(
            f"IF(coalesce({usage_sums}) IS NULL, NULL, CAST({gas} AS {GAS_TYPE})) AS builtin_gas"
        ),
        expr("bool_or(has_builtins) AS has_builtins"),
        *extra_aggs,
    )


def block_charges(transactions: DataFrame) -> DataFrame:
    """Compute the exact ``block_fee`` and ``builtin_gas`` of every block with a transaction.

    ``has_builtins`` is true if any builtin counter in the block has an entry, priced or not.
    """
    return sum_charges(deduplicate_transactions(transaction_charges(transactions)))


def filter_metered_blocks(charges: DataFrame) -> DataFrame:
    """Keep the charges eligible for attribution, dropping blocks with no builtin counters."""
    return charges.filter("has_builtins").drop("has_builtins")
