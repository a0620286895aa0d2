"""Arithmetic on fees and gas."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, format_string, try_element_at, when

from tollbook.pricing import BUILTIN_GAS

WEI_TYPE = "decimal(38,0)"
GAS_TYPE = "decimal(38,2)"
WEI_PER_ETH = 1e18
COARSE_UNIT = 2**32


def wei_to_eth(wei: Column | str) -> Column:
    """Convert wei to ETH as a double."""
    return (col(wei) if isinstance(wei, str) else wei).cast("double") / WEI_PER_ETH


def stable_sum(wei_col: str) -> Column:
    """Sum a double column of wei without order-dependent floating-point drift.

    Each amount is split into a multiple of 2**32 and a remainder. The multiples sum exactly up
    to tens of millions of ETH, and the rounding error of the remainders is negligible.
    """
    coarse_sql = f"rint({wei_col} / {COARSE_UNIT}) * {COARSE_UNIT}"
    return expr(f"sum({coarse_sql}) + sum({wei_col} - {coarse_sql})")


def fixed_point(amount: str) -> Column:
    """Format a double as a string with 20 decimals and no exponent, preserving nulls."""
    return when(col(amount).isNotNull(), format_string("%.20f", amount))


def builtin_cost(builtin: Column, usage_count: Column) -> Column:
    """Return the exact gas cost of ``usage_count`` uses of a builtin, or null if it is unpriced."""
    map_entries = ", ".join(f"'{name}', {price}" for name, price in BUILTIN_GAS.items())
    return (try_element_at(expr(f"map({map_entries})"), builtin) * usage_count).cast(
        GAS_TYPE
    )
