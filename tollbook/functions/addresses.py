"""Normalize contract addresses to canonical or zero-padded format."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    regexp_replace,
    repeat,
    substr,
)

ADDRESS_DIGITS = 64


def canonical_address(address: Column | str) -> Column:
    """Lowercase and strip leading zeros so addresses match across feeds: ``0x00A`` becomes ``0xa``.

    At least one digit is kept, so the zero address becomes ``0x0``.
    """
    return regexp_replace(lower(address), "^0x0+(?=[0-9a-f])", "0x")


def padded_address(address: Column | str) -> Column:
    """Zero-pad to 64 digits, the block explorer format. Longer addresses are not truncated."""
    digits = substr(address, lit(3))
    return concat(lit("0x"), repeat(lit("0"), ADDRESS_DIGITS - length(digits)), digits)
