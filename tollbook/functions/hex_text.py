"""Encode hex hashes and addresses as binary to halve their shuffle size.

The encoding is lossless and preserves equality, but not sort order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

HEX_COLUMNS = ("tx_hash", "caller", "callee", "contract", "sender", "user")


def packed(df: DataFrame) -> DataFrame:
    """Encode the string-typed ``HEX_COLUMNS`` as binary."""
    return df.withColumns(
        {name: expr(_pack(name)) for name in _hex_columns_of_type(df, "string")}
    )


def pack_hex_array(array_col: str) -> Column:
    """Encode each array element using the same encoding as ``packed``."""
    return expr(f"transform({array_col}, _text -> {_pack('_text')})")


def unpack_hex_columns(df: DataFrame) -> DataFrame:
    """Decode the binary-typed ``HEX_COLUMNS`` back to strings, reversing ``packed``."""
    return df.withColumns(
        {name: _unpack(name) for name in _hex_columns_of_type(df, "binary")}
    )


def as_text(df: DataFrame, name: str) -> Column:
    """Return a column's string value for use as a sort key, decoding it if it is ``packed``."""
    return _unpack(name) if name in _hex_columns_of_type(df, "binary") else col(name)


def _hex_columns_of_type(df: DataFrame, target_type: str) -> list[str]:
    return [
        name
        for name, dtype in df.dtypes
        if name in HEX_COLUMNS and dtype == target_type
    ]


def _pack(name: str) -> str:
    """Build the encoding SQL, prefixing even-length hex with 01, odd with 2, other text with 00."""
    return f"""coalesce(IF(startswith(`{name}`, '0x') AND `{name}` = lower(`{name}`),
        unhex(IF(octet_length(`{name}`) % 2 = 0, '01', '2') || substr(`{name}`, 3)), NULL),
        X'00' || binary(`{name}`))"""


def _unpack(name: str) -> Column:
    return expr(
        f"""IF(substr(`{name}`, 1, 1) = X'00', string(substr(`{name}`, 2)),
        '0x' || lower(substr(hex(`{name}`), IF(substr(`{name}`, 1, 1) = X'01', 3, 2))))"""
    )
