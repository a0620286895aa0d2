"""Column expressions for trace ids.

A trace id is the path of a call in its transaction, such as ``812_3_0_1``. The segment ``v``
marks a validation call and ``f`` a fee payment. The chain meters both separately from the
enclosing call, so each is the root of its own call tree.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    concat,
    expr,
    least,
    lit,
    octet_length,
    regexp_extract,
    replace,
    split,
    substring_index,
    transform,
    when,
    xxhash64,
)


def segments(path: str) -> Column:
    """Split a path into an array of string segments."""
    return split(path, "_")


def segment_count(path: Column | str) -> Column:
    """Count the segments in a path."""
    return octet_length(path) - octet_length(replace(path, lit("_"))) + 1


def last_segment(path: str) -> Column:
    """Return the last segment of a path."""
    return substring_index(path, "_", -1)


def path_prefix(path: str, n_segments: Column | int) -> Column:
    """Truncate a path to its first ``n_segments`` segments."""
    return call_function("substring_index", col(path), lit("_"), lit(n_segments))


def expects_parent(path: str) -> Column:
    """Check whether the call's resources are included in those of a parent call."""
    is_metered_separately = f"endswith({path}, '_v') OR endswith({path}, '_f')"
    return expr(f"contains({path}, '_') AND NOT ({is_metered_separately})")


def parent_path(path: str) -> Column:
    """Return the parent's trace id, whether or not it was traced, or null if none is expected."""
    parent_sql = f"substr({path}, 1, length({path}) - length(substring_index({path}, '_', -1)) - 1)"
    return when(expects_parent(path), expr(parent_sql))


def links_to_top(path: str) -> Column:
    """Count the call's ancestors, assuming none are missing from the trace."""
    fee_suffix = substring_index(concat(path, lit("_")), "_f_", -1)
    validation_suffix = substring_index(concat(path, lit("_")), "_v_", -1)
    return least(*map(segment_count, (path, fee_suffix, validation_suffix))) - 1


def piece_hash(segment: Column, index: Column, seed: int) -> Column:
    """Compute a 64-bit hash of a path segment and its zero-based index."""
    return xxhash64(lit(seed), index, segment)


def path_hash(path: str, seed: int) -> Column:
    """XOR a path's ``piece_hash`` values. XOR the last one again to get the parent's hash."""
    hashes = transform(
        segments(path), lambda segment, index: piece_hash(segment, index, seed)
    )
    zero = lit(0).cast("long")
    return coalesce(aggregate(hashes, zero, lambda acc, x: acc.bitwiseXOR(x)), zero)


def is_execution(path: str) -> Column:
    """Check whether the call is outside all validation and fee-payment subtrees."""
    return expr(f"NOT contains({path}, 'v') AND NOT contains({path}, 'f')")


def call_phase(path: str) -> Column:
    """Return ``validation`` or ``fee`` based on the first marker segment, else ``execution``."""
    marker = regexp_extract(path, r"(?:\A|_)([vf])(?:_|\z)", 1)
    return (
        when(marker == "v", "validation")
        .when(marker == "f", "fee")
        .otherwise("execution")
    )
