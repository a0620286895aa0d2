"""Find all pairs of contracts with similar user sets, without an all-pairs comparison.

This is an exact set-similarity join using prefix filtering (Xiao et al., 2008), with the extended
prefixes of Wang et al. (2012). Each contract's users are sorted by ascending activity. Two sets
that share ``n`` users share ``k`` of them among the first ``size - n + k`` of each, so only those
prefixes are joined. High-frequency senders sort last and fall outside the prefixes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tollbook.functions.hex_text import unpack_hex_columns
from tollbook.operators.ordering import with_position
from tollbook.skew import join_skewed, no_broadcast
from tollbook.sources.scratch import materialize

MIN_USERS = 5
MIN_SIMILARITY = 0.5
# Fraction of the required overlap that must occur within the prefixes.
PREFIX_OVERLAP_RATIO = 0.25
# Target number of a user's contracts per salted join key (user, tile).
TILE_SIZE = 256


def find_similar_contracts(
    visits: DataFrame, threshold: float = MIN_SIMILARITY, min_users: int = MIN_USERS
) -> DataFrame:
    """Find contract pairs with at least ``min_users`` each and Jaccard index >= ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must lie above 0 and at most at 1, not {threshold}"
        )
    pairs = materialize(visits.select("contract", "user").distinct())
    contracts = _assign_address_ids(pairs, "contract", "size", min_users)
    users = _assign_address_ids(pairs, "user", "activity")
    members = join_skewed(pairs, contracts, ["contract"]).drop("contract")
    members = join_skewed(members, users, ["user"])
    members = materialize(
        members.selectExpr(
            "contract_number AS contract", "user_number AS user", "size", "activity"
        )
    )

    candidates = _generate_candidate_pairs(
        _build_prefixes(members, threshold), threshold
    )
    small_users = members.selectExpr("contract AS small", "user")
    large_users = members.selectExpr("contract AS large", "user")
    candidate_users = join_skewed(small_users, candidates, ["small"])
    overlaps = (
        join_skewed(
            candidate_users, no_broadcast(large_users), ["large", "user"], "left_semi"
        )
        .groupBy("small", "large", "small_size", "large_size")
        .agg(count("*").alias("n_shared"))
    )
    addresses = unpack_hex_columns(contracts).select("contract_number", "contract")
    for side in ("small", "large"):
        overlaps = join_skewed(
            overlaps, addresses.toDF(side, f"{side}_address"), [side]
        )
    return overlaps.select(
        least("small_address", "large_address").alias("contract_a"),
        greatest("small_address", "large_address").alias("contract_b"),
        "n_shared",
        expr("n_shared / (small_size + large_size - n_shared)").alias("similarity"),
    ).filter(col("similarity") >= threshold)


def _assign_address_ids(
    pairs: DataFrame, key: str, count_col: str, min_count: int = 1
) -> DataFrame:
    """Count the pairs per address and assign a numeric surrogate key to use in shuffles."""
    counts = (
        pairs.groupBy(key)
        .agg(count("*").alias(count_col))
        .filter(col(count_col) >= min_count)
    )
    return materialize(
        counts.withColumn(f"{key}_number", monotonically_increasing_id())
    )


def _ceil_with_tolerance(value: Column) -> Column:
    """Round up, with a tolerance so floating-point error does not push an integer to the next."""
    return ceil(value * (1 - 1e-12))


def _min_overlap(size: Column, other_size: Column, threshold: float) -> Column:
    return _ceil_with_tolerance((size + other_size) * (threshold / (1 + threshold)))


def _prefix_length(size: Column, overlap: Column) -> Column:
    return size - overlap + _ceil_with_tolerance(overlap * PREFIX_OVERLAP_RATIO)


def _build_prefixes(members: DataFrame, threshold: float) -> DataFrame:
    """Build each contract's prefix of least active users, sized for its smallest possible match."""
    ordered = with_position(members, ["activity", "user"], ["contract"])
    size = col("size")
    max_length = _prefix_length(size, _ceil_with_tolerance(size * threshold))
    return materialize(
        ordered.filter((col("position") <= max_length) & (col("activity") > 1))
    )


def _generate_candidate_pairs(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Return the (``small``, ``large``) pairs that pass the size and prefix filters."""

    def alias_side(df: DataFrame, side: str) -> DataFrame:
        return df.selectExpr(
            "user",
            "tile",
            f"contract AS {side}",
            f"size AS {side}_size",
            f"position AS {side}_at",
        )

    size = col("size")
    n_tiles = ceil(col("activity") / TILE_SIZE)
    # The smaller set only matches sets at least as large, so a shorter prefix is sufficient.
    short_prefixes = prefixes.filter(
        col("position") <= _prefix_length(size, _min_overlap(size, size, threshold))
    )
    smaller = alias_side(
        short_prefixes.withColumn("tile", explode(sequence(lit(0), n_tiles - 1))),
        "small",
    )
    larger = alias_side(
        prefixes.withColumn("tile", pmod(xxhash64("contract"), n_tiles)), "large"
    )

    small_size = col("small_size")
    large_size = col("large_size")
    overlap = _min_overlap(small_size, large_size, threshold)
    # The join fans out, so shuffle by tile even when the inputs are small enough to broadcast.
    matches = smaller.join(no_broadcast(larger), ["user", "tile"]).filter(
        (struct(small_size, "small") < struct(large_size, "large"))
        & (small_size >= overlap)
        & (col("small_at") <= _prefix_length(small_size, overlap))
        & (col("large_at") <= _prefix_length(large_size, overlap))
    )
    match_counts = matches.groupBy("small", "large", "small_size", "large_size").count()
    return match_counts.filter(
        col("count") >= _ceil_with_tolerance(overlap * PREFIX_OVERLAP_RATIO)
    ).drop("count")
