"""Raw feed checks: duplicates, gaps, failed blocks, invalid call trees and address formats."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    when,
)

from tollbook.blocks import BlockRange
from tollbook.functions.addresses import canonical_address, padded_address
from tollbook.functions.paths import expects_parent, segment_count
from tollbook.operators.calltree import with_exclusive_steps, with_parent
from tollbook.operators.gaps import find_missing_ranges
from tollbook.operators.storage import failure_reason, filter_usable_updates
from tollbook.sources.feeds import Feeds
from tollbook.sources.tables import Table
from tollbook.sources.warehouse import Warehouse


def find_duplicate_rows(feeds: Feeds) -> DataFrame:
    """Return duplicate call, transaction and state update keys with counts, across all chains."""
    row_keys = {
        "traces": concat_ws(":", "chain_id", "trace_id"),
        "chain_transactions": concat_ws(":", "chain_id", "tx_hash"),
        "state_updates": lit(feeds.chain),
    }
    keyed_dfs = (
        feeds.raw(feed).select(lit(feed), "block_number", row_key)
        for feed, row_key in row_keys.items()
    )
    group_keys = ["table_name", "block_number", "row_key"]
    return (
        reduce(DataFrame.union, keyed_dfs)
        .toDF(*group_keys)
        .groupBy(*group_keys)
        .agg(count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )


def find_feed_gaps(feeds: Feeds, expected_blocks: BlockRange) -> DataFrame:
    """Return the block ranges missing from each ``feed``, in the format the loaders accept."""
    feed_dfs = {
        "traces": feeds.traces(),
        "chain_transactions": feeds.transaction_rows(),
        "state_updates": filter_usable_updates(feeds.update_outlines()),
    }
    gaps = (
        find_missing_ranges(df, expected_blocks).select(lit(feed).alias("feed"), "*")
        for feed, df in feed_dfs.items()
    )
    return reduce(DataFrame.union, gaps).selectExpr(
        "*", "last_block - first_block + 1 AS n_blocks"
    )


def find_undelivered_blocks(feeds: Feeds) -> DataFrame:
    """Return the blocks that have a header but that a ``loader`` cannot load, with the ``reason``.

    A block whose header reports no transactions is not expected to have calls.
    """
    headers = feeds.headers()
    responses = feeds.update_outlines().select(
        "block_number",
        coalesce(failure_reason(), lit("none")).alias("reason"),
        col("error").alias("detail"),
    )
    without_diffs = (
        headers.join(responses.distinct(), "block_number", "left")
        .fillna({"reason": "missing"})
        .filter("reason != 'none'")
        .selectExpr("'diffs' AS loader", "block_number", "reason", "detail")
    )
    without_calls = (
        headers.filter("tx_count > 0")
        .join(
            feeds.traces().select("block_number").distinct(),
            "block_number",
            "left_anti",
        )
        .selectExpr(
            "'steps' AS loader", "block_number", "'missing' AS reason", "NULL AS detail"
        )
    )
    return without_diffs.union(without_calls)


def dead_letter_table(warehouse: Warehouse) -> Table:
    """Return the table that stores ``find_undelivered_blocks`` results for refetching."""
    return warehouse.table(
        "failed_blocks",
        "loader string, block_number bigint, reason string, detail string",
    )


def find_call_tree_defects(calls: DataFrame) -> DataFrame:
    """Return one row per call and ``defect`` that distorts attribution."""
    normalized = calls.withColumns(
        {c: canonical_address(c) for c in ("caller", "contract")}
    )
    joined = with_parent(with_exclusive_steps(normalized), normalized, "contract")
    has_parent = col("parent_contract").isNotNull()
    checks = {
        "null_steps": col("n_steps").isNull(),
        "negative_steps": col("individual_steps") < 0,
        "orphan": ~has_parent
        & expects_parent("trace_id")
        & (segment_count("trace_id") > 2),
        "wrong_caller": has_parent & ~col("caller").eqNullSafe(col("parent_contract")),
    }
    defects = array(*(when(condition, defect) for defect, condition in checks.items()))
    exploded = joined.select(
        "block_number", "trace_id", explode(defects).alias("defect"), "contract"
    )
    return exploded.filter("defect IS NOT NULL")


def build_address_directory(feeds: Feeds) -> DataFrame:
    """Return each address's canonical and padded forms, raw variant count and source feeds."""
    successful_updates = feeds.update_outlines().filter("error IS NULL")
    sources = {
        "in_traces": feeds.traces().select(explode(array("contract", "caller"))),
        "in_transactions": feeds.transaction_rows().select("sender"),
        "in_state_updates": successful_updates.select(explode("storage_diffs.address")),
    }
    tagged_dfs = (
        df.toDF("spelling").withColumn("place", lit(source))
        for source, df in sources.items()
    )
    raw_addresses = (
        reduce(DataFrame.union, tagged_dfs)
        .filter("spelling IS NOT NULL")
        .groupBy("spelling")
        .agg(*(bool_or(col("place") == source).alias(source) for source in sources))
    )
    directory = raw_addresses.groupBy(
        canonical_address("spelling").alias("contract")
    ).agg(
        count("*").alias("n_spellings"),
        *(bool_or(source).alias(source) for source in sources)
    )
    padded = padded_address("contract").alias("padded_address")
    return directory.select("contract", padded, "n_spellings", *sources)
