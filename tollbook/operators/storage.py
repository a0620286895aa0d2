"""Unnest the node's state updates into diffs, entries and slot writes.

All functions take updates with ``block_number`` and ``storage_diffs``, possibly with duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    inline,
    max_by,
    posexplode,
    transform,
    when,
)

from tollbook.functions.addresses import canonical_address
from tollbook.functions.hex_text import pack_hex_array, unpack_hex_columns
from tollbook.skew import deduplicate

SLOT = ["contract", "storage_key"]


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Keep one state update per block."""
    return deduplicate(updates, ["block_number"])


def filter_usable_updates(updates: DataFrame) -> DataFrame:
    """Keep responses with no error and a non-null, possibly empty, ``storage_diffs``."""
    return updates.filter("error IS NULL AND storage_diffs IS NOT NULL")


def failure_reason() -> Column:
    """Return ``error`` or ``no_result`` for an unusable response, and null otherwise."""
    has_error = col("error").isNotNull()
    missing_diffs = col("storage_diffs").isNull()
    return when(has_error, "error").when(missing_diffs, "no_result")


def storage_diff_counts(updates: DataFrame) -> DataFrame:
    """Count entries written (``updates_per_block``) per block and canonical contract.

    A diff without entries only changed a nonce and is skipped. Entries are counted before
    deduplication, so keys and values are never shuffled. Addresses are packed for the shuffle.
    """
    contracts = pack_hex_array("storage_diffs.address").alias("contract")
    entry_counts = transform("storage_diffs.storage_entries", array_size).alias(
        "entries"
    )
    deduped = deduplicate_updates(
        updates.select("block_number", contracts, entry_counts)
    )
    return (
        unpack_hex_columns(
            deduped.select("block_number", inline(arrays_zip("contract", "entries")))
        )
        .filter("contract IS NOT NULL AND entries > 0")
        .groupBy("block_number", canonical_address("contract").alias("contract"))
        .agg(F.sum("entries").alias("updates_per_block"))
    )


def explode_storage_entries(updates: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``updates`` into one row per entry with a non-null slot, without deduplicating.

    ``listed_at`` preserves the order in which the node listed a block's entries.
    """
    diffs = updates.select("*", posexplode("storage_diffs").alias("nth_diff", "diff"))
    diffs = diffs.withColumn("contract", canonical_address("diff.address"))
    entries = diffs.select(
        "*", posexplode("diff.storage_entries").alias("nth_entry", "entry")
    )
    return entries.selectExpr(
        "block_number",
        *passthrough_cols,
        "contract",
        "entry.key AS storage_key",
        "entry.value AS storage_value",
        "shiftleft(CAST(nth_diff AS bigint), 32) + nth_entry AS listed_at",
    ).filter("contract IS NOT NULL AND storage_key IS NOT NULL")


def latest_slot_writes(updates: DataFrame) -> DataFrame:
    """Return the last listed ``storage_value`` for each block and slot."""
    entries = explode_storage_entries(deduplicate_updates(updates))
    latest_value = max_by("storage_value", "listed_at").alias("storage_value")
    return entries.groupBy("block_number", *SLOT).agg(latest_value)
