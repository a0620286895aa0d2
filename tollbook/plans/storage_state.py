"""Maintain the current value of every storage slot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from tollbook.operators.storage import SLOT, latest_slot_writes, filter_usable_updates
from tollbook.skew import join_skewed
from tollbook.sources.rollups import Rollup
from tollbook.sources.warehouse import Warehouse

SLOT_VALUE_SCHEMA = "contract string, storage_key string, storage_value string"


def state_table(warehouse: Warehouse) -> Rollup:
    """Return the rollup of each slot's latest value, first and last block, and block count."""
    schema = (
        f"{SLOT_VALUE_SCHEMA}, first_block bigint, last_block bigint, n_blocks bigint"
    )
    writes = warehouse.block_table("storage_state_writes", SLOT_VALUE_SCHEMA)
    return Rollup(
        writes,
        warehouse.table("storage_state_snapshot", schema),
        _writes_to_states,
        _merge_slot_states,
    )


def apply_updates(warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert storage writes from blocks that have not been applied yet.

    A slot takes its value from the highest block, so a late-arriving older block never overwrites
    a newer one. Each load is a single append, so an interruption never partially applies a block.
    """
    state = state_table(warehouse)
    applied = state.changes.read_near(updates).select("block_number").distinct()
    pending = join_skewed(
        filter_usable_updates(updates), applied, ["block_number"], "left_anti"
    )
    state.changes.append(latest_slot_writes(pending))
    state.compact()


def _writes_to_states(writes: DataFrame) -> DataFrame:
    return writes.selectExpr(
        *SLOT,
        "storage_value",
        "block_number AS first_block",
        "block_number AS last_block",
        "1L AS n_blocks",
    )


def _merge_slot_states(states: DataFrame) -> DataFrame:
    return states.groupBy(*SLOT).agg(
        max_by("storage_value", "last_block").alias("storage_value"),
        F.min("first_block").alias("first_block"),
        F.max("last_block").alias("last_block"),
        F.sum("n_blocks").alias("n_blocks"),
    )
