"""Storage slot usage analytics. ``updates`` arguments must contain only usable state updates."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    flatten,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    transform,
    when,
)

from tollbook.functions.addresses import canonical_address
from tollbook.functions.dates import utc_month
from tollbook.operators.storage import (
    SLOT,
    deduplicate_updates,
    explode_storage_entries,
    latest_slot_writes,
    storage_diff_counts,
)

HISTORY_CHUNK_BLOCKS = 100_000
HEAVY_HITTER_DENOMINATOR = 1000
SKETCH_BUCKETS = 2**14


def build_slot_history(
    updates: DataFrame, chunk_blocks: int = HISTORY_CHUNK_BLOCKS
) -> DataFrame:
    """Build an SCD Type 2 history of slot values, each valid from its write until the next change.

    Hot slots are written in nearly every block, so no window spans a slot's full history.
    Writes are first merged within chunks of blocks. Only a chunk's first and last versions can
    extend into an adjacent chunk, so only those two are merged again across chunks.
    """
    writes = latest_slot_writes(updates).selectExpr(
        *SLOT,
        f"block_number div {chunk_blocks} AS chunk",
        "block_number AS from_block",
        "CAST(NULL AS bigint) AS to_block",
        "storage_value",
        "1L AS n_writes",
    )
    # Interior versions are already final, so each gets its own group in the second pass.
    merge_key = when(expr("version > 1 AND to_block IS NOT NULL"), col("from_block"))
    versions = _merge_adjacent_spans(
        _merge_adjacent_spans(writes).withColumn("chunk", merge_key)
    )
    return versions.select(*SLOT, "from_block", "to_block", "storage_value", "n_writes")


def count_noop_writes(
    updates: DataFrame, chunk_blocks: int = HISTORY_CHUNK_BLOCKS
) -> DataFrame:
    """Count each contract's fee-earning writes and those that left the slot value unchanged.

    Every listed entry counts, including duplicates within a block. Entries are compared within
    chunks of blocks, then each chunk's first entry is compared with the previous chunk's last.
    """

    def noop_flag(value_col: str, previous_col: str, window: WindowSpec) -> Column:
        is_unchanged = col(value_col).eqNullSafe(lag(previous_col).over(window))
        return (is_unchanged & (row_number().over(window) > 1)).cast("long")

    entries = explode_storage_entries(deduplicate_updates(updates)).selectExpr(
        "*",
        f"block_number div {chunk_blocks} AS chunk",
        "struct(block_number, listed_at) AS at",
    )
    chunk_window = Window.partitionBy(*SLOT, "chunk").orderBy(
        "block_number", "listed_at"
    )
    slot_window = Window.partitionBy(*SLOT).orderBy("chunk")
    noop_counts = (
        entries.withColumn(
            "repeats", noop_flag("storage_value", "storage_value", chunk_window)
        )
        .groupBy(*SLOT, "chunk")
        .agg(
            F.sum("repeats").alias("inside"),
            min_by("storage_value", "at").alias("first_value"),
            max_by("storage_value", "at").alias("last_value"),
        )
        .withColumn(
            "repeats",
            col("inside") + noop_flag("first_value", "last_value", slot_window),
        )
        .groupBy("contract")
        .agg(F.sum("repeats").alias("n_redundant"))
    )
    diffs_by_contract = storage_diff_counts(updates).groupBy("contract")
    totals = diffs_by_contract.agg(F.sum("updates_per_block").alias("n_writes"))
    totals = totals.join(noop_counts, "contract", "left").fillna(0, "n_redundant")
    return totals.withColumn("redundant_share", col("n_redundant") / col("n_writes"))


def compute_monthly_growth(updates: DataFrame, headers: DataFrame) -> DataFrame:
    """Count entries written, distinct slots and new slots per contract and UTC month."""
    block_months = headers.select(
        "block_number", utc_month("block_time").alias("write_month")
    )
    updates_with_month = deduplicate_updates(updates).join(block_months, "block_number")
    first_month = F.min("write_month").over(Window.partitionBy(*SLOT))
    monthly = (
        explode_storage_entries(updates_with_month, "write_month")
        .groupBy(*SLOT, "write_month")
        .count()
        .withColumn("is_new", col("write_month") == first_month)
        .groupBy("contract", "write_month")
        .agg(
            F.sum("count").alias("n_entries"),
            F.count("*").alias("n_slots"),
            count_if("is_new").alias("n_new_slots"),
        )
    )
    cumulative_window = Window.partitionBy("contract").orderBy("write_month")
    return monthly.withColumn(
        "slots_to_date", F.sum("n_new_slots").over(cumulative_window)
    )


def find_heavy_hitter_slots(
    updates: DataFrame, denominator: int = HEAVY_HITTER_DENOMINATOR
) -> DataFrame:
    """Find slots that receive at least ``1 / denominator`` of all writes, with exact counts.

    Two passes avoid shuffling the long tail of rarely written slots. The first counts writes in a
    fixed number of hash buckets. A heavy hitter must fall in a heavy bucket, of which there are at
    most ``denominator``, so the second pass counts only the slots in those buckets.
    """

    def get_buckets(diff: Column) -> Column:
        contract = canonical_address(diff["address"])
        keys = coalesce(diff["storage_entries"]["key"], array())
        return transform(keys, lambda key: _sketch_bucket(contract, key))

    buckets = array_compact(flatten(transform("storage_diffs", get_buckets)))
    bucket_counts = (
        deduplicate_updates(updates.select("block_number", buckets.alias("cells")))
        .select(explode("cells").alias("cell"))
        .groupBy("cell")
        .count()
        .collect()
    )
    total = sum(count for _, count in bucket_counts)
    heavy_buckets = [
        bucket for bucket, count in bucket_counts if count * denominator >= total
    ]

    candidates = explode_storage_entries(updates).filter(
        _sketch_bucket(*map(col, SLOT)).isin(heavy_buckets)
    )
    return (
        candidates.groupBy(*SLOT)
        .agg(count_distinct("block_number", "listed_at").alias("approx_writes"))
        .filter(col("approx_writes") * denominator >= total)
        .withColumn("total_writes", lit(total).cast("long"))
    )


def _sketch_bucket(contract: Column, key: Column) -> Column:
    is_valid_slot = contract.isNotNull() & key.isNotNull()
    return when(is_valid_slot, pmod(F.hash(contract, key), SKETCH_BUCKETS))


def _merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    """Merge a slot's consecutive spans of equal value within each ``chunk``.

    An open-ended span is closed at the start of the next span in the same chunk.
    """
    window = Window.partitionBy(*SLOT, "chunk").orderBy("from_block")
    is_first = lag("from_block").over(window).isNull()
    value_changed = ~col("storage_value").eqNullSafe(lag("storage_value").over(window))
    previous_closed = lag("to_block").over(window).isNotNull()
    flagged_spans = spans.withColumns(
        {
            "starts": (is_first | value_changed | previous_closed).cast("int"),
            "to_block": coalesce("to_block", lead("from_block").over(window)),
        }
    )
    return (
        flagged_spans.withColumn("version", F.sum("starts").over(window))
        .groupBy(*SLOT, "chunk", "version", "storage_value")
        .agg(
            F.min("from_block").alias("from_block"),
            max_by("to_block", "from_block").alias("to_block"),
            F.sum("n_writes").alias("n_writes"),
        )
    )
