"""Ingest node responses for refetched blocks and use them to repair the diffs staging table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    forall,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tollbook.blocks import BlockRange
from tollbook.functions.json_text import (
    MISFIT,
    is_json_object,
    is_text_or_null,
    parse_object,
)
from tollbook.operators.storage import storage_diff_counts
from tollbook.plans.failures import clear_failures
from tollbook.session import run_in_parallel
from tollbook.sources.schemas import STORAGE_DIFFS_TYPE
from tollbook.sources.scratch import materialize
from tollbook.sources.tables import BlockTable
from tollbook.sources.warehouse import Warehouse

RESPONSE_KEY = ["block_number", "response_id"]

# The shallow schema keeps the diffs as raw text to distinguish missing diffs from malformed ones.
# The full schema reads leaf fields as variants to distinguish strings from other JSON values.
SHALLOW_RESPONSE_SCHEMA = (
    "error string, result struct<state_diff struct<storage_diffs string>>"
)
FULL_RESPONSE_SCHEMA = """result struct<state_diff struct<storage_diffs array<struct<
    address variant, storage_entries array<struct<key variant, value variant>>>>>>"""


def quarantine_table(warehouse: Warehouse) -> BlockTable:
    """Return the table of invalid responses and their raw bodies."""
    return warehouse.block_table(
        "refetch_quarantine",
        "response_id bigint, fetched_at timestamp, outcome string, body string",
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse raw responses, adding ``outcome`` and, when it is ``ok``, ``storage_diffs``.

    The other outcomes are ``node_error``, ``no_result`` and ``corrupt``. A response is corrupt
    if its body is not a single JSON object or its diffs do not match the schema.
    """
    parsed = responses.withColumns(
        {
            "outline": parse_object("body", SHALLOW_RESPONSE_SCHEMA),
            "answer": parse_object("body", FULL_RESPONSE_SCHEMA),
        }
    )
    diffs = col("answer.result.state_diff.storage_diffs")
    outcome = (
        when(~is_json_object("body"), "corrupt")
        .when(col("outline.error").isNotNull(), "node_error")
        .when(col("outline.result.state_diff.storage_diffs").isNull(), "no_result")
        .when(col("answer")[MISFIT].isNull() & forall(diffs, _has_string_fields), "ok")
        .otherwise("corrupt")
    )
    classified = parsed.withColumn("outcome", outcome)
    typed_diffs = when(col("outcome") == "ok", diffs.cast(STORAGE_DIFFS_TYPE))
    return classified.withColumn("storage_diffs", typed_diffs).drop("outline", "answer")


def ingest_responses(warehouse: Warehouse, responses: DataFrame) -> None:
    """Store valid responses as typed rows and quarantine the rest. Reruns add no duplicates."""
    is_valid = col("outcome") == "ok"
    # Materialize once so that the two filters below do not each parse every body again.
    classified = materialize(
        parse_responses(responses).withColumn("body", when(~is_valid, col("body")))
    )
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.refetched_updates.append_unseen(
            classified.filter(is_valid), RESPONSE_KEY
        ),
        lambda: quarantine_table(warehouse).append_unseen(
            classified.filter(~is_valid), RESPONSE_KEY
        ),
    )


def read_response_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each stored response's ``outcome``, with diff and entry counts for valid ones."""
    entry_count = aggregate(
        "storage_diffs",
        lit(0).cast("long"),
        lambda acc, diff: acc + zeroifnull(array_size(diff["storage_entries"])),
    )
    valid = warehouse.refetched_updates.read().select(
        "response_id",
        "block_number",
        lit("ok").alias("outcome"),
        array_size("storage_diffs").cast("long").alias("n_diffs"),
        entry_count.alias("n_entries"),
    )
    invalid = (
        quarantine_table(warehouse)
        .read()
        .select("response_id", "block_number", "outcome")
    )
    return valid.unionByName(invalid, allowMissingColumns=True)


def repair_diffs(warehouse: Warehouse, start_block: int, end_block: int) -> None:
    """Replace each block's diffs with those of its latest valid response and clear its failure.

    Contracts missing from that response are deleted. The update is atomic across blocks,
    idempotent, and independent of the order in which responses arrived.
    """
    responses = warehouse.refetched_updates.read_blocks(
        BlockRange(start_block, end_block)
    )
    latest = responses.groupBy("block_number").agg(
        max_by("storage_diffs", struct("fetched_at", "response_id")).alias(
            "storage_diffs"
        )
    )
    repaired_blocks = responses.select("block_number").distinct()
    diff_counts = storage_diff_counts(latest).withColumn("origin", lit("refetch"))
    warehouse.diffs.merge(diff_counts, stale=repaired_blocks)
    clear_failures(warehouse.diffs_failures, repaired_blocks)


def _has_string_fields(diff: Column) -> Column:
    entries_valid = forall(
        diff["storage_entries"],
        lambda entry: is_text_or_null(entry["key"]) & is_text_or_null(entry["value"]),
    )
    return is_text_or_null(diff["address"]) & coalesce(entries_valid, lit(True))
