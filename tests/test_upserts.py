"""Jobs that update tables produce the same result when rerun, reordered or restarted."""

from datetime import date
from pathlib import Path

import pytest
from tests.support.compare import assert_matches_reference, collect_sorted_rows
from tests.support.faults import stopped_before_commit
from tests.support.rows import make_storage_diff, update, make_diff_with_keys
from tollbook import Feeds
from tollbook.operators.attribution import Attribution
from tollbook.plans.ledger import ledger_table, post_months, read_ledger
from tollbook.plans.name_files import upsert_names
from tollbook.plans.refetches import (
    read_response_outcomes,
    ingest_responses,
    repair_diffs,
)
from tollbook.plans.storage_state import apply_updates, state_table
from tollbook.sources import rollups

ALL_BLOCKS = (0, 5000)
RESTATED_TABLES = (
    "contract_steps",
    "contract_diffs",
    "merged_usage",
    "block_usage",
    "fee_shares",
    "contract_fees",
)


@pytest.fixture
def feeds(spark, awkward_dir):
    return Feeds(spark, awkward_dir)


def test_reposting_month_overwrites_only_its_partition(feeds, warehouse):
    warehouse.fee_shares.replace(Attribution.of(feeds).shares())
    post_months(
        feeds.headers(),
        warehouse,
        [date(2024, 3, 1), date(2024, 1, 31), date(2030, 1, 1)],
    )
    post_months(feeds.headers(), warehouse, [date(2024, 2, 1)])
    post_months(feeds.headers(), warehouse, [date(2024, 2, 1)])
    assert ledger_table(warehouse).changed_since(2) == [202402]
    assert_matches_reference(read_ledger(warehouse), "fee_ledger_rounds", feeds.root)


def test_older_block_does_not_overwrite_newer_value(feeds_of, warehouse):
    newer = update(9, make_storage_diff("0xa", ("0x1", None)))
    older = update(4, make_storage_diff("0x0A", ("0x1", "0x5")))
    apply_updates(warehouse, feeds_of(state_updates=[newer]).state_updates())
    all_updates = feeds_of(state_updates=[older]).state_updates()
    with stopped_before_commit(state_table(warehouse)):
        apply_updates(warehouse, all_updates)
    for _ in range(2):
        apply_updates(warehouse, all_updates)
        assert collect_sorted_rows(state_table(warehouse).read()) == [
            ("0xa", "0x1", None, 4, 9, 2)
        ]


def test_failed_lookup_preserves_existing_name(spark, warehouse):
    def upsert(*records):
        rows = [(row_id, *record) for row_id, record in enumerate(records)]
        names = spark.createDataFrame(
            rows, "row_id long, contract string, names string"
        )
        return collect_sorted_rows(
            upsert_names(warehouse, names), "contract", "names", "change"
        )

    upsert(("0xa", "Alpha"), ("0xb", "Beta"))
    incoming_records = ("0x0A", "ERROR"), ("0xb", "beta"), ("0xc", ""), ("0xc", "Gamma")
    assert upsert(*incoming_records) == [
        ("0xa", "Alpha", "keep"),
        ("0xb", "beta", "update"),
        ("0xc", "Gamma", "insert"),
    ]
    assert {change for *_, change in upsert(*incoming_records)} == {"keep"}


def test_state_load_writes_only_updated_slots_between_snapshots(
    feeds_of, warehouse, monkeypatch
):
    monkeypatch.setattr(rollups, "CHANGES_PER_SNAPSHOT", 3)
    state, write_stats = state_table(warehouse), []
    for block, n_slots in [(1, 40), (70, 1), (3, 1), (2, 1)]:
        version = state.changes.version().number
        feeds = feeds_of(
            state_updates=[update(block, make_diff_with_keys("0xa", n_slots))]
        )
        apply_updates(warehouse, feeds.state_updates())
        new_changes = state.changes.added_since(version)
        write_stats.append((new_changes.count(), state.snapshot.version().number))
    assert write_stats == [(40, 0), (1, 0), (1, 1), (1, 1)]
    history_counts = (
        state.read().groupBy("first_block", "last_block", "n_blocks").count()
    )
    assert collect_sorted_rows(history_counts) == [(1, 1, 1, 39), (1, 70, 4, 1)]
