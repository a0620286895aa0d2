"""Streaming jobs converge to the batch result regardless of arrival order or interruptions."""

import random

import pytest

from tests.support.awkward import HOUR, MICROSECOND, make_edge_case_feeds
from tests.support.compare import collect_sorted_rows
from tests.support.rows import (
    ETH,
    GENESIS_TIME,
    make_call,
    write_feeds,
    make_transaction,
    update,
    make_diff_with_keys,
)
from tollbook.definitions import load_reference_sql
from tollbook.sources.feeds import FeedStreams
from tollbook.streaming import activity, fees, stages


def make_out_of_order_batches(n_batches):
    """Randomly split the edge-case feeds into batches to separate duplicates and related rows."""
    rng = random.Random(3)
    batches = [{} for _ in range(n_batches)]
    for feed, rows in make_edge_case_feeds().items():
        for row in rows:
            rng.choice(batches).setdefault(feed, []).append(row)
    return batches


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that writes feed rows and runs a streaming job until it has caught up."""

    def run(job, **rows):
        job(
            FeedStreams(spark, write_feeds(tmp_path / "feeds", **rows)), warehouse
        ).awaitTermination()

    return run


def test_failed_updates_are_quarantined_once(deliver, warehouse):
    failed_update = update(2, make_diff_with_keys("0xa", 1), error="timed out")
    deliver(
        stages.follow_diffs,
        state_updates=[update(1, make_diff_with_keys("0xa", 2)), failed_update],
    )
    deliver(stages.follow_diffs, state_updates=[failed_update])
    assert collect_sorted_rows(warehouse.diffs_failures.read()) == [
        (2, 2, "error", "timed out")
    ]
    assert collect_sorted_rows(warehouse.diffs.read()) == [(1, "0xa", 2, "first_load")]


def test_late_transaction_merges_sessions_across_weekly_partitions(deliver, warehouse):
    week_start = GENESIS_TIME + 26 * HOUR
    before_tx, late_tx, after_tx, isolated_tx = (
        make_transaction(1, index, fee=1, block_time=week_start + offset)
        for index, offset in enumerate(
            [-HOUR / 2, 0 * HOUR, HOUR / 2, HOUR + MICROSECOND]
        )
    )
    sessions = activity.sessions_table(warehouse)
    deliver(
        activity.follow_sessions, chain_transactions=[before_tx, after_tx, isolated_tx]
    )
    assert (sessions.read().count(), len(sessions.version().folders)) == (3, 2)
    deliver(activity.follow_sessions, chain_transactions=[late_tx])
    assert collect_sorted_rows(sessions.read(), "n_transactions", "fee_wei") == [
        (1, 1),
        (3, 3),
    ]


def test_polling_job_processes_one_file_per_batch(spark, warehouse, tmp_path):
    feeds_dir = write_feeds(
        tmp_path / "feeds", chain_transactions=[make_transaction(1, 0, fee=5)]
    )
    feeds = FeedStreams(spark, feeds_dir, files_per_batch=1, interval="1 second")
    write_feeds(feeds_dir, chain_transactions=[make_transaction(1, 1, fee=7)])
    query = fees.follow_block_fees(feeds, warehouse)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    table = fees.block_fees_table(warehouse)
    assert (table.version().number, collect_sorted_rows(table.read(), "block_fee")) == (
        2,
        [(12,)],
    )


def test_late_call_posts_corrections_only_for_its_block(deliver, warehouse):
    history = {
        "traces": [make_call(f"{block}_0") for block in range(30)],
        "chain_transactions": [make_transaction(block) for block in range(30)],
    }
    deliver(fees.follow_contract_fees, **history)
    deliver(fees.follow_contract_fees, traces=[make_call("7_0_0", 5, "0xb")])
    corrections = (
        fees.posted_fees_rollup(warehouse).changes.added_since(1).drop("l1_fee")
    )
    assert collect_sorted_rows(corrections) == [
        (7, "0xa", ETH / 2, 1),
        (7, "0xa", ETH, -1),
        (7, "0xb", ETH / 2, 1),
    ]
    totals = collect_sorted_rows(fees.live_contract_fees(warehouse))
    assert totals == [("0xa", 0, 29.5 * ETH), ("0xb", 0, 0.5 * ETH)]


def test_late_transaction_does_not_rewrite_later_session_partitions(deliver, warehouse):
    deliver(
        activity.follow_sessions,
        chain_transactions=[make_transaction(n) for n in range(120)],
    )
    deliver(
        activity.follow_sessions, chain_transactions=[make_transaction(10, index=1)]
    )
    sessions = activity.sessions_table(warehouse)
    assert (len(sessions.changed_since(1)), len(sessions.version().folders)) == (1, 6)
    assert collect_sorted_rows(sessions.read().groupBy("n_transactions").count()) == [
        (1, 119),
        (2, 1),
    ]
