"""Shuffle and scan budget tests, run on a synthetic chain with full-length addresses."""

import json
import random
from datetime import timedelta
from hashlib import sha256
from itertools import combinations

import pytest

from tests.support.awkward import make_rpc_response
from tests.support.rows import (
    block_time,
    make_call,
    make_block_header,
    write_feeds,
    make_transaction,
    update,
    make_diff_with_keys,
)
from tollbook import Feeds
from tollbook.catalog import QUERIES
from tollbook.graph.communities import detect_communities
from tollbook.operators.attribution import Attribution, contract_fees_for_join
from tollbook.plans.report import publish_report
from tollbook.quality.balances import find_table_imbalances


def sha256_hex(value):
    return "0x" + sha256(str(value).encode()).hexdigest()


@pytest.fixture(scope="module")
def chain():
    """Return feed rows with synthetic hashes, addresses and RPC responses."""
    rng = random.Random(1)
    blocks = range(1, 81)
    traces = []
    transactions = []
    for block in blocks:
        for index in range(8):
            tx_hash = sha256_hex((block, index))
            sender = sha256_hex(1000 + rng.randrange(200))
            transactions.append(
                make_transaction(block, index, tx_hash=tx_hash, sender=sender)
            )
            for path in (
                "",
                "_v",
                "_f",
                "_0",
                "_0_0",
                "_0_1",
                "_0_1_0",
                "_1",
                "_1_0",
                "_1_1",
            ):
                contract = sha256_hex(int(rng.paretovariate(0.5)) % 1000)
                delay = timedelta(hours=2 * (block % 4 == 0 and rng.random() < 0.05))
                fields = {"late": delay, "tx_hash": tx_hash, "caller": sender}
                steps = rng.randrange(10**6) >> len(path)
                traces.append(
                    make_call(f"{block}_{index}{path}", steps, contract, **fields)
                )
    refetch = {
        "response_id": 0,
        "block_number": 1,
        "fetched_at": block_time(2),
        "body": make_rpc_response(),
    }
    return {
        "traces": traces,
        "chain_transactions": transactions,
        "state_updates": [
            update(block, make_diff_with_keys(sha256_hex(block % 7), 2))
            for block in blocks
        ],
        "state_refetches": [refetch],
        "block_headers": [make_block_header(block, 8) for block in blocks],
    }


@pytest.fixture(scope="module")
def feeds(spark, chain, tmp_path_factory):
    return Feeds(spark, write_feeds(tmp_path_factory.mktemp("chain"), **chain))


@pytest.fixture
def task_metrics(spark, tmp_path):
    """Return a helper that runs a job and reads its task metrics from the Spark event log."""

    def run(job):
        context = spark.sparkContext._jsc.sc()
        jvm = spark._jvm
        log_dir = tmp_path / "events"
        log_dir.mkdir()
        conf = context.getConf()
        for option in ("compress", "rolling.enabled"):
            conf.set(f"spark.eventLog.{option}", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "job", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            job()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "job").read_text().splitlines())
        tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
        assert tasks
        return tasks

    return run


@pytest.fixture
def scanned(task_metrics):
    """Return a helper that runs a job and counts the input records it read."""
    return lambda job: sum(
        task["Input Metrics"]["Records Read"] for task in task_metrics(job)
    )


@pytest.fixture
def shuffled(chain, task_metrics):
    """Return a helper that runs a job and measures shuffle bytes written per traced call."""

    def run(job):
        tasks = task_metrics(job)
        shuffle_bytes = sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
        )
        return shuffle_bytes / len(chain["traces"])

    return run


def test_join_computes_fee_attribution_once(feeds, shuffled):
    contracts = feeds.spark.createDataFrame([(sha256_hex(1),)], "contract string")
    assert (
        shuffled(
            lambda: contracts.join(
                contract_fees_for_join(feeds), "contract", "left"
            ).collect()
        )
        < 85
    )


@pytest.mark.parametrize(
    ("name", "budget"),
    [
        ("stream_contract_fees", 120),
        ("fee_farming_detection", 180),
        ("call_subtree_rollup", 90),
        ("transaction_level_attribution", 175),
        ("similar_contracts", 105),
        ("stream_exclusive_steps", 75),
        ("stage_backfill_resume", 80),
        ("reentrant_calls", 90),
    ],
)
def test_query_stays_within_shuffle_budget(feeds, shuffled, name, budget):
    assert shuffled(lambda: QUERIES[name](feeds.spark, feeds.root).toArrow()) < budget


def test_report_stays_within_shuffle_budget(feeds, warehouse, shuffled, tmp_path):
    (tmp_path / "names.csv").write_text(",CONTRACT,NAMES\n0,0xa,Alpha\n")
    paths = {
        "names_csv": str(tmp_path / "names.csv"),
        "output_folder": str(tmp_path / "out"),
    }
    assert shuffled(lambda: publish_report(feeds, warehouse, 1, 80, "1", **paths)) < 140


def test_community_detection_avoids_reshuffling_edges(spark, shuffled, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(3)
    communities = [range(start, start + 50) for start in range(0, 400, 50)]
    pairs = [
        pair
        for nodes in communities
        for pair in rng.sample(list(combinations(nodes, 2)), 800)
    ]
    rows = [(hex(a), hex(b), rng.randint(1, 9)) for a, b in pairs]
    edges = spark.createDataFrame(rows, "caller string, callee string, n_calls long")
    assignments = []
    assert (
        shuffled(lambda: assignments.extend(detect_communities(edges).collect())) < 420
    )
    assert [row.community_size for row in assignments] == [50] * 400


@pytest.fixture
def wide_updates(feeds_of):
    """Return feeds with as many diffs as ``chain`` has calls, each with a synthetic address."""
    diffs_by_block = {
        block: [make_diff_with_keys(sha256_hex((block, n)), 2) for n in range(80)]
        for block in range(1, 81)
    }
    return feeds_of(
        state_updates=[update(block, *diffs) for block, diffs in diffs_by_block.items()]
    )


def test_balance_check_scans_fee_shares_once(feeds, warehouse, scanned):
    warehouse.fee_shares.replace(Attribution.of(feeds).shares())
    imbalances = find_table_imbalances(warehouse, feeds.transactions())
    assert scanned(imbalances.collect) < 2 * warehouse.fee_shares.read().count()
