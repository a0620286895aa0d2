"""Test the physical plan properties that determine whether jobs scale on a large cluster."""

import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tests.support.awkward import make_edge_case_feeds
from tests.support.compare import assert_matches_reference, collect_sorted_rows
from tests.support.rows import make_call, write_feeds, make_transaction
from tollbook import BlockRange, Feeds
from tollbook.catalog import QUERIES
from tollbook.operators.attribution import Attribution
from tollbook.operators.ordering import with_position
from tollbook.skew import with_group_totals

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write the edge-case feeds plus a skewed block with a wide call tree and many duplicates."""
    feeds = make_edge_case_feeds()
    child_calls = [
        make_call(f"13_0_{n}", n % 50, hex(n % 3000), caller="0xa")
        for n in range(12_000)
    ]
    feeds["traces"] += child_calls + [make_call("13_0", 10**6)] * 12_000
    feeds["chain_transactions"].append(make_transaction(13))
    return write_feeds(tmp_path_factory.mktemp("crowded"), **feeds)


@pytest.fixture
def final_plan(capsys):
    """Return a function that executes a DataFrame and returns its final adaptive (AQE) plan."""

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def test_skew_join_splits_hot_key_between_aggregations(spark, configure, final_plan):
    configure(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS key", "xxhash64(id) % 1000000 AS amount"
    )
    with_totals_df = with_group_totals(df, ["key"], {"total": F.sum("amount")})
    regrouped_df = with_totals_df.groupBy("key").agg(F.max("amount"), F.max("total"))
    assert "skew=true" in final_plan(regrouped_df)


def test_positions_and_running_totals_continue_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1000).selectExpr("IF(id % 10 = 0, id % 100, 55) AS team", "id")
    ranked_df = with_position(df, [desc("id")], ["team"], running={"so_far": "id"})

    expected = []
    for team in sorted({55, *range(0, 100, 10)}):
        ids = [
            n for n in reversed(range(1000)) if (n % 100 if n % 10 == 0 else 55) == team
        ]
        expected += [
            (team, position, total)
            for position, total in enumerate(accumulate(ids), start=1)
        ]
    assert collect_sorted_rows(ranked_df, "team", "position", "so_far") == expected


def test_attribution_scans_traces_once(spark, sample_dir, configure, final_plan):
    configure({**NO_BROADCAST_CONF, "spark.sql.maxMetadataStringLength": "2000"})
    feeds = Feeds(spark, sample_dir).within(BlockRange(10, 90))
    plan = final_plan(Attribution.of(feeds).contract_fees())

    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)
    shuffles = re.findall(
        r"- Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\w+", "", plan)
    )
    assert sorted(keys for keys in shuffles if "trace_id" in keys) == [
        "block_number, trace_id",
        "block_number, trace_id, contract, steps",
    ]
    assert (len(shuffles), plan.count("ReusedExchange")) == (11, 2)
    assert not re.search(r"SortAggregate.*trace_id", plan)
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert all("LessThanOrEqual(block_number,90)" in scan for scan in scans)
    [trace_scan] = [scan for scan in scans if "traces.parquet" in scan]
    assert not re.search("builtin_instance_counter|tx_hash|caller", trace_scan)


def test_building_preview_triggers_no_spark_job(spark, sample_dir):
    tracker = spark.sparkContext.statusTracker()
    last_job_id = max(tracker.getJobIdsForGroup(), default=None)
    QUERIES["fee_ranking_preview"](spark, sample_dir)
    assert max(tracker.getJobIdsForGroup(), default=None) == last_job_id


def test_skewed_block_is_not_shuffled_to_one_partition(spark, crowded_dir, final_plan):
    plan = final_plan(Attribution.of(Feeds(spark, crowded_dir)).contract_fees())
    assert not re.search("Window|REPARTITION", plan)
    assert re.search(r"hashpartitioning\(block_number#\w+, trace_id", plan)


@pytest.mark.parametrize(
    "name",
    [
        "steps_per_contract_per_block",
        "block_usage",
        "fee_shares",
        "gas_price_scenarios",
        "transaction_level_attribution",
        "call_tree_edges",
        "call_tree_defects",
        "trace_path_order",
        "entry_contract_steps",
        "call_stack_profile",
        "reentrant_calls",
        "call_subtree_rollup",
        "stream_contract_fees",
    ],
)
def test_queries_match_reference_with_skewed_block(spark, crowded_dir, name):
    assert_matches_reference(QUERIES[name](spark, crowded_dir), name, crowded_dir)


def test_top_senders_limit_is_applied_before_shuffle(spark, sample_dir, final_plan):
    plan = final_plan(QUERIES["sender_concentration"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
