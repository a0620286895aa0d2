"""Test fee attribution and the published report against a hand-calculated example.

Block 1 has 120,000 steps and 848 builtin gas, giving 2,048 compute gas. Two contracts write four
storage entries, giving 6,144 storage gas. A quarter of its 2.4 ETH fee is therefore attributed to
compute. Block 2 has no storage writes, so its entire 0.5 ETH fee is attributed to compute.
"""

import json
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support.awkward import make_rpc_response
from tests.support.compare import collect_sorted_rows
from tests.support.faults import stopped_before_commit
from tests.support.rows import (
    ETH,
    block_time,
    make_call,
    make_block_header,
    make_transaction,
    update,
    make_diff_with_keys,
)
from tollbook import GasPrices
from tollbook.catalog import QUERIES
from tollbook.cli import main
from tollbook.operators.attribution import Attribution, rank_contracts_by_fee
from tollbook.operators.charges import block_charges
from tollbook.plans.ledger import read_ledger
from tollbook.plans.name_files import read_names
from tollbook.plans.payouts import compare_payouts, publish_payout
from tollbook.plans.report import publish_report, read_report
from tollbook.plans.rewards import publish_allocations, read_allocations
from tollbook.quality.balances import find_table_imbalances
from tollbook.quality.reconciliation import fee_balance
from tollbook.sources.warehouse import CONTRACT_FEES_SCHEMA

EXPECTED_ROWS = [
    (0, "0xb", 1.2, 0.2, 1.4, "Beta"),
    (1, "0xa", 0.0, 0.8, 0.8, "0"),
    (2, "0xd", 0.6, 0.0, 0.6, None),
    (3, "0xc", 0.0, 0.1, 0.1, "0"),
]


@pytest.fixture
def feeds(feeds_of):
    builtins = {
        "pedersen_builtin": 1000,
        "range_check_builtin": 3300,
        "unpriced_builtin": 5,
    }
    name_response = {"response_id": 0, "address": f"0x{10:064x}", "status_code": 200}
    return feeds_of(
        traces=[
            make_call("1_0", 100_000, "0x00a"),
            make_call("1_0_0", 40_000, "0x00b", caller="0x00a"),
            make_call("1_0_v", None, "0x00a"),
            make_call("1_0_f", 20_000, "0x00c"),
            make_call("2_0", 1000, "0x00A"),
        ],
        chain_transactions=[
            make_transaction(1, fee=24 * ETH // 10, builtins=builtins, steps=100_000),
            make_transaction(
                2, fee=ETH // 2, builtins={"ecdsa_builtin": 1}, steps=1000
            ),
        ],
        state_updates=[
            update(
                1,
                make_diff_with_keys("0xa", 0),
                make_diff_with_keys("0xb", 3),
                make_diff_with_keys("0xd", 1),
            )
        ],
        block_headers=[make_block_header(1), make_block_header(2)],
        name_responses=[name_response | {"body": '{"name_tag": "Alpha"}'}],
    )


@pytest.fixture
def names_csv(tmp_path):
    path = tmp_path / "kept.csv"
    path.write_text(",CONTRACT,NAMES\n0,0xb,Beta\n1,0xb,Later\n2,0xd,\n3,0x0c,Padded\n")
    return str(path)


@pytest.fixture
def publish(feeds, warehouse, names_csv, tmp_path):
    def run(start=1, end=2, version="7", **options):
        options |= {"names_csv": names_csv, "output_folder": str(tmp_path / "out")}
        return publish_report(feeds, warehouse, start, end, version, **options)

    return run


def assert_rows_approx_equal(df, expected):
    assert collect_sorted_rows(df) == [pytest.approx(row) for row in expected]


def test_report_matches_worked_example(spark, publish, warehouse):
    path = Path(publish())
    assert_rows_approx_equal(read_report(spark, str(path)), EXPECTED_ROWS)
    assert path.name == "fee_amounts_v7.csv"
    header, *lines = path.read_text().splitlines()
    fee_columns = "L1_FEE_PER_CONTRACT_ETH,L2_FEE_PER_CONTRACT_ETH,FEE_PER_CONTRACT"
    assert header == f",CONTRACT,{fee_columns},NAMES"
    assert (
        lines[2]
        == "2,0xd,0.60000000000000000000,0.00000000000000000000,0.60000000000000000000,"
    )
    assert collect_sorted_rows(warehouse.diffs_failures.read()) == [
        (2, 2, "missing", None)
    ]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("fee_ranking_preview", [(*row[:-1], "0") for row in EXPECTED_ROWS]),
        ("fees_at_risk", [("0xa", 1, 0.5 * ETH, 0.8 * ETH, 0.625)]),
        ("ecosystem_fees", [("0xa", 2, 1.0, 2.2, "0xb", 1.4)]),
        (
            "merged_usage",
            [
                (1, "0xa", 60_000, 0),
                (1, "0xb", 40_000, 3),
                (1, "0xc", 20_000, 0),
                (1, "0xd", 0, 1),
                (2, "0xa", 1000, 0),
            ],
        ),
    ],
)
def test_queries_match_worked_example(spark, feeds, name, expected):
    assert_rows_approx_equal(QUERIES[name](spark, feeds.root), expected)


def test_restart_after_failure_produces_same_report(spark, publish, warehouse):
    with stopped_before_commit(warehouse.steps):
        publish()
    with stopped_before_commit(warehouse.fee_shares):
        publish()
    assert_rows_approx_equal(read_report(spark, publish()), EXPECTED_ROWS)


def test_range_prices_and_size_are_configurable(spark, publish):
    free_storage_path = publish(prices=GasPrices(gas_per_diff=0), size=1)
    assert_rows_approx_equal(
        read_report(spark, free_storage_path), [(0, "0xa", 0.0, 1.7, 1.7, "0")]
    )
    assert_rows_approx_equal(
        read_report(spark, publish(start=2)), [(0, "0xa", 0.0, 0.5, 0.5, "0")]
    )


def test_rejects_path_traversal_in_version(publish):
    with pytest.raises(ValueError, match="file name"):
        publish(version="/../x")


@pytest.mark.parametrize(
    ("counter", "gas"),
    [
        (
            {"pedersen_builtin": 1000, "range_check_builtin": 3300, "other": 5},
            Decimal(848),
        ),
        ({"keccak_builtin": 2**62}, Decimal("20.48") * 2**62),
        ({"ecdsa_builtin": 0}, Decimal(0)),
        ({"ecdsa_builtin": None, "other": 1}, None),
        ({}, None),
        (None, None),
    ],
)
def test_builtin_gas_is_exact(feeds_of, counter, gas):
    feeds = feeds_of(chain_transactions=[make_transaction(1, builtins=counter)])
    assert block_charges(feeds.transaction_rows()).first().builtin_gas == gas


def test_attributed_fees_equal_collected_fees(feeds):
    charges_df = block_charges(feeds.transaction_rows())
    balance = fee_balance(Attribution.of(feeds).contract_fees(), charges_df).first()
    assert (balance.collected_wei, balance.n_skipped, balance.ok) == (
        29 * ETH // 10,
        0,
        True,
    )


def test_ranking_breaks_ties_by_address_and_sorts_nulls_last(spark):
    fees = [
        ("0xb", 1.0, 1.0),
        ("0x1", 9.0, None),
        ("0xa", 2.0, 0.0),
        ("0xc", 0.0, -1.0),
    ]
    ranking_df = rank_contracts_by_fee(
        spark.createDataFrame(fees, CONTRACT_FEES_SCHEMA), limit=10
    )
    assert collect_sorted_rows(ranking_df, "row_id", "contract") == list(
        enumerate(["0xa", "0xb", "0xc", "0x1"])
    )


def test_cli_runs_end_to_end(spark, feeds, names_csv, tmp_path):
    feeds_arg = f"--feeds {feeds.root}"
    warehouse_arg = f"--warehouse {tmp_path}/tables"
    out = tmp_path / "out"
    for command in (
        f"report 1 2 7 {feeds_arg} {warehouse_arg} --names {names_csv} --output {out}",
        f"load-steps 1 2 {feeds_arg} {warehouse_arg} --batch-blocks 1",
        f"load-diffs 1 2 {feeds_arg} {warehouse_arg}",
        f"build-tables 1 2 {feeds_arg} {warehouse_arg} --gas-per-step 0.010",
        f"merge-late 2 2 {feeds_arg} {warehouse_arg}",
        f"repair 1 2 {feeds_arg} {warehouse_arg}",
        f"post-ledger {feeds_arg} {warehouse_arg} --month 2024-01-31",
        f"apply-state 1 2 {feeds_arg} {warehouse_arg}",
        f"follow readiness {feeds_arg} {warehouse_arg}",
        f"top-contracts {warehouse_arg} --output {out}",
        f"names {feeds_arg} --contracts {out}/top_contracts.csv --output {out}",
        f"allocate {warehouse_arg} --output {out}",
        f"query block_fee {feeds_arg} --output {out}/block_fee",
    ):
        main(command.split())

    assert_rows_approx_equal(
        read_report(spark, f"{out}/fee_amounts_v7.csv"), EXPECTED_ROWS
    )
    names = collect_sorted_rows(read_names(spark, f"{out}/names.csv"))
    assert names[:2] == [(0, "0xb", "ERROR"), (1, "0xa", "Alpha")]
    payouts = [
        (row_id, contract, fee, fee / 10)
        for row_id, contract, _, _, fee, _ in EXPECTED_ROWS
    ]
    assert_rows_approx_equal(read_allocations(spark, f"{out}/allocations.csv"), payouts)
    assert spark.read.parquet(f"{out}/block_fee").count() == 2
    with pytest.raises(SystemExit, match="audit failed: diffs coverage$"):
        main(f"audit 1 2 {feeds_arg} {warehouse_arg}".split())


def test_rerun_includes_late_arriving_calls_and_transactions(
    spark, publish, feeds_of, warehouse
):
    publish(start=2)
    feeds_of(
        traces=[make_call("2_0_0", 250, "0xb")],
        chain_transactions=[make_transaction(2, 1, fee=ETH // 2)],
    )
    expected = [(0, "0xa", 0.0, 0.75, 0.75, "0"), (1, "0xb", 0.0, 0.25, 0.25, "Beta")]
    assert_rows_approx_equal(
        read_report(spark, publish(start=2, version="8")), expected
    )
    versions = warehouse.steps.version(), warehouse.fee_shares.version()
    assert_rows_approx_equal(
        read_report(spark, publish(start=2, version="8")), expected
    )
    assert (warehouse.steps.version(), warehouse.fee_shares.version()) == versions


def test_report_ledger_and_allocations_reconcile_after_repair(
    spark, feeds, feeds_of, warehouse, names_csv, tmp_path
):
    def run_payout(version):
        path_options = {"names_csv": names_csv, "output_folder": str(tmp_path)}
        return publish_payout(feeds, warehouse, 2, 2, version, **path_options)

    first_payout = run_payout("1")
    assert collect_sorted_rows(
        compare_payouts(warehouse, first_payout, first_payout), "n_failed_blocks"
    ) == [(1,)]
    refetch = {"response_id": 0, "block_number": 2, "fetched_at": block_time(3)}
    feeds_of(
        state_refetches=[
            refetch | {"body": make_rpc_response(make_diff_with_keys("0xd", 1))}
        ]
    )
    with stopped_before_commit(warehouse.fee_shares):
        run_payout("2")
    second_payout = run_payout("2")
    assert run_payout("2") == second_payout

    storage_fee = 0.5 * 2048 / (2048 + 30.48)
    assert_rows_approx_equal(
        compare_payouts(warehouse, first_payout, second_payout),
        [
            (
                "0xa",
                0.5,
                0.5 - storage_fee,
                0.05,
                (0.5 - storage_fee) / 10,
                0.5 - storage_fee,
                0,
            ),
            ("0xd", None, storage_fee, 0.0, storage_fee / 10, storage_fee, 0),
        ],
    )
    reported_fees = collect_sorted_rows(
        read_report(spark, second_payout.report), "contract", "fee_per_contract"
    )
    assert_rows_approx_equal(
        read_ledger(warehouse).select("contract", col("fee_to_date") / ETH),
        reported_fees,
    )
    assert warehouse.diffs_failures.read().isEmpty()
    with pytest.raises(FileExistsError, match="new version"):
        publish_allocations(
            read_allocations(spark, second_payout.allocations), str(tmp_path), "1"
        )


def test_detects_fee_imbalances_by_block_and_contract(spark, feeds_of, warehouse):
    transactions = [
        make_transaction(1, fee=3 * ETH),
        make_transaction(2, fee=None),
        make_transaction(4, fee=ETH),
    ]
    feeds = feeds_of(chain_transactions=[*transactions, transactions[0]])
    eth = float(ETH)
    shares = [
        (1, "1", eth, None),
        (1, "1", eth, None),
        (1, None, None, eth),
        (2, "0xa", eth, eth),
    ]
    schema = "block_number long, contract string, l1_fee double, l2_fee double"
    shares_df = spark.createDataFrame([*shares, (3, "0xb", eth, 0.0)], schema)
    warehouse.fee_shares.replace(
        warehouse.fee_shares.read().unionByName(shares_df, True)
    )
    totals = [
        (None, eth, 0.0),
        ("0xa", eth, None),
        ("0xa", None, eth),
        ("0xc", 3 * eth, 0.0),
    ]
    warehouse.contract_fees.replace(spark.createDataFrame(totals, CONTRACT_FEES_SCHEMA))

    imbalances_df = find_table_imbalances(warehouse, feeds.transactions()).filter(
        "check_name != 'steps'"
    )
    assert Counter(map(tuple, imbalances_df.collect())) == Counter(
        [
            ("block_fee", "2", 2 * eth, 0),
            ("block_fee", "4", 0, eth),
            ("contract_fee", None, eth, 0),
            ("contract_fee", None, 0, eth),
            ("contract_fee", "1", 0, 2 * eth),
            ("contract_fee", "0xb", 0, eth),
            ("contract_fee", "0xc", 3 * eth, 0),
        ]
    )


def test_report_from_exports_matches_report_from_parquet(
    spark, feeds, names_csv, tmp_path
):
    warehouse_arg = f"--warehouse {tmp_path}/tables"
    for feed in ("traces", "chain_transactions", "state_updates"):
        rows = [json.loads(line) for line in feeds.raw(feed).toJSON().collect()]
        rows[0]["execution_resources"] = json.dumps(rows[0].get("execution_resources"))
        (tmp_path / feed).write_text("\n".join([*map(json.dumps, rows), '{"cut": "of']))
        main(
            f"load-export --feed {feed} --export {tmp_path / feed} {warehouse_arg}".split()
        )
    path_args = f"--feeds {tmp_path}/absent --names {names_csv} --output {tmp_path}"
    main(f"report 1 2 7 {path_args} {warehouse_arg}".split())
    assert_rows_approx_equal(
        read_report(spark, f"{tmp_path}/fee_amounts_v7.csv"), EXPECTED_ROWS
    )
