"""Test sketches, sampling and set similarity against exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import rand

from tests.support.compare import (
    assert_matches_reference,
    get_reference_rows,
    collect_sorted_rows,
)
from tests.support.rows import make_storage_diff, update
from tollbook import Feeds
from tollbook.analytics import estimates, queries, users
from tollbook.analytics.similarity import find_similar_contracts
from tollbook.analytics.storage import build_slot_history, count_noop_writes
from tollbook.operators.charges import block_charges, filter_metered_blocks
from tollbook.operators.storage import filter_usable_updates


@pytest.mark.parametrize("chain", ["awkward_dir", "sample_dir"])
def test_user_estimates_are_close_to_exact_counts(spark, request, chain):
    data_dir = request.getfixturevalue(chain)
    estimated = collect_sorted_rows(queries.approx_contract_users(spark, data_dir))
    exact = sorted(
        tuple(row.values())
        for row in get_reference_rows("exact_contract_users", data_dir)
    )
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2:] for row in estimated] == [
        pytest.approx(row[2:], rel=0.05) for row in exact
    ]


def test_stored_sketches_support_incremental_updates(spark, warehouse):
    def make_visits_df(start, end, day):
        block_time_expr = f"timestamp'{day} 12:00:00Z' AS block_time"
        return spark.range(start, end).selectExpr(
            "'0xa' AS contract", "hex(id) AS user", block_time_expr
        )

    users.update_user_sketches(warehouse, make_visits_df(0, 60_000, "2024-01-10"))
    users.update_user_sketches(warehouse, make_visits_df(30_000, 90_000, "2024-01-20"))
    users.update_user_sketches(warehouse, make_visits_df(80_000, 100_000, "2024-02-01"))
    counts = collect_sorted_rows(
        users.estimate_distinct_users(users.sketch_table(warehouse).read())
    )
    expected = [(90_000, 90_000), (20_000, 100_000)]
    assert [row[2:] for row in counts] == [
        pytest.approx(pair, rel=0.05) for pair in expected
    ]


@pytest.mark.parametrize("chain", ["awkward_dir", "sample_dir"])
def test_approx_quantiles_are_observed_fees_within_rank_tolerance(
    spark, request, chain
):
    data_dir = request.getfixturevalue(chain)
    fees_by_group = defaultdict(list)
    for row in get_reference_rows("mainnet_transactions", data_dir):
        if row["actual_fee"] is not None:
            fees_by_group[row["utc_time"].date(), row["tx_type"]].append(
                row["actual_fee"]
            )

    quantile_rows = queries.approx_fee_quantiles(spark, data_dir).collect()
    assert len(quantile_rows) == len(fees_by_group)
    for row in quantile_rows:
        fees = fees_by_group[row.fee_date, row.tx_type]
        assert (row.n_fees, row.max_fee) == (len(fees), max(fees))
        sorted_fees = sorted(map(float, fees))
        tolerance = 0.005 * len(fees) + 1
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(sorted_fees, row[name]) + 1
            max_rank = bisect_right(sorted_fees, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * len(sorted_fees)
                <= max_rank + tolerance
            )


def test_block_sample_approximates_top_contract_fees(spark, sample_dir):
    exact_fees = defaultdict(float)
    for row in get_reference_rows("fee_shares", sample_dir):
        exact_fees[row["contract"]] += (
            (row["l1_fee"] or 0) + (row["l2_fee"] or 0)
        ) / 1e18
    top_contracts = sorted(exact_fees, key=exact_fees.get)[-100:]

    feeds = Feeds(spark, sample_dir)
    charges_df = filter_metered_blocks(block_charges(feeds.transaction_rows()))
    sample_df = estimates.sample_blocks(charges_df, size=100)
    assert sample_df.count() == 100
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        estimates.sample_blocks(charges_df.repartition(5), size=100)
    )
    estimated_fees = dict(
        collect_sorted_rows(
            estimates.estimate_fees(feeds, sample_df), "contract", "estimated_fee_eth"
        )
    )
    assert sum(
        abs(estimated_fees.get(c, 0) - exact_fees[c]) for c in top_contracts
    ) <= 0.15 * sum(exact_fees[c] for c in top_contracts)

    full_estimate_df = queries.sampled_fee_estimate(spark, sample_dir)
    assert dict(
        collect_sorted_rows(full_estimate_df, "contract", "estimated_fee_eth")
    ) == pytest.approx(exact_fees)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_contracts_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(6)
    base_sets = [
        rng.sample(range(150), rng.choice([4, 5, 6, 9, 30, 80])) for _ in range(60)
    ]
    # User 999 is in every set, making it a hot key that is split across several tiles.
    user_sets = {
        f"0x{n:03x}": {user for user in rng.choice(base_sets) if rng.random() < 0.8}
        | {999}
        for n in range(400)
    }
    eligible_contracts = sorted(
        contract for contract, members in user_sets.items() if len(members) >= 5
    )
    pairs = combinations(eligible_contracts, 2)
    overlaps = [
        (a, b, len(user_sets[a] & user_sets[b]), len(user_sets[a] | user_sets[b]))
        for a, b in pairs
    ]
    expected = [
        (a, b, n_shared, n_shared / n_union)
        for a, b, n_shared, n_union in overlaps
        if n_shared / n_union >= threshold
    ]

    rows = [
        (contract, str(user))
        for contract, members in user_sets.items()
        for user in members
    ]
    visits_df = spark.createDataFrame(rows + rows[::3], "contract string, user string")
    assert expected
    assert collect_sorted_rows(find_similar_contracts(visits_df, threshold)) == expected


@pytest.mark.parametrize("chunk_blocks", [1, 7, 40])
def test_slot_history_is_independent_of_chunk_size(spark, awkward_dir, chunk_blocks):
    updates_df = filter_usable_updates(
        Feeds(spark, awkward_dir).state_updates()
    ).orderBy(rand(1))
    assert_matches_reference(
        build_slot_history(updates_df, chunk_blocks),
        "storage_slot_history",
        awkward_dir,
    )


@pytest.mark.parametrize("chunk_blocks", [1, 2, 1000])
def test_billed_noop_writes_are_counted_as_redundant(feeds_of, chunk_blocks):
    update_with_duplicates = update(
        1,
        make_storage_diff("0xa", *[("0x1", "0x7")] * 100),
        make_storage_diff("0xb", (None, "0x1")),
    )
    later_updates = [
        update(2, make_storage_diff("0x0A", ("0x1", "0x7"), ("0x1", None)))
    ]
    later_updates += [
        update(
            5, make_storage_diff("0xa", ("0x1", None), ("0x1", "0x7"), ("0x2", None))
        )
    ]
    updates_df = feeds_of(
        state_updates=[update_with_duplicates, update_with_duplicates, *later_updates]
    ).state_updates()
    counts = collect_sorted_rows(
        count_noop_writes(updates_df, chunk_blocks),
        "contract",
        "n_writes",
        "n_redundant",
    )
    assert counts == [("0xa", 105, 101), ("0xb", 1, 0)]
