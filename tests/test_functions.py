"""Tests for column expressions."""

import math
import random
from datetime import date

import pytest

from tollbook import BlockRange, GasPrices
from tollbook.functions import addresses, amounts, paths


@pytest.fixture
def check(spark):
    """Assert that an expression over one column maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases, data_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {data_type}"
        )
        assert dict(input_df.select("value", expression("value")).collect()) == cases

    return assert_cases


def test_canonical_address(check):
    cases = {
        "0x00A": "0xa",
        "0X0b0": "0xb0",
        "0x000": "0x0",
        " 0x01": " 0x01",
        None: None,
    }
    check(addresses.canonical_address, cases)


def test_padded_address_never_truncates(check):
    long_address = "0x" + "b" * 70
    check(
        addresses.padded_address,
        {"0xA": "0x" + "0" * 63 + "A", long_address: long_address, None: None},
    )


def test_parent_path(check):
    cases = {
        "1_2_3": "1_2",
        "1_2_v": None,
        "1_2_f": None,
        "1_f_0": "1_f",
        "1_vf": "1",
        "1": None,
    }
    check(paths.parent_path, cases)


def test_links_to_top_stops_at_validation_and_fee_calls(check):
    cases = {
        "1": 0,
        "1_2_3": 2,
        "1_2_f": 0,
        "1_2_f_0_1": 2,
        "1_f_v_0": 1,
        "1_f_f_0": 1,
        "f_0": 1,
    }
    check(paths.links_to_top, cases)


def test_call_phase_uses_first_exact_segment_match(check):
    cases = {
        "1_2": "execution",
        "1_v_f": "validation",
        "1_f_v": "fee",
        "1_vf": "execution",
    }
    check(paths.call_phase, cases)


def test_fixed_point_has_no_exponent(check):
    cases = {0.0: "0." + "0" * 20, 1e-9: "0.00000000100000000000", None: None}
    check(amounts.fixed_point, cases, "double")


def test_stable_sum_is_exact_in_any_order(spark):
    rng = random.Random(1)
    fees = [rng.lognormvariate(36, 3) for _ in range(20_000)]
    fees_df = spark.createDataFrame([(fee,) for fee in fees], "fee double")
    for n_partitions in (1, 7):
        [total] = (
            fees_df.repartition(n_partitions).agg(amounts.stable_sum("fee")).first()
        )
        assert total == math.fsum(fees)


def test_block_range_batches_align_to_range_start():
    assert [str(batch) for batch in BlockRange(5, 11).batches(3)] == [
        "5-7",
        "8-10",
        "11-11",
    ]
    assert list(BlockRange(5, 11).batches(None)) == [BlockRange(5, 11)]
    assert list(BlockRange(5, 4).batches(None)) == []


@pytest.mark.parametrize("price", [-1, float("nan"), float("inf")])
def test_prices_must_be_finite_and_non_negative(price):
    with pytest.raises(ValueError, match="gas_per_step"):
        GasPrices(gas_per_step=price)
