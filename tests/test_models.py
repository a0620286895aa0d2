"""Test models for held-out accuracy, data leakage, and valid output on edge-case input."""

from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import explode, expr, lit, md5

from tests.support.compare import get_reference_rows, collect_sorted_rows
from tests.support.rows import make_call
from tollbook import Feeds
from tollbook.models import calibration, queries
from tollbook.models.calibration import fit_weights
from tollbook.models.categories import predict_categories
from tollbook.models.clusters import cluster_contracts
from tollbook.models.farming import compute_farming_scores
from tollbook.models.forecast import daily_contract_fees, forecast_fees, forecast_total
from tollbook.models.missing_steps import impute_steps
from tollbook.models.transaction_fees import predict_fees
from tollbook.operators.attribution import Attribution, diff_counts_from_feed
from tollbook.sources.warehouse import CONTRACT_FEES_SCHEMA


def compute_optimal_error(points):
    """Return the minimum mean absolute error over non-negative weights, by brute force.

    The optimum satisfies three constraints, each an exactly fitted point or a zero weight.
    """
    planes = np.vstack([points, np.eye(3)])
    targets = np.r_[np.ones(len(points)), np.zeros(3)]
    active_sets = np.array(list(combinations(range(len(planes)), 3)))
    weights = (np.linalg.pinv(planes[active_sets]) @ targets[active_sets][..., None])[
        ..., 0
    ]
    return np.abs(1 - np.maximum(weights, 0) @ points.T).mean(axis=1).min()


@pytest.mark.parametrize(
    ("true_weights", "noise", "n_blocks"),
    [
        ([0.04, 2, 700], 0.1, 50),
        ([0.02, -1, 900], 0.03, 30),
        ([0.03, 1, 500], 0, 9),
        ([1, 1, 1], 0, 1),
    ],
)
def test_fit_error_is_within_two_percent_of_optimal(
    spark, true_weights, noise, n_blocks
):
    rng = np.random.default_rng(n_blocks)
    usage = rng.lognormal([11, 6, 3], 0.6, (n_blocks, 3))
    gas = np.abs(usage @ true_weights) * rng.lognormal(0, noise, n_blocks)
    gas[20:24] *= [1000, 50, 0.1, 0.3][: len(gas[20:24])]
    points = usage / gas[:, None]

    df = spark.range(1).select(explode(lit(points.tolist())).alias("x"))
    weights = fit_weights(df, np.array([0.01, 1, 1024]))
    assert weights.min() >= 0
    assert (
        np.abs(1 - points @ weights).mean()
        <= 1.02 * compute_optimal_error(points) + 1e-4
    )


def test_calibration_reports_error_of_fitted_weights(spark, awkward_dir):
    fit = queries.gas_weight_calibration(spark, awkward_dir).first()
    prices = dict(
        collect_sorted_rows(
            Feeds(spark, awkward_dir).headers(), "block_number", "gas_price"
        )
    )
    errors = []
    for block in get_reference_rows("charged_blocks", awkward_dir):
        price = prices.get(block["block_number"])
        steps = block["steps_per_block"]
        required_values = [price, steps, block["fee"], block["diffs_per_block"]]
        if block["builtin_gas"] is not None and all(
            (value or 0) > 0 for value in required_values
        ):
            gas = fit.gas_per_step * steps + fit.builtin_factor * float(
                block["builtin_gas"]
            )
            gas += fit.gas_per_diff * (
                block["diffs_per_block"] + block["contracts_per_block"]
            )
            errors.append(abs(gas * price / block["fee"] - 1))
    assert (fit.n_blocks, fit.mean_error) == (
        len(errors),
        pytest.approx(np.mean(errors)),
    )


def test_fee_predictions_beat_median_baseline(spark, sample_dir):
    pdf = (
        queries.fee_prediction(spark, sample_dir)
        .toPandas()
        .astype({"actual_fee": float})
    )
    test = pdf[pdf.data_split == "test"]
    train = pdf[pdf.data_split == "train"]
    error = np.log(test.predicted_fee / test.actual_fee).abs().median()
    assert (
        error
        <= 0.25 * np.log(train.actual_fee.median() / test.actual_fee).abs().median()
    )
    transactions = get_reference_rows("mainnet_transactions", sample_dir)
    assert sorted(pdf.tx_hash) == sorted(row["tx_hash"] for row in transactions)


def test_fee_predictions_are_positive_and_ignore_test_fees(spark, awkward_dir):
    feeds = Feeds(spark, awkward_dir)
    inflated_fee = expr("actual_fee * IF(tx_hash RLIKE '[012]$', 50, 1)")
    rehashed_df = feeds.transactions().withColumn("tx_hash", md5("tx_hash"))
    baseline, perturbed = (
        dict(
            collect_sorted_rows(
                predict_fees(df, feeds.headers()), "tx_hash", "predicted_fee"
            )
        )
        for df in (rehashed_df, rehashed_df.withColumn("actual_fee", inflated_fee))
    )
    assert all(0 < fee < np.inf for fee in baseline.values())
    assert perturbed == pytest.approx(baseline)


def test_imputed_steps_beat_median_baseline(spark, sample_dir):
    calls = get_reference_rows("mainnet_calls", sample_dir)
    train_steps = [
        c["n_steps"]
        for c in calls
        if c["n_steps"] is not None and c["tx_hash"][-1] != "0"
    ]
    pdf = queries.missing_steps_imputation(spark, sample_dir).toPandas()
    test = pdf[pdf.data_split == "test"]
    error = (
        (np.log1p(test.predicted_steps) - np.log1p(test.actual_steps)).abs().median()
    )
    assert (
        error
        <= 0.25
        * (np.log1p(np.median(train_steps)) - np.log1p(test.actual_steps))
        .abs()
        .median()
    )
    assert len(pdf) == len(calls) - len(train_steps)


def test_imputed_steps_are_finite_and_ignore_test_calls(spark, awkward_dir):
    traces_df = Feeds(spark, awkward_dir).traces()
    inflated_steps = expr("n_steps * IF(endswith(tx_hash, '0'), 50, 1)")
    baseline, perturbed = (
        dict(collect_sorted_rows(impute_steps(df), "trace_id", "predicted_steps"))
        for df in (traces_df, traces_df.withColumn("n_steps", inflated_steps))
    )
    assert all(0 <= steps < np.inf for steps in baseline.values())
    assert perturbed == pytest.approx(baseline)


def test_category_predictions_beat_majority_class_baseline(spark, sample_dir):
    pdf = queries.contract_category_prediction(spark, sample_dir).toPandas()
    test = pdf[pdf.data_split == "test"]
    train = pdf[pdf.data_split == "train"]
    n_misclassified = (test.predicted_category != test.category).sum()
    assert n_misclassified <= 0.4 * (test.category != train.category.mode()[0]).sum()
    called_contracts = {
        call["address"] for call in get_reference_rows("mainnet_calls", sample_dir)
    }
    assert sorted(pdf.contract) == sorted(called_contracts)


def test_learns_two_categories_from_edge_case_rows(spark, awkward_dir):
    rows = queries.contract_category_prediction(spark, awkward_dir).collect()
    assert {row.predicted_category for row in rows} == {"account", "token"}


@pytest.mark.parametrize(
    ("labels", "predicted"),
    [
        ([("0x1", "pool")], None),
        ([("0x1", "pool"), ("0x5", "token"), ("0xabcdef", "bot")], "token"),
    ],
)
def test_predicts_only_training_labels(spark, awkward_dir, labels, predicted):
    feeds = Feeds(spark, awkward_dir)
    labels_df = spark.createDataFrame(labels, "contract string, category string")
    rows = predict_categories(
        feeds.traces(), diff_counts_from_feed(feeds), labels_df
    ).collect()
    assert {row.predicted_category for row in rows} == {predicted}


@pytest.mark.parametrize("chain", ["awkward_dir", "sample_dir"])
def test_clusters_are_compact_and_converged(spark, request, chain):
    data_dir = request.getfixturevalue(chain)
    pdf = queries.contract_usage_clusters(spark, data_dir).toPandas()
    usage = get_reference_rows("merged_usage", data_dir)
    assert pdf.n_blocks.sum() == len(usage)
    assert pdf.own_steps.sum() == sum(row["steps_per_contract"] for row in usage)

    points = np.log1p(pdf[["n_blocks", "own_steps", "n_updates"]].clip(lower=0))
    centroids = points.groupby(pdf.cluster_id).mean()
    assigned_sq_dist = (
        (points.values - centroids.loc[pdf.cluster_id].values) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((points.values[:, None] - centroids.values) ** 2).sum(axis=2).min(axis=1)
    )
    assert set(centroids.index) <= set(range(8))
    assert (assigned_sq_dist <= nearest_sq_dist).mean() >= 0.95
    assert assigned_sq_dist.sum() <= 0.4 * ((points - points.mean()) ** 2).values.sum()


def test_farming_scores_flag_labelled_farms(spark, sample_dir):
    scores_df = queries.fee_farming_detection(spark, sample_dir)
    pdf = scores_df.join(
        Feeds(spark, sample_dir).read("contract_labels"), "contract"
    ).toPandas()
    is_farm = pdf.category == "farm"
    assert pdf.farming_score.between(0, 1).all()
    assert pdf.needs_review[is_farm].mean() >= 0.75
    assert pdf.needs_review[~is_farm].mean() <= 0.02


def test_forecast_captures_weekly_seasonality_despite_outlier(spark):
    rng = np.random.default_rng(8)
    first_day = date(2024, 1, 1)
    days = [first_day + timedelta(days=n) for n in range(98)]
    fees = {
        (day, contract): base_fee
        * (0.5 if day.weekday() >= 5 else 1)
        * rng.lognormal(0, 0.05)
        for day in days
        for contract, base_fee in [("0xa", 3.0), ("0xb", 1.0)]
    }
    history = [
        (*key, fee)
        for key, fee in fees.items()
        if key[0] < days[84] and key[0] != days[40]
    ]
    history.append((days[75], "0xf", 900.0))
    daily_df = spark.createDataFrame(
        history, "fee_date date, contract string, fee_eth double"
    )

    pdf = forecast_fees(daily_df, horizon=14).toPandas()
    totals = pdf[pdf.scope == "total"].set_index("forecast_date")
    by_contract = (
        pdf[pdf.scope == "contract"]
        .set_index(["forecast_date", "contract"])
        .forecast_eth
    )
    assert sorted(totals.index) == days[84:]
    daily_sums = by_contract.groupby("forecast_date").sum()
    assert daily_sums.to_dict() == pytest.approx(totals.forecast_eth.to_dict())
    assert (
        np.mean(
            [
                abs(by_contract[key] / fee - 1)
                for key, fee in fees.items()
                if key in by_contract
            ]
        )
        < 0.12
    )
    actual = totals.index.map(lambda day: fees[day, "0xa"] + fees[day, "0xb"])
    assert ((totals.low_eth <= actual) & (actual <= totals.high_eth)).mean() >= 0.6


def test_calibration_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(calibration, "MAX_PASSES", 1)
    points = np.random.default_rng(0).lognormal(0, 2, (40, 3))
    df = spark.range(1).select(explode(lit(points.tolist())).alias("x"))
    with pytest.raises(ArithmeticError, match="no convergence"):
        fit_weights(df, np.array([0.01, 1, 1024]))


def test_clustering_iterates_until_convergence_threshold(spark):
    usage_df = spark.range(150).selectExpr(
        "id AS contract",
        "10000 + id * id % 97 AS steps_per_contract",
        "0 AS diffs_per_contract",
    )
    pdf = cluster_contracts(usage_df, settled_share=1).toPandas()
    points = np.log1p(pdf.own_steps)
    centroids = points.groupby(pdf.cluster_id).mean()
    nearest_cluster_ids = centroids.index[
        np.abs(points.values[:, None] - centroids.values).argmin(axis=1)
    ]
    assert list(nearest_cluster_ids) == list(pdf.cluster_id)


def test_learns_category_from_rare_function_names(feeds_of):
    common_calls = [
        (hex(0x9000 + n), f"common{k}") for n in range(50) for k in range(60)
    ]
    labels = {hex(n): ("game", "oracle")[n // 16 % 2] for n in range(16, 112)}
    calls = common_calls + [
        (contract, f"only_{category}") for contract, category in labels.items()
    ]
    feeds = feeds_of(
        traces=[
            make_call(f"1_{n}", 10, c, function=name)
            for n, (c, name) in enumerate(calls)
        ],
        contract_labels=[
            {"contract": c, "category": category} for c, category in labels.items()
        ],
    )
    predictions_df = queries.contract_category_prediction(feeds.spark, feeds.root)
    test_df = predictions_df.where("data_split = 'test'")
    assert set(collect_sorted_rows(test_df, "category", "predicted_category")) == {
        (k, k) for k in labels.values()
    }


def test_detects_farming_ring_despite_decoy_calls(spark):
    ring_users = [f"ring{n}" for n in range(5)]
    calls = [("farm", user) for user in ring_users for _ in range(200)]
    calls += [("token", user) for user in [*ring_users, *map(str, range(2000))]]
    calls_df = spark.createDataFrame(
        [(str(n), *call) for n, call in enumerate(calls)],
        "tx_hash string, contract string, user string",
    )
    scores_df = compute_farming_scores(
        calls_df, spark.createDataFrame([], CONTRACT_FEES_SCHEMA)
    )
    (_, farm_score), (_, token_score) = collect_sorted_rows(
        scores_df, "contract", "farming_score"
    )
    assert farm_score > 0.85
    assert token_score < 0.05


def test_forecasts_zero_for_days_without_fees(spark):
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(84)]
    history = [(day, "0xa", 1.0) for day in days if day.weekday() < 5] + [
        (days[-1], None, 0.0)
    ]
    daily_df = spark.createDataFrame(
        history, "fee_date date, contract string, fee_eth double"
    )
    totals_df = forecast_fees(daily_df, horizon=7).where("scope = 'total'")
    week = collect_sorted_rows(
        totals_df, "forecast_date", "forecast_eth", "low_eth", "high_eth"
    )
    assert week[0][0] == days[-1] + timedelta(days=1)
    assert [row[1:] for row in week] == [
        pytest.approx((fee,) * 3) for fee in [1] * 5 + [0] * 2
    ]


def test_prediction_interval_covers_about_80_percent_of_held_out_days(
    spark, sample_dir
):
    feeds = Feeds(spark, sample_dir)
    daily_df = daily_contract_fees(Attribution.of(feeds), feeds.headers())
    totals = dict(daily_df.groupBy("fee_date").sum("fee_eth").collect())
    history = pd.Series(totals).reindex(
        pd.date_range(min(totals), max(totals)).date, fill_value=0
    )
    in_interval = []
    for n_train_days in range(35, len(history) - 14, 3):
        backtest = forecast_total(history[:n_train_days], horizon=14)
        in_interval += list(
            history[backtest.index].between(backtest.low, backtest.high)
        )
    assert 0.7 <= np.mean(in_interval) <= 0.9

    forecast_df = queries.daily_fee_forecast(spark, sample_dir)
    (_, contract_sum), (_, total_sum) = collect_sorted_rows(
        forecast_df.groupBy("scope").sum("forecast_eth")
    )
    assert (
        contract_sum
        == pytest.approx(total_sum)
        == forecast_total(history, 30).expected.sum()
    )
