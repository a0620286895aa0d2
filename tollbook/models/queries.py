"""Batch entry points that run each model over all blocks of the feeds in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.analytics.users import get_contract_visits
from tollbook.models.calibration import calibrate_weights
from tollbook.models.categories import predict_categories
from tollbook.models.clusters import cluster_contracts
from tollbook.models.farming import compute_farming_scores
from tollbook.models.forecast import daily_contract_fees, forecast_fees
from tollbook.models.missing_steps import impute_steps
from tollbook.models.transaction_fees import predict_fees
from tollbook.operators.attribution import (
    Attribution,
    diff_counts_from_feed,
    feed_usage,
    contract_fees_for_join,
)
from tollbook.sources.feeds import Feeds


def gas_weight_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the gas weights for steps, builtins and diffs to the actual fees."""
    feeds = Feeds(spark, data_dir)
    return calibrate_weights(Attribution.of(feeds), feeds.headers())


def fee_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each transaction's fee from its resource usage and its block's gas price."""
    feeds = Feeds(spark, data_dir)
    return predict_fees(feeds.transactions(), feeds.headers())


def missing_steps_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing step counts, and predict those of held-out calls for evaluation."""
    columns = "tx_hash", "trace_type", "contract", "function", "n_steps"
    return impute_steps(Feeds(spark, data_dir).calls(*columns))


def contract_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each called contract's category from manual labels and behavioural features."""
    feeds = Feeds(spark, data_dir)
    calls = feeds.calls("trace_type", "caller", "contract", "function", "steps")
    return predict_categories(
        calls, diff_counts_from_feed(feeds), feeds.read("contract_labels")
    )


def contract_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group contracts into eight clusters by frequency, compute and storage usage."""
    return cluster_contracts(feed_usage(Feeds(spark, data_dir)))


def fee_farming_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each contract for suspected fee farming, for review before a payout."""
    feeds = Feeds(spark, data_dir)
    return compute_farming_scores(
        get_contract_visits(feeds, pack=True), contract_fees_for_join(feeds)
    )


def daily_fee_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 30 days' fees, overall and per contract."""
    feeds = Feeds(spark, data_dir)
    return forecast_fees(daily_contract_fees(Attribution.of(feeds), feeds.headers()))
