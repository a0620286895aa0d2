"""Predict transaction fees, to impute missing fees and detect outliers.

A fee is gas times the block's gas price. Log gas is fitted by linear regression on log-scaled
resource usage and on the transaction's type and status.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    right,
    when,
    zeroifnull,
    zip_with,
)

from tollbook.pricing import BUILTIN_GAS
from tollbook.skew import join_skewed
from tollbook.sources.scratch import materialize_with_metric

TX_TYPES = ("INVOKE", "DECLARE", "DEPLOY_ACCOUNT", "L1_HANDLER")
# Number of feature-hashing buckets for types not listed in TX_TYPES.
OTHER_TYPES = 8
TEST_HASH_SUFFIXES = ("0", "1", "2")
RIDGE_PENALTY = 1e-4
# For the refit, targets are clipped to within this distance of the initial fit, in log space.
OUTLIER_DISTANCE = 0.5
LOG_FEE_LIMITS = (0.0, 87.0)


def predict_fees(transactions: DataFrame, headers: DataFrame) -> DataFrame:
    """Return ``predicted_fee`` in wei, ``actual_fee`` and ``data_split`` for each transaction.

    The model is fitted on ``train`` rows only. ``test`` rows are held out by hash, and ``unknown``
    rows have no positive fee. Missing gas prices are imputed with the geometric mean.
    """
    prices = headers.select("block_number", log("gas_price").alias("log_price"))
    [mean_log_price] = prices.agg(zeroifnull(avg("log_price"))).first()
    split = (
        when(zeroifnull("actual_fee") <= 0, "unknown")
        .when(right("tx_hash", lit(1)).isin(*TEST_HASH_SUFFIXES), "test")
        .otherwise("train")
    )
    is_train = col("data_split") == "train"
    samples = join_skewed(transactions, prices, ["block_number"], "left").select(
        "tx_hash",
        split.alias("data_split"),
        "actual_fee",
        coalesce("log_price", lit(mean_log_price)).alias("log_price"),
        _build_features().alias("x"),
    )
    samples, n_train = materialize_with_metric(samples, count_if(is_train))

    log_gas = lit(0.0)
    if n_train:
        observed_log_gas = log("actual_fee") - col("log_price")
        initial_fit = _fit_regression(samples.filter(is_train), observed_log_gas)
        clipped_log_gas = _clamp(
            observed_log_gas,
            initial_fit - OUTLIER_DISTANCE,
            initial_fit + OUTLIER_DISTANCE,
        )
        log_gas = _fit_regression(samples.filter(is_train), clipped_log_gas)
    predicted_fee = exp(_clamp(log_gas + col("log_price"), *LOG_FEE_LIMITS))
    return samples.select(
        "tx_hash", "data_split", "actual_fee", predicted_fee.alias("predicted_fee")
    )


def _build_features() -> Column:
    unpriced_counts = f"map_values(map_filter(builtins, (name, _) -> name NOT IN {tuple(BUILTIN_GAS)}))"
    unpriced_total = (
        f"aggregate({unpriced_counts}, 0D, (total, uses) -> total + coalesce(uses, 0))"
    )
    metrics = [
        "n_steps",
        unpriced_total,
        *(f"builtins['{name}']" for name in BUILTIN_GAS),
    ]
    other_type_bucket = (
        f"IF(tx_type IN {TX_TYPES}, NULL, pmod(hash(tx_type), {OTHER_TYPES}))"
    )
    log_metrics = [f"log1p(greatest({metric}, 0))" for metric in metrics]
    flags = [
        *(f"tx_type = '{tx_type}'" for tx_type in TX_TYPES),
        *(f"{other_type_bucket} = {bucket}" for bucket in range(OTHER_TYPES)),
        "tx_status = 'REVERTED'",
        "n_steps IS NULL",
        "size(builtins) > 0",
    ]
    # A reverted transaction pays for no storage, so its resources need separate coefficients.
    reverted_interactions = [
        f"IF(tx_status = 'REVERTED', {log_metric}, 0D)" for log_metric in log_metrics
    ]
    terms = [
        *log_metrics,
        *reverted_interactions,
        *(f"IF({flag}, 1D, 0D)" for flag in flags),
    ]
    return array(*map(expr, terms))


def _fit_regression(samples: DataFrame, target: Column) -> Column:
    """Regress ``target`` on ``x`` and return the prediction as a column expression."""
    train_df = samples.select(
        array_to_vector("x").alias("features"), target.alias("label")
    )
    model = LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(train_df)
    products = zip_with(
        "x", lit(model.coefficients.toArray().tolist()), lambda x, w: x * w
    )
    return aggregate(products, lit(model.intercept), lambda acc, term: acc + term)


def _clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
