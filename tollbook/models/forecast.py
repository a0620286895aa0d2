"""Forecast daily fees, overall and per contract, to budget the next payout.

The chain's total uses exponential smoothing with weekly seasonality. Outlier days are capped so
that one extreme fee does not inflate a month. The half-life and the prediction interval come
from a rolling-origin backtest, which forecasts from each past day using only the data known then.

Individual contracts are too sparse to model this way. Each gets its recent mean share of the
total instead, so the contract forecasts always sum to the total.
"""

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when, zeroifnull

from tollbook.functions.amounts import wei_to_eth
from tollbook.functions.dates import utc_date
from tollbook.operators.attribution import Attribution
from tollbook.sources.scratch import materialize

HORIZON_DAYS = 30
LEVEL_HALF_LIVES = (2, 4, 7, 14, 28)
SHARE_HALF_LIFE = 14
# Daily totals are capped at this multiple of the rolling median of days with fees.
OUTLIER_FACTOR = 2
INTERVAL_COVERAGE = 0.8
FORECAST_SCHEMA = """scope string, contract string, forecast_date date,
    forecast_eth double, low_eth double, high_eth double"""


def daily_contract_fees(attribution: Attribution, headers: DataFrame) -> DataFrame:
    """Return positive ``fee_eth`` by ``fee_date`` and contract.

    Every day also gets a zero-fee row with a null contract.
    """
    block_dates = headers.select(
        "block_number", utc_date("block_time").alias("fee_date")
    )
    fee = wei_to_eth(F.sum(zeroifnull("l1_fee") + zeroifnull("l2_fee"))).alias(
        "fee_eth"
    )
    daily_fees = (
        attribution.only(block_dates).shares().groupBy("fee_date", "contract").agg(fee)
    )
    date_spine = block_dates.selectExpr(
        "fee_date", "string(NULL) AS contract", "0D AS fee_eth"
    ).distinct()
    return daily_fees.where("fee_eth > 0").union(date_spine)


def forecast_fees(daily_fees: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Return ``forecast_eth`` for the next ``horizon`` days, given ``daily_contract_fees`` output.

    Rows with ``scope`` ``total`` have a null contract and a prediction interval (``low_eth``,
    ``high_eth``) with 80% backtest coverage. Rows with ``scope`` ``contract`` have no interval.
    Missing days between the first and last date are filled with zero.
    """
    daily_fees = materialize(daily_fees)
    # Safe to collect: one row per calendar day, regardless of input size.
    totals = dict(daily_fees.groupBy("fee_date").agg(F.sum("fee_eth")).collect())
    if not totals:
        return daily_fees.sparkSession.createDataFrame([], FORECAST_SCHEMA).limit(0)
    history = pd.Series(totals).reindex(
        pd.date_range(min(totals), max(totals)).date, fill_value=0
    )
    forecast = forecast_total(history, horizon)

    positive_totals = history[history > 0]
    age_days = np.array(
        [(positive_totals.index[-1] - day).days for day in positive_totals.index]
    )
    decay = 0.5 ** (age_days / SHARE_HALF_LIFE)
    weights = (decay / decay.sum() / positive_totals).reindex(
        history.index, fill_value=0.0
    )
    share = F.sum(col("fee_eth") * _lookup_by_date(weights, "fee_date")).alias("share")
    total_row = daily_fees.sparkSession.range(1, numPartitions=1).selectExpr(
        "string(NULL)", "1D"
    )
    shares = (
        daily_fees.where("contract IS NOT NULL")
        .groupBy("contract")
        .agg(share)
        .union(total_row)
    )

    is_total = col("contract").isNull()
    return shares.withColumn(
        "forecast_date", explode(lit(list(forecast.index)))
    ).select(
        when(is_total, "total").otherwise("contract").alias("scope"),
        "contract",
        "forecast_date",
        (col("share") * _lookup_by_date(forecast["expected"], "forecast_date")).alias(
            "forecast_eth"
        ),
        when(is_total, _lookup_by_date(forecast["low"], "forecast_date")).alias(
            "low_eth"
        ),
        when(is_total, _lookup_by_date(forecast["high"], "forecast_date")).alias(
            "high_eth"
        ),
    )


def forecast_total(history: pd.Series, horizon: int) -> pd.DataFrame:
    """Forecast ``expected``, ``low`` and ``high`` daily totals from a history without gaps."""
    totals = history.to_numpy(float)
    backtest_errors = [np.zeros((len(LEVEL_HALF_LIVES), 1))]
    for cutoff in range(1, len(totals)):
        actual = totals[cutoff : cutoff + horizon]
        backtest_errors.append(
            _relative_errors(
                _forecast_by_half_life(totals[:cutoff], len(actual)), actual
            )
        )
    errors = np.hstack(backtest_errors)
    best_index = errors.mean(axis=1).argmin()

    expected = _forecast_by_half_life(totals, horizon)[best_index]
    margin = np.quantile(errors[best_index], INTERVAL_COVERAGE)
    upper_limit = np.maximum(expected, OUTLIER_FACTOR * totals.max())
    high = (
        np.minimum(expected / (1 - margin), upper_limit) if margin < 1 else upper_limit
    )
    dates = [
        history.index[-1] + timedelta(days=offset) for offset in range(1, horizon + 1)
    ]
    return pd.DataFrame(
        {"expected": expected, "low": expected * (1 - margin), "high": high}, dates
    )


def _relative_errors(expected: np.ndarray, actual: np.ndarray) -> np.ndarray:
    """Return errors relative to the larger value: within [0, 1], and defined on zero-fee days."""
    larger = np.maximum(expected, actual)
    return np.abs(expected - actual) / np.where(larger > 0, larger, 1)


def _forecast_by_half_life(totals: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast the days after ``totals`` for each half-life in ``LEVEL_HALF_LIVES``."""
    positive_totals = pd.Series(totals).where(totals > 0)
    rolling_median = positive_totals.rolling(7, center=True, min_periods=1).median()
    capped = np.fmin(totals, OUTLIER_FACTOR * rolling_median.to_numpy())
    seasonality = np.resize(_weekly_seasonality(capped), len(totals) + horizon)
    decay = 0.5 ** (np.arange(len(totals))[::-1] / np.array(LEVEL_HALF_LIVES)[:, None])
    return np.outer(
        decay @ capped / (decay @ seasonality[: len(totals)]),
        seasonality[len(totals) :],
    )


def _weekly_seasonality(totals: np.ndarray) -> np.ndarray:
    """Return seven seasonal factors, starting at the first day's weekday.

    Factors are shrunk towards 1 according to how much of their variance is noise.
    """
    offset = len(totals) % 7
    weeks = totals[offset:].reshape(-1, 7)
    weeks = weeks[weeks.any(axis=1)]
    if len(weeks) < 2:
        return np.ones(7)
    ratios = weeks / weeks.mean(axis=1, keepdims=True)
    factors = ratios.mean(axis=0)
    noise_var = ratios.var(axis=0, ddof=1).mean() / len(weeks)
    signal_fraction = (
        1 - noise_var / factors.var(ddof=1) if factors.var(ddof=1) > noise_var else 0
    )
    return np.roll(1 + signal_fraction * (factors - 1), offset)


def _lookup_by_date(values: pd.Series, date_column: str) -> Column:
    """Look up a date column in a series that has one value per day."""
    pairs = ", ".join(f"DATE '{day}', {value!r}D" for day, value in values.items())
    return expr(f"map({pairs})[{date_column}]")
