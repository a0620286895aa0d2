"""Calibrate the cost of a step, a unit of builtin gas and a storage diff against actual fees.

The weights minimise the mean relative error of predicted gas, which makes them robust to outlier
fees. Dividing each block's usage by its charged gas makes this a least-absolute-deviations
fit to the constant 1, which is solved by iteratively reweighted least squares (IRLS). Each pass
over the blocks collects only a few aggregates to the driver.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    transform,
)

from tollbook.operators.attribution import BILLED_DIFFS, Attribution
from tollbook.sources.scratch import materialize_with_metric

WEIGHTS = ("gas_per_step", "builtin_factor", "gas_per_diff")
RELATIVE_GAP = 0.015
ABSOLUTE_GAP = 5e-5
MAX_PASSES = 200
# IRLS takes short steps, so each pass runs a line search over these step multipliers.
STEP_SIZES = (1, 1.5, 2, 3, 5, 8, 16)


@dataclass(frozen=True)
class Trial:
    """Candidate ``weights``, their mean ``error`` and the statistics for the next iteration."""

    weights: np.ndarray
    error: float
    floor: float
    gram: np.ndarray
    moment: np.ndarray


def calibrate_weights(attribution: Attribution, headers: DataFrame) -> DataFrame:
    """Return one row with the fitted non-negative weights, ``mean_error`` and ``n_blocks``.

    Only blocks with a fee, steps, diffs, builtin gas and a gas price are used. If there are none,
    every column except the count is null.
    """
    valid_blocks = (
        attribution.blocks()
        .join(headers, "block_number")
        .filter(
            """block_fee > 0 AND gas_price > 0 AND steps_per_block > 0 AND diffs_per_block > 0
        AND builtin_gas IS NOT NULL"""
        )
    )
    usage = array("steps_per_block", "builtin_gas_double", expr(BILLED_DIFFS))
    charged_gas = col("block_fee_double") / col("gas_price")
    samples = valid_blocks.select(
        transform(usage, lambda amount: amount / charged_gas).alias("x")
    )
    samples, n_blocks = materialize_with_metric(samples, count("*"))

    initial_weights = [
        attribution.prices.gas_per_step,
        1,
        attribution.prices.gas_per_diff,
    ]
    fitted_weights = (
        fit_weights(samples, np.array(initial_weights, float)).tolist()
        if n_blocks
        else [None] * 3
    )
    weights = [lit(weight).cast("double") for weight in fitted_weights]
    return samples.agg(
        count("*").alias("n_blocks"),
        *(weight.alias(name) for weight, name in zip(weights, WEIGHTS, strict=True)),
        avg(F.abs(_residual(array(*weights)))).alias("mean_error"),
    )


def fit_weights(samples: DataFrame, start: np.ndarray) -> np.ndarray:
    """Minimise the mean of ``|1 - x . w|`` over ``w >= 0``, to within 1.5% of a proven lower bound.

    Raises ``ArithmeticError`` if the fit has not converged after ``MAX_PASSES`` iterations.
    """
    best = _select_best_trial(samples, [start], smoothing=0.1)
    lower_bound = 0.0
    for _ in range(MAX_PASSES):
        direction = _solve_non_negative(best.gram, best.moment) - best.weights
        candidates = [
            np.maximum(best.weights + step_size * direction, 0)
            for step_size in STEP_SIZES
        ]
        best = _select_best_trial(
            samples, candidates, 2 * (RELATIVE_GAP * best.error + ABSOLUTE_GAP)
        )
        lower_bound = max(lower_bound, best.floor)
        if best.error <= lower_bound * (1 + RELATIVE_GAP) + ABSOLUTE_GAP:
            return best.weights
    raise ArithmeticError(
        f"no convergence: mean error {best.error:g}, proven floor {lower_bound:g}"
    )


def _residual(weights: Column) -> Column:
    return 1 - sum(col("x")[i] * weights[i] for i in range(len(WEIGHTS)))


def _select_best_trial(
    samples: DataFrame, candidates: list[np.ndarray], smoothing: float
) -> Trial:
    """Select the best candidate in one pass, using Huber loss with threshold ``smoothing``."""
    dims = range(len(WEIGHTS))

    def avg_array(terms: list[str]) -> Column:
        return expr(f"array({', '.join(f'avg({term})' for term in terms)})")

    exploded = samples.withColumn(
        "weights", explode(lit([c.tolist() for c in candidates]))
    )
    scored = exploded.withColumn("r", _residual(col("weights"))).withColumn(
        "trust", 1 / greatest(F.abs("r"), lit(smoothing))
    )
    summaries = scored.groupBy("weights").agg(
        expr("avg(r * r * trust + 1 / trust) AS smoothed_error"),
        expr("avg(abs(r)) AS error"),
        expr("avg(r * trust) AS lean"),
        avg_array([f"x[{i}]" for i in dims]).alias("scale"),
        avg_array([f"x[{i}] * trust" for i in dims]).alias("moment"),
        avg_array([f"x[{i}] * x[{j}] * trust" for i in dims for j in dims]).alias(
            "gram"
        ),
    )
    best = min(summaries.collect(), key=lambda summary: summary.smoothed_error)
    weights = np.array(best.weights)
    moment = np.array(best.moment)
    scale = np.array(best.scale)
    gram = np.reshape(best.gram, (len(dims), -1))

    # Any u within [-1, 1] gives mean|r| >= mean(u * r); take u = r * trust. Better weights
    # predict at most 1 + error on average, which caps how far they can lower that bound.
    scaled_neg_gradient = np.divide(
        moment - gram @ weights, scale, out=np.zeros_like(scale), where=scale > 0
    )
    lower_bound = best.lean - (1 + best.error) * max(scaled_neg_gradient.max(), 0)
    return Trial(weights, best.error, lower_bound, gram, moment)


def _solve_non_negative(gram: np.ndarray, moment: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares by trying every active set, as there are only three weights."""
    norms = np.sqrt(np.diag(gram))
    feasible = [np.zeros_like(moment)]
    for size in range(1, len(moment) + 1):
        for free in map(list, combinations(np.flatnonzero(norms), size)):
            scaled_gram = gram[np.ix_(free, free)] / np.outer(norms[free], norms[free])
            weights = np.zeros_like(moment)
            weights[free] = (
                np.linalg.lstsq(scaled_gram, moment[free] / norms[free])[0]
                / norms[free]
            )
            if weights.min() >= 0:
                feasible.append(weights)
    return min(feasible, key=lambda w: w @ gram @ w - 2 * moment @ w)
