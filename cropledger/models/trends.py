"""Yield trend models for each series and crop."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, count, expr, regr_slope
from pyspark.sql.types import ArrayType, DoubleType

from cropledger.domain import PAIR_KEY, SEASON_KEY
from cropledger.operators.panel import build_pair_month_window

# Log-yield residuals beyond this threshold (about 10%) are penalized linearly rather than quadratically.
HUBER_THRESHOLD = 0.1

_MAX_NEWTON_STEPS = 100
_GRADIENT_TOLERANCE = 1e-11


def backtest_linear_trend(annual: DataFrame, min_prior_seasons: int) -> DataFrame:
    """Compare each season's yield with a least-squares forecast fitted on all prior seasons."""
    prior_window = build_pair_month_window().rowsBetween(Window.unboundedPreceding, -1)
    year = F.year("report_month")
    slope = regr_slope("yield", year).over(prior_window)
    forecasts = annual.filter("yield > 0").select(
        *SEASON_KEY,
        count("*").over(prior_window).cast("int").alias("prior_seasons"),
        "yield",
        (
            avg("yield").over(prior_window)
            + slope * (year - avg(year).over(prior_window))
        ).alias("trend_yield"),
    )
    return forecasts.filter(f"prior_seasons >= {min_prior_seasons}").withColumn(
        "yield_to_trend", expr("IF(trend_yield > 0, yield / trend_yield, NULL)")
    )


def fit_robust_trend(annual: DataFrame, min_seasons: int) -> DataFrame:
    """Fit a Huber regression to each pair's log yields and return the trend yield for its first and last year.

    A pair has only one point per year. Its points are collected into one row, and each task fits its rows in batch.
    """
    pairs = (
        annual.filter("yield > 0")
        .groupBy(PAIR_KEY)
        .agg(
            expr(
                "sort_array(collect_list(struct(year(report_month) AS year, ln(yield) AS level))) AS points"
            )
        )
        .filter(f"size(points) >= {max(min_seasons, 2)}")
    )
    endpoints_udf = arrow_udf(_fit_trend_endpoints, ArrayType(DoubleType()))
    return pairs.withColumn(
        "ends", endpoints_udf("points.year", "points.level")
    ).selectExpr(
        *PAIR_KEY,
        "size(points) AS seasons",
        "array_min(points.year) AS first_year",
        "array_max(points.year) AS last_year",
        "exp(ends[0]) AS first_trend",
        "exp(ends[1]) AS last_trend",
    )


def _fit_trend_endpoints(years: pa.Array, levels: pa.Array) -> pa.Array:
    lengths = years.value_lengths().to_numpy()
    mask = np.arange(lengths.max()) < lengths[:, None]
    year = np.zeros(mask.shape)
    log_yield = np.zeros(mask.shape)
    year[mask], log_yield[mask] = (
        years.flatten().to_numpy(),
        levels.flatten().to_numpy(),
    )
    scaled_year = (year - year[:, :1]) / (year.max(axis=1, keepdims=True) - year[:, :1])
    design = np.stack([1 - scaled_year, scaled_year], axis=2) * mask[:, :, None]
    return pa.array(
        fit_huber_regressions(design, log_yield).tolist(), pa.list_(pa.float64())
    )


def fit_huber_regressions(design: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Fit a batch of Huber regressions; ``design`` is zero-padded with shape (fits, points, terms).

    The loss is piecewise quadratic, so Newton's method with an exact line search reaches the minimum
    once it has identified which points lie within the threshold.
    """
    coefficients = np.zeros((len(design), design.shape[2]))
    active_indices = np.arange(len(design))
    for _ in range(_MAX_NEWTON_STEPS):
        terms = design[active_indices]
        residual = target[active_indices] - np.einsum(
            "fpt,ft->fp", terms, coefficients[active_indices]
        )
        neg_gradient = np.einsum(
            "fpt,fp->ft", terms, residual.clip(-HUBER_THRESHOLD, HUBER_THRESHOLD)
        )
        is_active = np.abs(neg_gradient).max(axis=1) > _GRADIENT_TOLERANCE
        if not is_active.any():
            return coefficients
        active_indices = active_indices[is_active]
        terms = terms[is_active]
        residual = residual[is_active]
        neg_gradient = neg_gradient[is_active]
        inlier_terms = terms * (np.abs(residual) <= HUBER_THRESHOLD)[:, :, None]
        # A small weight on all points keeps the Hessian invertible when there are too few inliers.
        hessian = (inlier_terms + 1e-6 * terms).transpose(0, 2, 1) @ terms
        direction = np.linalg.solve(hessian, neg_gradient[:, :, None])[:, :, 0]
        coefficients[active_indices] += (
            _find_step_size(residual, np.einsum("fpt,ft->fp", terms, direction))
            * direction
        )
    raise ArithmeticError(
        f"{len(active_indices)} trend lines are still moving after {_MAX_NEWTON_STEPS} steps"
    )


def _find_step_size(residual: np.ndarray, delta: np.ndarray) -> np.ndarray:
    """Use bisection to find the multiple of ``delta`` that minimizes the loss."""
    low = np.zeros((len(residual), 1))
    # Beyond this step size, the loss at the point with the largest delta alone exceeds the current total loss.
    high = (
        (2 * np.abs(residual).sum(axis=1) + HUBER_THRESHOLD) / np.abs(delta).max(axis=1)
    )[:, None]
    for _ in range(50):
        step = (low + high) / 2
        clipped_residual = (residual - step * delta).clip(
            -HUBER_THRESHOLD, HUBER_THRESHOLD
        )
        is_decreasing = np.einsum("fp,fp->f", clipped_residual, delta)[:, None] > 0
        low = np.where(is_decreasing, step, low)
        high = np.where(is_decreasing, high, step)
    return (low + high) / 2
