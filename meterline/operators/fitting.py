"""Least absolute deviations (LAD) regression and change point detection for daily time series.

Neither can be expressed in SQL, so both run as pandas UDFs. Spark builds the series and distributes them across tasks.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BISECTION_STEPS = 60


def fit_lad_line(days: Column, values: Column) -> Column:
    """Fit a LAD line to an ordered series and return its ``intercept``, ``slope`` and total absolute ``error``."""

    def fit_batch(days_batch: pd.Series, values_batch: pd.Series) -> pd.DataFrame:
        fits = list(map(least_absolute_line, days_batch, values_batch))
        return pd.DataFrame(fits, columns=["intercept", "slope", "error"])

    return pandas_udf(fit_batch, "intercept double, slope double, error double")(
        days, values
    )


def detect_change_points(series: Column, min_length: int, penalty: float) -> Column:
    """Apply :func:`segment_bounds` to an ``array<double>`` column."""

    def segment_batch(batch: pd.Series) -> pd.Series:
        return pd.Series(
            [segment_bounds(values, min_length, penalty) for values in batch],
            dtype=object,
        )

    return pandas_udf(segment_batch, "array<int>")(series)


def least_absolute_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Return the intercept, slope and total absolute error of the LAD line. ``x`` must be strictly increasing.

    For a given slope the optimal intercept is the median residual, and the error is then convex in the slope, so the
    slope is found by bisection. The error decreases while the upper half of the residuals has a larger sum of ``x``
    than the lower half.
    """
    x, half = x.astype(float), len(x) // 2
    adjacent_slopes = np.diff(y) / np.diff(x)
    # The optimal line passes through two of the points, so the slopes between adjacent points bound its slope.
    low, high = (adjacent_slopes.min(), adjacent_slopes.max()) if half else (0.0, 0.0)
    for _ in range(_BISECTION_STEPS):
        slope = (low + high) / 2
        if slope in (low, high):
            break
        x_by_residual = x[np.argsort(y - slope * x)]
        neg_gradient = x_by_residual[-half:].sum() - x_by_residual[:half].sum()
        if neg_gradient == 0:
            break
        low, high = (slope, high) if neg_gradient > 0 else (low, slope)
    residuals = y - slope * x
    intercept = np.median(residuals)
    return float(intercept), float(slope), float(np.abs(residuals - intercept).sum())


def segment_bounds(values: np.ndarray, min_length: int, penalty: float) -> list[int]:
    """Return the start index of each segment in the optimal segmentation, followed by the series length.

    Minimizes the squared error around the segment means plus ``penalty * variance * log(n)`` per change point, using
    the variance and length of the whole series. This is optimal partitioning (Jackson et al., 2005), which is exact.
    """
    n = len(values)
    if n < 2 * min_length or values.min() == values.max():
        return [0, n]
    candidates = _candidate_change_points(values, min_length)
    prefix_sums = np.concatenate(
        [[0.0], np.cumsum((values - values.mean()) / values.std())]
    )[candidates]
    change_point_cost = penalty * math.log(n)
    # For the prefix ending at each candidate: its minimum cost (excluding the sum of squares) and last segment start.
    min_cost = np.full(len(candidates), np.inf)
    last_start = np.zeros(len(candidates), int)
    min_cost[0] = 0.0
    # End points less than min_length apart are independent, so they are solved in one batch.
    for ends in np.split(
        np.arange(len(candidates)),
        np.flatnonzero(np.diff(candidates // min_length)) + 1,
    )[1:]:
        starts = slice(ends[0])
        lengths = candidates[ends, None] - candidates[starts]
        costs = (
            min_cost[starts]
            - (prefix_sums[ends, None] - prefix_sums[starts]) ** 2 / lengths
        )
        costs[lengths < min_length] = np.inf
        min_cost[ends], last_start[ends] = costs.min(
            axis=1
        ) + change_point_cost, costs.argmin(axis=1)
    bounds = [len(candidates) - 1]
    while bounds[-1]:
        bounds.append(last_start[bounds[-1]])
    return candidates[bounds[::-1]].tolist()


def _candidate_change_points(values: np.ndarray, min_length: int) -> np.ndarray:
    """Return the indices within ``min_length`` of a value change or either end of the series.

    Within a constant run the cost is concave in the change point's position, so the optimum is as close to an end of
    the run as ``min_length`` allows. Years of inactivity around a misdated row therefore add only a few candidates.
    """
    changes = np.concatenate([[0], np.flatnonzero(np.diff(values)) + 1, [len(values)]])
    return np.unique(
        np.clip(
            changes[:, None] + np.arange(-min_length, min_length + 1), 0, len(values)
        )
    )
