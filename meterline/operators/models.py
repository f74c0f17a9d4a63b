"""Ridge regressions fitted with Spark aggregations and returned as plain column expressions.

The L2 penalty shrinks the weights toward a prior: ``first_weight`` for the first feature and 0 for the others. It is
not scaled by sample count or feature variance, so the same method works for any training set size, including zero,
and a near-constant feature can't get a huge weight. MLlib's regressions can only shrink toward 0.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

from meterline.sources.workspace import cached

# Floating-point sums differ in their last digits between runs. Rounding the weights keeps results reproducible.
_WEIGHT_DECIMAL_PLACES = 5
_MAX_ITERATIONS = 25
# Newton's method converges quadratically, so after a step this small the next would be lost to rounding.
_CONVERGENCE_TOLERANCE = 3e-3


def fit_linear(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    l2_penalty: float,
    first_weight: float = 0,
) -> Column:
    """Fit a ridge regression of ``label`` on ``features`` and return the prediction expression."""
    prior = _build_prior_weights(features, first_weight)
    gradient, hessian = _compute_gradient_and_hessian(
        _prepare_training_data(examples, features, label),
        prior,
        lambda score: (score, lit(1.0)),
    )
    return _weighted_sum(
        features,
        prior + np.linalg.solve(hessian + l2_penalty * np.eye(len(prior)), gradient),
    )


def fit_logistic(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    l2_penalty: float,
    first_weight: float = 0,
) -> Column:
    """Fit a logistic regression with Newton's method and return an expression for the log odds of ``label``."""

    def logistic_response(score: Column) -> tuple[Column, Column]:
        probability = 1 / (1 + exp(-score))
        return probability, probability * (1 - probability)

    prior = _build_prior_weights(features, first_weight)
    weights = np.zeros(len(features))
    with cached(_prepare_training_data(examples, features, label)) as training_data:
        for _ in range(_MAX_ITERATIONS):
            gradient, hessian = _compute_gradient_and_hessian(
                training_data, weights, logistic_response
            )
            step = np.linalg.solve(
                hessian + l2_penalty * np.eye(len(prior)),
                gradient + l2_penalty * (prior - weights),
            )
            weights = weights + step
            if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
                break
    return _weighted_sum(features, weights)


def _build_prior_weights(features: Sequence[Column], first_weight: float) -> np.ndarray:
    return first_weight * np.eye(len(features))[0]


def _prepare_training_data(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    feature_columns = (
        feature.alias(f"x{index}") for index, feature in enumerate(features)
    )
    return examples.select(*feature_columns, label.cast("double").alias("label"))


def _compute_gradient_and_hessian(
    training_data: DataFrame,
    weights: np.ndarray,
    response_fn: Callable[[Column], tuple[Column, Column]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log likelihood's gradient and negative Hessian. ``response_fn`` maps a score to (mean, variance)."""
    feature_names = training_data.columns[:-1]
    mean, variance = response_fn(_weighted_sum(list(map(col, feature_names)), weights))
    factors = ["(label - mean)", *(f"variance * {name}" for name in feature_names)]
    sum_exprs = (
        f"coalesce(sum({factor} * {name}), 0D)"
        for factor in factors
        for name in feature_names
    )
    sums = (
        training_data.withColumns({"mean": mean, "variance": variance})
        .selectExpr(*sum_exprs)
        .first()
    )
    return np.array(sums[: len(feature_names)]), np.reshape(
        sums[len(feature_names) :], (len(feature_names), -1)
    )


def _weighted_sum(features: Sequence[Column], weights: np.ndarray) -> Column:
    return sum(
        feature * round(float(weight), _WEIGHT_DECIMAL_PLACES)
        for feature, weight in zip(features, weights)
    )
