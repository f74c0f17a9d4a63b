"""Forecasts for each warehouse or service, from models trained on the closed months of all accounts.

Usage after the as-of date is never read. Every model is regularized toward a heuristic prior with fixed strength, so
the prior dominates when history is short and the data dominates when it is long.
"""

from __future__ import annotations

import math
from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expm1, greatest, lit, percentile

from meterline.functions.amounts import signed_log_scale, safe_divide
from meterline.operators.models import fit_linear, fit_logistic
from meterline.operators.month_cases import (
    SERIES_KEY,
    build_estimate_features,
    log_scale,
    build_prior_month_margin_features,
    build_month_cases,
    build_uncertainty_features,
)
from meterline.periods import DEFAULT_AS_OF, month_start
from meterline.sources.catalog import METERING, DataDir
from meterline.sources.workspace import materialize

# Penalty for moving a weight by 1 from its prior, in units of each model's summed loss.
_LINEAR_RIDGE_PENALTY = 1.0
_LOGISTIC_RIDGE_PENALTY = 10.0
# Effective sample size of the normal prior used for quantile shrinkage.
_PRIOR_SAMPLE_SIZE = 10
_MIN_EXPECTED_ERROR = 0.003


def learned_month_end_forecast(
    spark: SparkSession, data_dir: DataDir, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast the month-end total by regression on heuristic estimates, alongside the reports' baseline forecast.

    Unlike the baseline, it accounts for idle days, weekends, one-day spikes, month-end surges and stopped warehouses.
    """
    train_df, current_df = _load_closed_and_open_cases(spark, data_dir, as_of)
    return current_df.select(
        *SERIES_KEY,
        "mtd",
        _baseline_forecast(),
        _log_total_to_credits(_fit_log_total(train_df)).alias("forecast"),
    )


def forecast_intervals(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = DEFAULT_AS_OF,
    coverage: float = 0.8,
) -> DataFrame:
    """Return a prediction interval (``low``, ``high``) containing the month-end total with probability ``coverage``.

    A second regression predicts each case's absolute error. The bounds scale that error by quantiles of the
    normalized residuals from closed months (normalized conformal prediction).
    """
    if not 0 < coverage < 1:
        raise ValueError(f"The coverage must lie between 0 and 1, not {coverage}")
    train_df, current_df = _load_closed_and_open_cases(spark, data_dir, as_of)
    log_forecast = _fit_log_total(train_df)
    residual = log_scale(col("actual")) - log_forecast
    predicted_error = fit_linear(
        train_df,
        build_uncertainty_features(),
        F.abs(residual),
        _LINEAR_RIDGE_PENALTY,
        first_weight=1,
    )
    expected_error = greatest(predicted_error, lit(_MIN_EXPECTED_ERROR))

    quantiles = _compute_shrunk_quantiles(
        train_df, residual / expected_error, [(1 - coverage) / 2, (1 + coverage) / 2]
    )
    low, high = (
        _log_total_to_credits(log_forecast + quantile * expected_error)
        for quantile in quantiles
    )
    return current_df.select(
        *SERIES_KEY, _baseline_forecast(), low.alias("low"), high.alias("high")
    )


def overrun_risk(
    spark: SparkSession, data_dir: DataDir, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the probability that month-end credits exceed the prior month's, using logistic regression."""
    train_df, current_df = (
        df.filter(col("prior_month") > 0)
        for df in _load_closed_and_open_cases(spark, data_dir, as_of)
    )
    is_overrun = col("actual") > col("prior_month")
    log_odds = fit_logistic(
        train_df,
        build_prior_month_margin_features(),
        is_overrun,
        _LOGISTIC_RIDGE_PENALTY,
        first_weight=2,
    )
    return current_df.select(
        *SERIES_KEY,
        "mtd",
        "prior_month",
        F.round(1 / (1 + exp(-log_odds)), 6).alias("probability"),
    )


def _load_closed_and_open_cases(
    spark: SparkSession, data_dir: DataDir, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Return the closed-month cases for training and the open-month cases for scoring."""
    cases_df = materialize(
        build_month_cases(METERING.read(spark, data_dir, last=as_of), as_of)
    )
    is_closed = col("month_start") < month_start(as_of)
    return cases_df.filter(is_closed), cases_df.filter(~is_closed)


def _fit_log_total(train_df: DataFrame) -> Column:
    """Fit the log-scale total as the first estimate plus a weighted sum of the other estimates' differences from it."""
    base, *other_estimates = map(log_scale, build_estimate_features())
    return base + fit_linear(
        train_df,
        [estimate - base for estimate in other_estimates],
        log_scale(col("actual")) - base,
        _LINEAR_RIDGE_PENALTY,
    )


def _compute_shrunk_quantiles(
    cases_df: DataFrame, score: Column, probabilities: list[float]
) -> list[float]:
    """Compute quantiles of a roughly unit-scale score, shrunk toward the standard normal quantiles."""
    # Rounding on a log scale (wider bins for larger scores) keeps the exact percentile low-memory and deterministic.
    n_cases, empirical_quantiles = cases_df.agg(
        count("*"), percentile(F.round(signed_log_scale(score), 3), probabilities)
    ).first()
    prior_quantiles = [
        math.asinh(NormalDist().inv_cdf(probability)) for probability in probabilities
    ]
    data_weight = n_cases / (n_cases + _PRIOR_SAMPLE_SIZE)
    return [
        math.sinh(prior + data_weight * (value - prior))
        for prior, value in zip(prior_quantiles, empirical_quantiles or prior_quantiles)
    ]


def _log_total_to_credits(log_total: Column) -> Column:
    """Convert a log-scale monthly total to credits, floored at both 0 and month-to-date usage."""
    return greatest(F.round(expm1(log_total), 4), col("mtd").cast("double"), lit(0.0))


def _baseline_forecast() -> Column:
    return safe_divide(
        col("mtd") * (col("n_days") + col("remaining")), col("n_days")
    ).alias("plain_forecast")
