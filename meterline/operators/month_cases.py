"""Point-in-time features for the forecast models: one example per month for each warehouse or service.

Every column except the ``actual`` total uses only data up to the as-of day of the example's own month, so features
are consistent between completed months and the current one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    dayofmonth,
    exp,
    greatest,
    last_day,
    least,
    lit,
    log,
    log1p,
    sqrt,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from meterline.functions.amounts import credit_total, signed_log_scale, total
from meterline.functions.dates import is_workday, month_index, workdays_between

SERIES_KEY = ("account", "name")

_STAT_COLUMNS = ("used", "squares", "n_days", "n_rows", "n_workday_rows")
# Prior log odds that a series is still active, before accounting for recent inactivity.
_STILL_ACTIVE_LOG_ODDS = 4
# Lower bound on the probability of an idle day, even for a series that was active every day.
_MIN_IDLE_PROBABILITY = 0.2
# Assumed relative drift of the daily rate by the end of the month.
_RATE_DRIFT = 0.15


def log_scale(credits: Column) -> Column:
    """Log-transform credits for training, so that the largest warehouses don't dominate the fit."""
    return log1p(greatest(credits.cast("double"), lit(0.0)))


def build_month_cases(metering: DataFrame, as_of: date) -> DataFrame:
    """Build one row per account, name and ``month_start`` that has data on or before the as-of day of that month.

    Each row has ``mtd``, ``n_days``, ``prior_month``, ``actual`` and ``remaining`` days, plus the daily rates and
    factors used by :func:`build_estimate_features` and :func:`build_uncertainty_features`.
    """
    monthly_stats = _aggregate_monthly_stats(metering, as_of)
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(month_index("month_start"))
    month_start = col("month_start")
    month_end = last_day("month_start")
    cutoff = least(date_add(month_start, as_of.day - 1), month_end)
    monthly_stats = monthly_stats.withColumns(
        {
            "cut": cutoff,
            "remaining": datediff(month_end, cutoff),
            "born": F.min("first_date").over(series_window),
        }
    )
    cutoff = col("cut")

    def lookback_start(months_back: int) -> Column:
        return greatest("born", add_months(month_start, -months_back))

    def lookback_sum(name: str, months_back: int) -> Column:
        prior_sum = (
            zeroifnull(F.sum(name).over(series_window.rangeBetween(-months_back, -1)))
            if months_back
            else 0
        )
        return col(f"known_{name}") + prior_sum

    def daily_mean(name: str, months_back: int) -> Column:
        return try_divide(
            lookback_sum(name, months_back),
            datediff(cutoff, lookback_start(months_back)) + 1,
        )

    # The longer a normally active series has had no usage, the more likely it was dropped or renamed.
    idle_probability = greatest(
        1 - lookback_sum("n_days", 1) / (datediff("last_known", lookback_start(1)) + 3),
        lit(_MIN_IDLE_PROBABILITY),
    )
    active_probability = 1 / (
        1
        + exp(
            -datediff(cutoff, "last_known") * log(idle_probability)
            - _STILL_ACTIVE_LOG_ODDS
        )
    )

    # Estimate intra-month seasonality from the daily rates before and after the cutoff in the last six full months.
    early_rate = col("known_used") / dayofmonth(cutoff)
    late_rate = try_divide(col("used") - col("known_used"), "remaining")
    late_share = when(
        col("born") < date_add(month_start, 3),
        try_divide(late_rate, early_rate + late_rate),
    )
    late_share_sum, n_months = (
        agg_fn(late_share).over(series_window.rangeBetween(-6, -1))
        for agg_fn in (F.sum, count)
    )

    workday_share = (lookback_sum("n_workday_rows", 3) + 5) / (
        lookback_sum("n_rows", 3) + 7
    )

    def weekly_seasonality(start_date: Column, end_date: Column) -> Column:
        """Return the expected daily activity for a date range's workday/weekend mix, relative to a full week."""
        workday_fraction = try_divide(
            workdays_between(start_date, end_date), datediff(end_date, start_date) + 1
        )
        return coalesce(
            7
            * (
                workday_share / 5 * workday_fraction
                + (1 - workday_share) / 2 * (1 - workday_fraction)
            ),
            lit(1.0),
        )

    cases = monthly_stats.select(
        *SERIES_KEY,
        "month_start",
        "remaining",
        "mtd",
        "actual",
        col("known_n_days").alias("n_days"),
        zeroifnull(F.sum("actual").over(series_window.rangeBetween(-1, -1))).alias(
            "prior_month"
        ),
        daily_mean("used", 0).alias("rate"),
        daily_mean("used", 1).alias("recent_rate"),
        daily_mean("used", 3).alias("long_rate"),
        (
            (col("known_used") - col("peak"))
            / greatest(datediff(cutoff, lookback_start(0)), lit(1))
        ).alias("calm_rate"),
        greatest(daily_mean("squares", 1) - daily_mean("used", 1) ** 2, lit(0.0)).alias(
            "daily_variance"
        ),
        lookback_sum("n_rows", 1).alias("recent_rows"),
        active_probability.alias("going_on"),
        (
            (zeroifnull(late_share_sum) + 0.5)
            / (n_months - zeroifnull(late_share_sum) + 0.5)
        ).alias("late_factor"),
        weekly_seasonality(month_start, cutoff).alias("past_busyness"),
        weekly_seasonality(date_add(cutoff, 1), month_end).alias("coming_busyness"),
    )
    return cases.filter(col("n_days") > 0)


def build_estimate_features() -> list[Column]:
    """Build heuristic estimates of the month total as model features. The first is the baseline without a model."""
    blended_rate = _blended_rate()
    rates = [
        blended_rate,
        col("rate"),
        col("long_rate"),
        col("calm_rate"),
        blended_rate * col("late_factor"),
        blended_rate * col("coming_busyness"),
        col("rate") / col("past_busyness"),
    ]
    return [
        *(_project_month_total(rate * col("going_on")) for rate in rates),
        _project_month_total(col("recent_rate")),
    ]


def build_uncertainty_features() -> list[Column]:
    """Build log-scale features for the sources of forecast error. The first is day-to-day noise."""
    log_baseline, log_current_month, log_long_term = map(
        log_scale, build_estimate_features()[:3]
    )
    active_probability = col("going_on")
    noise = (
        log_scale(
            build_estimate_features()[0]
            + sqrt(col("daily_variance") * col("remaining"))
        )
        - log_baseline
    )
    remaining_growth = log_scale(_project_month_total(_blended_rate())) - log_scale(
        col("mtd")
    )
    return [
        noise * active_probability,
        remaining_growth * active_probability,
        remaining_growth * active_probability / sqrt("recent_rows"),
        remaining_growth * active_probability * (1 - active_probability),
        F.abs(log_current_month - log_long_term),
    ]


def build_prior_month_margin_features() -> list[Column]:
    """Return the signed-log z-score against the prior month for each estimate in :func:`build_estimate_features`."""
    drift = col("recent_rate") * col("remaining") * _RATE_DRIFT
    standard_error = sqrt(col("daily_variance") * col("remaining") + drift**2) + 1e-4
    return [
        signed_log_scale((estimate - col("prior_month")) / standard_error)
        for estimate in build_estimate_features()
    ]


def _blended_rate() -> Column:
    return (col("rate") + col("recent_rate")) / 2


def _project_month_total(rate: Column) -> Column:
    return col("mtd").cast("double") + col("remaining") * rate


def _aggregate_monthly_stats(metering: DataFrame, as_of: date) -> DataFrame:
    """Sum each statistic per series and month, both for the full month and through the as-of day (``known_*``)."""
    credits_used = greatest(col("credits").cast("double"), lit(0.0))
    daily_stats = (
        metering.groupBy(*SERIES_KEY, "usage_date")
        .agg(total("credits_used").alias("credits"), count("*").alias("n_rows"))
        .withColumns(
            {
                "used": credits_used,
                "squares": credits_used * credits_used,
                "n_days": lit(1),
                "n_workday_rows": when(is_workday("usage_date"), col("n_rows")),
            }
        )
    )
    is_observed = dayofmonth("usage_date") <= as_of.day
    return daily_stats.groupBy(
        *SERIES_KEY, trunc("usage_date", "month").alias("month_start")
    ).agg(
        credit_total("credits", is_observed).alias("mtd"),
        credit_total("credits").alias("actual"),
        *(total(name).alias(name) for name in _STAT_COLUMNS),
        *(total(name, is_observed).alias(f"known_{name}") for name in _STAT_COLUMNS),
        F.max(when(is_observed, col("used"))).alias("peak"),
        F.min("usage_date").alias("first_date"),
        F.max(when(is_observed, col("usage_date"))).alias("last_known"),
    )
