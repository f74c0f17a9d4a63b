"""The four trend metrics: month to date, month-end forecast, prior month and percent change.

All are derived from three *month sums*: ``mtd``, ``prior_month`` and ``days``, a bitmask of the open month's active
days (days with rows). Month sums need one map-side aggregation and can be rolled up to a coarser grain.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    greatest,
    lit,
    struct,
)

from meterline.functions.amounts import EXACT_DECIMAL, Ratio, money_total, total
from meterline.functions.dates import active_days_bitmask
from meterline.periods import RUN_RATE_DAYS, Period

AMOUNT_COLUMNS = ("mtd", "forecast", "prior_month")
METRIC_COLUMNS = (*AMOUNT_COLUMNS, "change_pct")


def in_open_month(period: Period) -> Column:
    return col("usage_date").between(period.month_start, period.as_of)


def in_prior_month(period: Period) -> Column:
    return col("usage_date").between(period.prior_start, period.prior_end)


def month_sum_aggs(amount_col: str, period: Period) -> list[Column]:
    """Return the ``mtd``, ``prior_month`` and ``days`` aggregate expressions for ``amount_col``.

    Sums are cast to a fixed type because a union of wide decimals with different scales loses decimal places.
    """
    return [
        total(amount_col, in_open_month(period)).cast(EXACT_DECIMAL).alias("mtd"),
        total(amount_col, in_prior_month(period))
        .cast(EXACT_DECIMAL)
        .alias("prior_month"),
        active_days_bitmask("usage_date", in_open_month(period)).alias("days"),
    ]


def month_sum_merge_aggs() -> list[Column]:
    """Return aggregate expressions that merge the month sums of several groups."""
    return [
        total("mtd").alias("mtd"),
        total("prior_month").alias("prior_month"),
        bit_or("days").alias("days"),
    ]


def billed_sum_aggs(period: Period) -> list[Column]:
    """Return the ``mtd``, ``last_30_days``, ``prior_rolling`` and ``prior_month`` aggregates of billed dollars."""
    usage_date = col("usage_date")
    return [
        money_total(where=in_open_month(period)).alias("mtd"),
        money_total(
            where=usage_date.between(period.run_rate_start, period.as_of)
        ).alias("last_30_days"),
        money_total(where=usage_date.between(*period.rolling_prior)).alias(
            "prior_rolling"
        ),
        money_total(where=in_prior_month(period)).alias("prior_month"),
    ]


def convert_credits_to_dollars(sums_df: DataFrame) -> DataFrame:
    """Convert month sums from credits to dollars using the ``price`` column."""
    return sums_df.withColumns(
        {name: col(name) * col("price") for name in ("mtd", "prior_month")}
    )


def days_divisor() -> Column:
    """Return the active day count, at least 1. With no active days ``mtd`` is 0, so the daily mean is also 0."""
    return greatest(bit_count("days"), lit(1))


def mean_forecast(remaining_days: Column | int) -> Ratio:
    """Forecast the month-end total as ``mtd`` plus the mean per active day times ``remaining_days``."""
    return Ratio.of(col("mtd") * (days_divisor() + remaining_days), days_divisor())


def run_rate_forecast(remaining_days: Column | int) -> Ratio:
    """Forecast the month-end total as ``mtd`` plus ``last_30_days / 30`` times ``remaining_days``."""
    return Ratio.of(
        col("mtd") * RUN_RATE_DAYS + col("last_30_days") * remaining_days, RUN_RATE_DAYS
    )


def common_denominator(period: Period) -> int:
    """Return the least common multiple of all possible active day counts."""
    return math.lcm(*range(1, period.as_of.day + 1))


def scaled_remainder(period: Period) -> Column:
    """Return the amount :func:`mean_forecast` adds to ``mtd``, multiplied by :func:`common_denominator`.

    Scaling makes it an exact decimal, so forecasts can be summed and compared across groups without rounding error.
    """
    scale_factor = call_function("div", lit(common_denominator(period)), days_divisor())
    return col("mtd") * scale_factor * period.remaining_days


def scaled_forecast(period: Period) -> Column:
    """Return :func:`mean_forecast` multiplied by :func:`common_denominator`."""
    return col("mtd") * common_denominator(period) + scaled_remainder(period)


def build_exact_metrics(
    forecast: Ratio, unit_size: Column | int = 1, compared: Ratio | None = None
) -> Column:
    """Build the ``exact`` struct, holding the four metrics as fractions, from the ``mtd`` and ``prior_month`` columns.

    Amounts are divided by ``unit_size``. ``change_pct`` compares ``compared`` (default: ``forecast``) to the prior month.
    """
    prior_month = col("prior_month")
    return struct(
        Ratio.of(col("mtd"), unit_size).pack().alias("mtd"),
        forecast.over(unit_size).pack().alias("forecast"),
        Ratio.of(prior_month, unit_size).pack().alias("prior_month"),
        (compared or forecast).change_pct_from(prior_month).pack().alias("change_pct"),
    ).alias("exact")


def get_exact_metric(name: str) -> Ratio:
    """Extract one metric from the ``exact`` struct column."""
    return Ratio.unpack(col(f"exact.{name}"))


def metrics_as_doubles() -> list[Column]:
    """Return the four metrics in the ``exact`` struct column as doubles."""
    return [get_exact_metric(name).double().alias(name) for name in METRIC_COLUMNS]


def with_metrics(sums_df: DataFrame, period: Period, unit_size: int = 1) -> DataFrame:
    """Replace the month sum columns with the four metrics as doubles."""
    passthrough_cols = [
        name for name in sums_df.columns if name not in ("mtd", "prior_month", "days")
    ]
    exact_metrics = build_exact_metrics(mean_forecast(period.remaining_days), unit_size)
    return sums_df.select(*passthrough_cols, exact_metrics).select(
        *passthrough_cols, *metrics_as_doubles()
    )
