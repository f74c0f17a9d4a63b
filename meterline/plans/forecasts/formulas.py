"""Month-end credit forecasts that each address one limitation of the daily-mean forecast."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    datediff,
    get,
    greatest,
    inline,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from meterline.functions.amounts import CREDITS, credit_total, safe_divide, total
from meterline.operators import trend
from meterline.operators.joins import join_lookup
from meterline.operators.series import (
    aggregate_daily_credits,
    fill_with_zeros,
    collect_in_date_order,
)
from meterline.periods import DEFAULT_AS_OF, ONE_DAY, Period, dates_between
from meterline.sources.catalog import METERING, DataDir


def reconciled_name_forecast(
    spark: SparkSession, data_dir: DataDir, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast each resource (warehouse or service), scaled so the forecasts sum to the account-level forecast.

    A resource's daily mean excludes its idle days, so unscaled forecasts overestimate the account total. Only the
    projected remainder is scaled; it is split equally if the resources' remainders sum to zero.
    """
    period = Period(as_of)
    metering_df = METERING.read(spark, data_dir, period.month_start, as_of)
    resources_df = metering_df.groupBy("account", "name").agg(
        *trend.month_sum_aggs("credits_used", period)
    )
    scaled_remainder = trend.scaled_remainder(period)
    remaining_credits = safe_divide(
        scaled_remainder, trend.common_denominator(period)
    ).alias("to_come")
    accounts_df = (
        resources_df.groupBy("account")
        .agg(
            F.count("*").alias("n_names"),
            total(scaled_remainder).alias("names_remainder"),
            *trend.month_sum_merge_aggs(),
        )
        .select("account", "n_names", "names_remainder", remaining_credits)
    )
    share = coalesce(
        safe_divide(scaled_remainder, col("names_remainder")), 1 / col("n_names")
    )
    return join_lookup(resources_df, accounts_df, ["account"]).select(
        "account",
        "name",
        col("mtd").cast(CREDITS),
        trend.mean_forecast(period.remaining_days).double().alias("own_forecast"),
        (col("mtd").cast("double") + col("to_come") * share).alias("forecast"),
    )


def weekday_forecast(
    spark: SparkSession, data_dir: DataDir, as_of: date = DEFAULT_AS_OF, weeks: int = 8
) -> DataFrame:
    """Forecast each warehouse or service from day-of-week means to capture weekly seasonality such as idle weekends.

    The lookback covers the last ``weeks`` weeks, or the time since the resource first appeared if shorter. Weekdays
    not covered by the lookback fall back to the overall daily mean.
    """
    period = Period(as_of)
    lookback_start = as_of - timedelta(weeks=weeks) + ONE_DAY
    in_open_month = trend.in_open_month(period)
    weekday = when(col("usage_date") >= lookback_start, F.weekday("usage_date")).alias(
        "weekday"
    )
    weekday_totals_df = (
        METERING.read(spark, data_dir, last=as_of)
        .groupBy("account", "name", weekday)
        .agg(
            total("credits_used").alias("credits"),
            F.sum(when(in_open_month, zeroifnull("credits_used"))).alias("mtd"),
            F.min("usage_date").alias("first_date"),
        )
    )

    n_days = (
        datediff(lit(as_of), greatest(F.min("first_date"), lit(lookback_start))) + 1
    )
    overall_mean = safe_divide(total("credits", col("weekday").isNotNull()), n_days)

    def compute_weekday_mean(day_of_week: int) -> Column:
        occurrences = ceil((n_days - (as_of.weekday() - day_of_week) % 7) / 7)
        return coalesce(
            safe_divide(total("credits", col("weekday") == day_of_week), occurrences),
            overall_mean,
        )

    remaining_day_counts = Counter(
        day.weekday() for day in dates_between(as_of + ONE_DAY, period.month_end)
    )
    forecast = F.sum("mtd").cast("double") + sum(
        compute_weekday_mean(day) * count for day, count in remaining_day_counts.items()
    )
    forecasts_df = weekday_totals_df.groupBy("account", "name").agg(
        F.sum("mtd").cast(CREDITS).alias("mtd"),
        n_days.alias("n_history_days"),
        forecast.alias("forecast"),
    )
    return forecasts_df.filter(col("mtd").isNotNull())


def smoothed_forecast(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = DEFAULT_AS_OF,
    level_weight: float = 0.2,
    trend_weight: float = 0.05,
) -> DataFrame:
    """Forecast each account by double exponential smoothing (Holt's linear method) over its full daily history.

    The weights are the level and trend smoothing factors. The forecast for each remaining day is floored at 0.
    """
    period = Period(as_of)
    daily_df = aggregate_daily_credits(
        METERING.read(spark, data_dir, last=as_of), "account"
    )
    accounts_df = (
        fill_with_zeros(daily_df, ["account"], "credits", through=lit(as_of))
        .groupBy("account")
        .agg(
            F.max("observed").alias("last_used"),
            credit_total("credits", trend.in_open_month(period)).alias("mtd"),
            collect_in_date_order(col("credits").cast("double")).alias("series"),
        )
    )

    def update_state(state: Column, credits: Column) -> Column:
        level = level_weight * credits + (1 - level_weight) * (
            state["level"] + state["trend"]
        )
        slope = (
            trend_weight * (level - state["level"])
            + (1 - trend_weight) * state["trend"]
        )
        return struct(level.alias("level"), slope.alias("trend"))

    initial_state = struct(get("series", 0).alias("level"), lit(0.0).alias("trend"))
    smoothed_df = accounts_df.filter(col("last_used") >= period.month_start).select(
        "account",
        size("series").alias("n_days"),
        "mtd",
        inline(
            array(
                aggregate(
                    F.slice("series", 2, size("series")), initial_state, update_state
                )
            )
        ),
    )
    horizons = range(1, period.remaining_days + 1)
    remaining_credits = sum(
        greatest(col("level") + horizon * col("trend"), lit(0.0))
        for horizon in horizons
    )
    return smoothed_df.withColumn(
        "forecast", col("mtd").cast("double") + remaining_credits
    )
