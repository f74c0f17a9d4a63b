"""Billed spend in dollars by organization, account, usage type and time period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    dayofmonth,
    floor,
    grouping,
    lag,
    last,
    lit,
    trunc,
    when,
    zeroifnull,
)

from meterline.functions.amounts import MONEY, change_pct, money_total
from meterline.functions.dates import (
    days_to_month_end,
    month_index,
    year_month,
    index_to_year_month,
)
from meterline.operators import trend
from meterline.operators.series import fill_with_zeros
from meterline.periods import (
    DEFAULT_AS_OF,
    RUN_RATE_DAYS,
    Period,
    add_months,
    month_number,
    month_start,
)
from meterline.sources.catalog import BILLING, DataDir


def organization_billed_trend(
    spark: SparkSession, data_dir: DataDir, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each organization's billed total with a 30-day run-rate forecast.

    ``change_pct`` compares the forecast with the prior calendar month. ``mtd_change_pct`` compares the month to date
    with the rolling prior month.
    """
    period = Period(as_of)
    billing_df = BILLING.read(spark, data_dir, period.billing_start, as_of)
    account_totals_df = billing_df.groupBy("organization", "account").agg(
        *trend.billed_sum_aggs(period)
    )
    org_totals_df = account_totals_df.groupBy("organization").agg(
        count("*").alias("n_accounts"),
        *(money_total(name).alias(name) for name in account_totals_df.columns[2:]),
    )
    forecast = trend.run_rate_forecast(period.remaining_days)
    return org_totals_df.withColumns(
        {
            "forecast": forecast.double(),
            "change_pct": forecast.change_pct_from(col("prior_month")).double(),
            "mtd_change_pct": change_pct(col("mtd"), col("prior_rolling")),
        }
    )


def billed_spend_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Roll up monthly spend and refunds by organization, account and usage type, with a subtotal at each ``level``."""
    hierarchy = ("organization", "account", "usage_type")
    # Pre-aggregate by month, because grouping sets replicate each input row once per level.
    monthly_df = (
        BILLING.read(spark, data_dir)
        .groupBy(year_month("usage_date").alias("month"), *hierarchy)
        .agg(
            money_total().alias("spend"),
            money_total(where=col("usage_in_currency") < 0).alias("refunds"),
        )
        .withColumn("counted_account", col("account"))
    )
    grouping_sets = [
        ("month", *hierarchy[:depth]) for depth in range(len(hierarchy) + 1)
    ]
    level = coalesce(
        *(when(grouping(name) == 0, name) for name in reversed(hierarchy)), lit("all")
    )
    return (
        monthly_df.groupingSets(grouping_sets, "month", *hierarchy)
        .agg(
            level.alias("level"),
            money_total("spend").alias("spend"),
            money_total("refunds").alias("refunds"),
            count_distinct("counted_account").alias("n_accounts"),
        )
        .select("month", "level", *hierarchy, "spend", "refunds", "n_accounts")
    )


def monthly_spend_pivot(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = DEFAULT_AS_OF,
    closed_months: int = 6,
) -> DataFrame:
    """Pivot spend per account and usage type into one column per month. Months without rows are null."""
    month_starts = [
        add_months(month_start(as_of), -months_ago)
        for months_ago in range(closed_months, -1, -1)
    ]
    month_cols = [*(f"m{month_number(start)}" for start in month_starts[:-1]), "mtd"]
    billing_df = BILLING.read(spark, data_dir, month_starts[0], as_of).withColumn(
        "month", trunc("usage_date", "month")
    )
    month_aggs = (
        F.sum(when(col("month") == start, zeroifnull("usage_in_currency")))
        .cast(MONEY)
        .alias(name)
        for start, name in zip(month_starts, month_cols)
    )
    pivot_df = billing_df.groupBy("account", "usage_type").agg(*month_aggs)
    return pivot_df.withColumn("total", sum(map(zeroifnull, month_cols)).cast(MONEY))


def monthly_spend_growth(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each account's monthly spend with month-over-month and year-over-year change, zero-filling gaps."""
    billing_df = BILLING.read(spark, data_dir)
    monthly_df = billing_df.groupBy(
        "account", month_index("usage_date").alias("index")
    ).agg(money_total().alias("spend"))
    month_window = Window.partitionBy("account").orderBy("index")
    ytd_window = Window.partitionBy("account", floor(col("index") / 12)).orderBy(
        "index"
    )
    spend = col("spend")
    return fill_with_zeros(monthly_df, ["account"], "spend", "index").select(
        "account",
        index_to_year_month(col("index")).alias("month"),
        spend,
        change_pct(spend, lag(spend).over(month_window)).alias("change_pct"),
        change_pct(spend, lag(spend, 12).over(month_window)).alias("yearly_change_pct"),
        F.sum(spend).over(ytd_window).alias("year_to_date"),
    )


def rolling_run_rate(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return daily, month-to-date and trailing 30-day spend with the run-rate forecast for each account and date."""
    daily_df = (
        BILLING.read(spark, data_dir)
        .groupBy("account", "usage_date")
        .agg(money_total().alias("spend"))
    )
    date_window = Window.partitionBy("account").orderBy("usage_date")
    running_window = date_window.rowsBetween(Window.unboundedPreceding, 0)
    # Derive both sums as differences of one running total, so they share a sort and no window frame is summed twice.
    running_total = col("ever")
    total_before_month = last(
        when(dayofmonth("usage_date") == 1, running_total - col("spend")),
        ignorenulls=True,
    )
    return (
        fill_with_zeros(daily_df, ["account"], "spend")
        .withColumn("ever", F.sum("spend").over(running_window))
        .select(
            "account",
            "usage_date",
            "spend",
            (running_total - zeroifnull(total_before_month.over(running_window))).alias(
                "mtd"
            ),
            (
                running_total
                - zeroifnull(lag(running_total, RUN_RATE_DAYS).over(date_window))
            ).alias("last_30_days"),
        )
        .withColumn(
            "forecast",
            trend.run_rate_forecast(days_to_month_end("usage_date")).double(),
        )
    )
