"""Forecast backtests over closed months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    dayofmonth,
    explode,
    last_day,
    least,
    lit,
    row_number,
    trunc,
    when,
)

from meterline.functions.amounts import safe_divide, total
from meterline.functions.dates import days_to_month_end
from meterline.operators.joins import stack
from meterline.operators.series import forward_fill, aggregate_daily_credits
from meterline.periods import DEFAULT_AS_OF, RUN_RATE_DAYS, Period
from meterline.sources.catalog import METERING, DataDir

# Forecast error margins stated in the footnote of every message, in percent.
CLAIMED_ERROR_PCTS = (15, 25)


def forecast_backtest(
    spark: SparkSession, data_dir: DataDir, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count how often the daily-mean forecast was within 15 and 25 percent of the actual total, by day of month.

    A backtest case is an account, warehouse or service on a day of a closed month, from its first usage that month.
    """
    resource_daily_df = aggregate_daily_credits(
        METERING.read(spark, data_dir, last=Period(as_of).prior_end), "account", "name"
    )
    account_daily_df = resource_daily_df.groupBy("account", "usage_date").agg(
        total("credits").alias("credits")
    )
    daily_df = stack(
        resource_daily_df.withColumn("level", lit("name")),
        account_daily_df.withColumn("level", lit("account")),
    )

    partition_keys = ("level", "account", "name", "month_end")
    running_window = Window.partitionBy(*partition_keys).orderBy("usage_date")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals_df = daily_df.withColumn("month_end", last_day("usage_date")).withColumns(
        {
            "mtd": F.sum("credits").over(running_window),
            "n_days": row_number().over(running_window),
            "actual": F.sum("credits").over(unbounded_window),
        }
    )
    cases_df = forward_fill(totals_df, partition_keys, through=col("month_end")).filter(
        col("actual") > 0
    )

    # Scale both forecast and actual by the day count to keep the comparison with the error margin exact.
    scaled_actual = col("actual") * col("n_days")
    scaled_errors_df = cases_df.select(
        "level",
        dayofmonth("usage_date").alias("day_of_month"),
        (
            col("mtd") * (col("n_days") + datediff("month_end", "usage_date"))
            - scaled_actual
        ).alias("miss"),
        scaled_actual.alias("base"),
    )
    error_pct = safe_divide(col("miss"), col("base")) * 100
    return scaled_errors_df.groupBy("level", "day_of_month").agg(
        count("*").alias("n_cases"),
        *(
            count_if(F.abs("miss") * 100 <= col("base") * margin).alias(
                f"n_within_{margin}"
            )
            for margin in CLAIMED_ERROR_PCTS
        ),
        avg(error_pct).alias("mean_error_pct"),
        avg(F.abs(error_pct)).alias("mean_abs_error_pct"),
    )


def forecast_method_errors(
    spark: SparkSession, data_dir: DataDir, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each account's mean error in credits for three methods, backtested on the as-of day of closed months.

    ``daily_mean`` is used by the reports, ``row_mean`` is the legacy method and ``run_rate`` is used for billed totals.
    """
    date_groups = METERING.read(spark, data_dir, last=Period(as_of).prior_end).groupBy(
        "account", "usage_date"
    )
    daily_df = date_groups.agg(
        total("credits_used").alias("credits"), count("*").alias("n")
    )

    def get_forecast_date(month_offset: int) -> Column:
        month_start = add_months(trunc("usage_date", "month"), month_offset)
        return least(date_add(month_start, as_of.day - 1), last_day(month_start))

    # Each date contributes to its own month's forecast and to the run rate of up to two later forecasts.
    usage_date = col("usage_date")
    forecast_date = col("made_on")
    in_month = usage_date >= trunc(forecast_date, "month")
    in_mtd = in_month & (usage_date <= forecast_date)
    in_run_rate = datediff(forecast_date, usage_date).between(0, RUN_RATE_DAYS - 1)
    cases_df = (
        daily_df.withColumn(
            "made_on", explode(array(*map(get_forecast_date, range(3))))
        )
        .filter(in_month | in_run_rate)
        .groupBy("account", "made_on")
        .agg(
            total("credits", in_month).alias("actual"),
            total("credits", in_mtd).alias("mtd"),
            total("credits", in_run_rate).alias("recent"),
            count_if(in_mtd).alias("n_days"),
            total("n", in_mtd).alias("n_rows"),
            F.max(when(in_mtd, usage_date)).alias("last_date"),
        )
        .filter(col("n_days") > 0)
    )

    def compute_error(
        amount_col: str, divisor: Column | int, cutoff_col: str
    ) -> Column:
        return safe_divide(
            (col("mtd") - col("actual")) * divisor
            + col(amount_col) * days_to_month_end(cutoff_col),
            divisor,
        )

    errors_df = cases_df.select(
        "account",
        compute_error("mtd", col("n_days"), "made_on").alias("daily_mean"),
        compute_error("mtd", col("n_rows"), "last_date").alias("row_mean"),
        compute_error("recent", RUN_RATE_DAYS, "made_on").alias("run_rate"),
    ).unpivot("account", None, "method", "error")
    return errors_df.groupBy("account", "method").agg(
        count("*").cast("int").alias("n_months"),
        avg("error").alias("mean_error"),
        avg(F.abs("error")).alias("mean_abs_error"),
    )
