"""Credit trends by month, service type and entity, complementing the daily reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    dayofmonth,
    greatest,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from meterline.functions.amounts import CREDITS, Ratio, credit_total, total
from meterline.functions.dates import active_days_bitmask, year_month
from meterline.operators import trend
from meterline.operators.joins import stack
from meterline.operators.pricing import LIST_PRICES, PriceList, with_price
from meterline.operators.series import complete_grid
from meterline.periods import DEFAULT_AS_OF, Period, month_number
from meterline.sources.catalog import BILLING, CREDIT_SUM_ALIASES, METERING, DataDir


def monthly_usage(
    spark: SparkSession, data_dir: DataDir, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return monthly credits per account and per warehouse or service, with a forecast for the open month."""
    metering = METERING.read(spark, data_dir, last=as_of)
    by_name = metering.groupBy(
        "account", "name", year_month("usage_date").alias("month")
    ).agg(
        *(
            credit_total(column).alias(name)
            for column, name in CREDIT_SUM_ALIASES.items()
        ),
        active_days_bitmask("usage_date").alias("days"),
        F.max("start_time").alias("last_start_time"),
    )
    by_account = by_name.groupBy("account", "month").agg(
        *(credit_total(name).alias(name) for name in CREDIT_SUM_ALIASES.values()),
        bit_or("days").alias("days"),
        F.max("last_start_time").alias("last_start_time"),
    )
    rollup = stack(
        by_name.withColumn("level", lit("name")),
        by_account.withColumn("level", lit("account")),
    )
    remaining_days = when(
        col("month") == month_number(as_of), Period(as_of).remaining_days
    ).otherwise(0)
    return rollup.withColumn("mtd", col("credits")).select(
        "account",
        "level",
        "name",
        "month",
        *CREDIT_SUM_ALIASES.values(),
        bit_count("days").alias("n_days"),
        "last_start_time",
        trend.mean_forecast(remaining_days).double().alias("forecast"),
    )


def service_type_trend(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = DEFAULT_AS_OF,
    prices: PriceList = LIST_PRICES,
) -> DataFrame:
    """Return the cost trend per service type across all accounts, forecasting and pricing each account separately."""
    period = Period(as_of)
    metering = METERING.read(spark, data_dir, period.prior_start, as_of)
    credit_totals = metering.groupBy("account", "service_type").agg(
        *trend.month_sum_aggs("credits_used", period)
    )
    costs = trend.convert_credits_to_dollars(
        with_price(credit_totals, BILLING.read(spark, data_dir, last=as_of), prices)
    )
    totals = costs.groupBy("service_type").agg(
        count("*").alias("n_accounts"),
        total("mtd").alias("mtd"),
        total("prior_month").alias("prior_month"),
        total(trend.scaled_forecast(period)).alias("scaled"),
    )
    exact_metrics = trend.build_exact_metrics(
        Ratio.of(col("scaled"), trend.common_denominator(period))
    )
    return totals.select("service_type", "n_accounts", exact_metrics).select(
        "service_type", "n_accounts", *trend.metrics_as_doubles()
    )


def new_and_stopped_names(
    spark: SparkSession, data_dir: DataDir, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return warehouses and services with credits in either the open or the prior month, but not both.

    ``status`` is ``new``, ``resumed`` or ``stopped``.
    """
    period = Period(as_of)
    usage = METERING.read(spark, data_dir, last=as_of).filter(col("credits_used") != 0)
    by_name = usage.groupBy("account", "name").agg(
        credit_total(where=trend.in_open_month(period)).alias("mtd"),
        credit_total(where=trend.in_prior_month(period)).alias("prior_month"),
        F.min("usage_date").alias("first_used"),
        F.max("usage_date").alias("last_used"),
    )
    status = when(col("mtd") == 0, "stopped").when(
        col("first_used") < period.prior_start, "resumed"
    )
    return by_name.filter((col("mtd") == 0) != (col("prior_month") == 0)).select(
        "account",
        "name",
        status.otherwise("new").alias("status"),
        "mtd",
        "prior_month",
        "first_used",
        "last_used",
    )


def renamed_entity_trend(
    spark: SparkSession, data_dir: DataDir, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each renamed warehouse's credit trend under its current name, including usage under previous names."""
    period = Period(as_of)
    metering = METERING.read(spark, data_dir, last=as_of).filter(
        col("entity_id").isNotNull()
    )
    name_history = metering.groupBy("account", "entity_id", "name").agg(
        F.min("start_time").alias("since"),
        F.max("start_time").alias("until"),
        *trend.month_sum_aggs("credits_used", period),
    )
    latest_name = F.max(when(col("name").isNotNull(), struct("until", "name", "since")))
    entities = name_history.groupBy("account", "entity_id").agg(
        latest_name["name"].alias("current_name"),
        latest_name["since"].alias("named_since"),
        count("name").alias("n_names"),
        F.max("until").cast("date").alias("last_date"),
        *trend.month_sum_merge_aggs(),
    )
    renamed = entities.filter(
        (col("n_names") > 1) & (col("last_date") >= period.prior_start)
    )
    return trend.with_metrics(renamed.drop("last_date"), period)


def mtd_running_curve(
    spark: SparkSession, data_dir: DataDir, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return current, prior-month and projected cumulative credits per account and day of the open month.

    The last day has the report's forecast and the full prior-month total, even if the prior month was longer.
    """
    period = Period(as_of)
    days_in_month = period.month_end.day
    day = least(dayofmonth("usage_date"), lit(days_in_month)).alias("day_of_month")
    amounts = struct(
        F.sum(when(trend.in_open_month(period), zeroifnull("credits_used"))).alias(
            "current"
        ),
        total("credits_used", trend.in_prior_month(period)).alias("prior"),
    )
    daily_totals = (
        METERING.read(spark, data_dir, period.prior_start, as_of)
        .groupBy("account", day)
        .agg(amounts.alias("cell"))
    )
    grid = complete_grid(
        daily_totals, ["account"], "day_of_month", range(1, days_in_month + 1), "cell"
    )

    running_window = Window.partitionBy("account").orderBy("day_of_month")
    cumulative = zeroifnull(F.sum("cell.current").over(running_window)).cast(CREDITS)
    n_days = greatest(count("cell.current").over(running_window), lit(1))
    days_ahead = greatest(col("day_of_month") - as_of.day, lit(0))
    return grid.select(
        "account",
        "day_of_month",
        when(days_ahead == 0, cumulative).alias("cumulative"),
        zeroifnull(F.sum("cell.prior").over(running_window))
        .cast(CREDITS)
        .alias("prior_cumulative"),
        Ratio.of(cumulative * (n_days + days_ahead), n_days)
        .double()
        .alias("projected"),
    )
