"""Database size time series. Rows are deduplicated by database and date, keeping the most recently loaded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    greatest,
    lag,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from meterline.functions.amounts import bytes_to_gb, safe_divide, total
from meterline.operators.fitting import fit_lad_line
from meterline.operators.partitioning import repartition_by_keys
from meterline.operators.series import forward_fill, get_daily_database_sizes
from meterline.periods import DEFAULT_AS_OF, Period
from meterline.sources.catalog import STORAGE, DataDir

_DATABASE_KEY = ("account", "database_id")


def storage_daily_filled(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Forward-fill each database's daily size between its first and last readings, so gaps don't look like savings.

    ``days_stale`` is the age of the reading used for each date.
    """
    previous_bytes = lag("bytes").over(
        Window.partitionBy(*_DATABASE_KEY).orderBy("usage_date")
    )
    readings = get_daily_database_sizes(STORAGE.read(spark, data_dir)).withColumn(
        "step", col("bytes") - previous_bytes
    )
    days_stale = datediff("usage_date", "observed")
    return forward_fill(readings, _DATABASE_KEY).select(
        *_DATABASE_KEY,
        "usage_date",
        "bytes",
        days_stale.alias("days_stale"),
        when(days_stale == 0, col("step"))
        .otherwise(0)
        .cast("decimal(38,2)")
        .alias("growth_bytes"),
    )


def storage_size_forecast(
    spark: SparkSession, data_dir: DataDir, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate each account's daily growth and month-end size by least-squares regression over the last 30 days."""
    period = Period(as_of)
    sizes = get_daily_database_sizes(
        STORAGE.read(spark, data_dir, period.run_rate_start, as_of)
    )
    daily_totals = sizes.groupBy("account", "usage_date").agg(
        total("bytes").alias("bytes")
    )

    # x is the day offset from month end, so the intercept is the month-end size. The sums are exact decimals,
    # so constant sizes give a slope of exactly 0.
    x = datediff("usage_date", lit(period.month_end))
    y = col("bytes")
    n = count("*")
    denominator = n * F.sum(x * x) - F.sum(x) * F.sum(x)
    slope = coalesce(
        safe_divide(n * F.sum(x * y) - F.sum(x) * F.sum(y), denominator), lit(0.0)
    )
    intercept = coalesce(
        safe_divide(F.sum(y) * F.sum(x * x) - F.sum(x) * F.sum(x * y), denominator),
        F.sum(y).cast("double"),
    )
    return daily_totals.groupBy("account").agg(
        n.cast("int").alias("n_days"),
        bytes_to_gb(max_by(y, "usage_date")).alias("latest_gb"),
        bytes_to_gb(slope).alias("gb_per_day"),
        greatest(bytes_to_gb(intercept), lit(0.0)).alias("month_end_gb"),
    )


def robust_database_growth(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate long-term growth per database by least absolute deviations, which is robust to one-day spikes.

    ``fitted_gb`` is the fitted value on the last date and ``abs_error_gb`` is the sum of absolute residuals.
    """
    point = struct("usage_date", bytes_to_gb(col("bytes")).alias("gb"))
    series = (
        repartition_by_keys(
            get_daily_database_sizes(STORAGE.read(spark, data_dir)), *_DATABASE_KEY
        )
        .groupBy(*_DATABASE_KEY)
        .agg(
            F.max("usage_date").alias("last_date"),
            sort_array(collect_list(point)).alias("points"),
        )
    )
    day_offsets = transform("points.usage_date", lambda day: datediff(day, "last_date"))
    return series.withColumn(
        "line", fit_lad_line(day_offsets, col("points.gb"))
    ).select(
        *_DATABASE_KEY,
        size("points").alias("n_days"),
        "last_date",
        col("line.intercept").alias("fitted_gb"),
        col("line.slope").alias("gb_per_day"),
        col("line.error").alias("abs_error_gb"),
    )
