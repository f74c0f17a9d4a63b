"""Arrival latency and missing-load checks for the usage sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    greatest,
    hour,
    least,
    lit,
    weekday,
    zeroifnull,
)

from meterline.functions.amounts import share_pct
from meterline.operators.joins import stack
from meterline.operators.series import complete_grid, fill_with_zeros, lower_median
from meterline.sources.catalog import USAGE_SOURCES, DataDir


def completeness_by_run_hour(
    spark: SparkSession, data_dir: DataDir, max_hours: int = 72
) -> DataFrame:
    """Return the cumulative percentage of each source's rows loaded by each hour after the usage date ends.

    Use this to schedule the daily run: hour 0 is midnight and hour 12 is noon the next day.
    """
    delay_hours = (datediff("loaded_at", "usage_date") - 1) * 24 + hour("loaded_at")
    first_available_hour = least(greatest(delay_hours + 1, lit(0)), lit(max_hours + 1))
    counts_df = _count_rows_by_source(
        spark, data_dir, first_available_hour.alias("run_hour")
    )

    source_window = Window.partitionBy("source")
    n_loaded = zeroifnull(F.sum("n_rows").over(source_window.orderBy("run_hour")))
    loaded_pct = share_pct(n_loaded, F.sum("n_rows").over(source_window))
    return (
        complete_grid(counts_df, ["source"], "run_hour", range(max_hours + 2), "n_rows")
        .select(
            "source",
            "run_hour",
            n_loaded.alias("n_loaded"),
            loaded_pct.alias("loaded_pct"),
        )
        .filter(col("run_hour") <= max_hours)
    )


def source_daily_volume(
    spark: SparkSession, data_dir: DataDir, thin_pct: int = 80, weeks: int = 3
) -> DataFrame:
    """Compare each source's daily row count with a baseline to detect missing loads that would be reported as savings.

    ``usual_rows`` is the median count for the same weekday within ``weeks`` weeks on either side. A date is flagged
    ``is_thin`` if its count is below ``thin_pct`` percent of that baseline.
    """
    daily_df = fill_with_zeros(
        _count_rows_by_source(spark, data_dir, col("usage_date")), ["source"], "n_rows"
    )
    weekday_window = (
        Window.partitionBy("source", weekday("usage_date"))
        .orderBy("usage_date")
        .rowsBetween(-weeks, weeks)
    )
    return (
        daily_df.withColumn("nearby", collect_list("n_rows").over(weekday_window))
        .select(
            "source", "usage_date", "n_rows", lower_median("nearby").alias("usual_rows")
        )
        .withColumn("is_thin", col("n_rows") * 100 < col("usual_rows") * thin_pct)
    )


def _count_rows_by_source(
    spark: SparkSession, data_dir: DataDir, group_key: Column
) -> DataFrame:
    """Count rows as ``n_rows`` per ``source`` and ``group_key``."""
    source_dfs = (
        source.read(spark, data_dir).withColumn("source", lit(label))
        for label, source in USAGE_SOURCES.items()
    )
    return (
        stack(*source_dfs).groupBy("source", group_key).agg(count("*").alias("n_rows"))
    )
