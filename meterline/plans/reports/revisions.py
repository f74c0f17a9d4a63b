"""Impact of late-arriving data on previously sent reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from meterline.functions.dates import timestamp_ntz_literal
from meterline.operators import report_lines, trend
from meterline.operators.pricing import LIST_PRICES, PriceList
from meterline.periods import DEFAULT_AS_OF, ONE_DAY, Period
from meterline.sources.catalog import BILLING, METERING, STORAGE, DataDir

_SENT, _FINAL = "sent", "final"


def report_revisions(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = DEFAULT_AS_OF,
    prices: PriceList = LIST_PRICES,
) -> DataFrame:
    """Compare the ``sent`` account report (rows loaded by midnight) with the ``final`` version (all rows).

    The sent metrics are null for a line whose usage all arrived late.
    """
    period = Period(as_of)
    events = report_lines.build_account_events(
        METERING.read(spark, data_dir, period.prior_start, as_of),
        STORAGE.read(spark, data_dir, period.prior_start, as_of),
        BILLING.read(spark, data_dir, last=as_of),
    )
    is_on_time = col("loaded_at") < timestamp_ntz_literal(as_of + ONE_DAY)
    versions = when(is_on_time, lit([_SENT, _FINAL])).otherwise(lit([_FINAL]))
    sums = report_lines.aggregate_account_events(
        events.withColumn("version", explode(versions)), period, "version"
    )
    lines = report_lines.build_account_lines(
        sums, period.remaining_days, prices, keep=["version"]
    )

    def pivot_metric(version: str, name: str) -> Column:
        return F.max(when(col("version") == version, col(name))).alias(
            f"{version}_{name}"
        )

    agg_exprs = (
        pivot_metric(version, name)
        for name in trend.METRIC_COLUMNS
        for version in (_SENT, _FINAL)
    )
    return (
        report_lines.with_double_metrics(lines)
        .groupBy("account", "unit")
        .agg(*agg_exprs)
    )
