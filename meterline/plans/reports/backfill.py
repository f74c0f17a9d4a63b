"""Backfill of the account report over a date range, in a single pass over the sources."""

from __future__ import annotations

from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    dayofmonth,
    greatest,
    lit,
    pmod,
    when,
    zeroifnull,
)

from meterline.functions.dates import (
    day_bit,
    days_to_month_end,
    month_index,
    year_month,
)
from meterline.operators import report_lines, trend
from meterline.operators.partitioning import get_num_shuffle_partitions
from meterline.operators.pricing import LIST_PRICES, PriceList
from meterline.operators.report_lines import ACCOUNT_REPORT
from meterline.operators.series import forward_fill
from meterline.periods import Period, dates_between, month_number
from meterline.sources import files
from meterline.sources.catalog import BILLING, METERING, STORAGE, DataDir
from meterline.sources.output import OutputStore

DEFAULT_START_DATE = date(2023, 12, 1)
DEFAULT_END_DATE = date(2024, 3, 31)

_RESULT_SCHEMA = "as_of date, account string, name string, unit string, " + ", ".join(
    f"{n} double" for n in trend.METRIC_COLUMNS
)
_LINE_KEY = ("account", "kind")


def report_backfill(
    spark: SparkSession,
    data_dir: DataDir,
    first: date = DEFAULT_START_DATE,
    last: date = DEFAULT_END_DATE,
    output_dir: str | None = None,
    prices: PriceList = LIST_PRICES,
    backfill_id: str = "initial",
) -> DataFrame:
    """Rebuild the account report as of each date from ``first`` through ``last``.

    Dates are written to the ``account_report`` table one month at a time and checkpointed under ``backfill_id``.
    A restart with the same id skips completed dates; a new id rebuilds all dates.
    """
    if first > last:
        raise ValueError(f"The first date, {first}, is after the last, {last}")
    output = OutputStore(spark, output_dir)
    checkpoint_dir = f"{output.path(ACCOUNT_REPORT.table)}/_backfills/{backfill_id}"
    pending = sorted(
        set(dates_between(first, last)) - _read_completed_dates(spark, checkpoint_dir)
    )

    if pending:
        sums = _compute_sums_per_date(
            spark, data_dir, pending[0], pending[-1]
        ).withColumn("month", year_month("as_of"))
        # Stage in the shared directory, partitioned by month, so each month's write reads only its own partition.
        staged = OutputStore(spark, None).replace("backfill_sums", sums, "month")
        for month, month_dates in groupby(pending, key=month_number):
            dates = list(month_dates)
            _write_dates(output, staged.filter(col("month") == month), dates, prices)
            files.create_record(
                spark,
                f"{checkpoint_dir}/{dates[0]}",
                {"dates": [day.isoformat() for day in dates]},
            )

    stored = output.read(ACCOUNT_REPORT.table, _RESULT_SCHEMA).filter(
        col("as_of").between(first, last)
    )
    return stored.select("as_of", "account", "name", "unit", *trend.METRIC_COLUMNS)


def _read_completed_dates(spark: SparkSession, checkpoint_dir: str) -> set[date]:
    records = (
        files.read_record(spark, f"{checkpoint_dir}/{name}")
        for name in files.list_names(spark, checkpoint_dir)
    )
    return {date.fromisoformat(day) for record in records for day in record["dates"]}


def _compute_sums_per_date(
    spark: SparkSession, data_dir: DataDir, first: date, last: date
) -> DataFrame:
    """Compute month-to-date and prior-month sums and the price ``mark`` per report line and ``as_of`` date in range."""
    start = Period(first).prior_start
    events = report_lines.build_account_events(
        METERING.read(spark, data_dir, start, last),
        STORAGE.read(spark, data_dir, start, last),
        BILLING.read(spark, data_dir, last=last),
    )
    # Only the maximum mark is needed from older billing rows, so clamp their dates to the start date.
    daily = events.groupBy(
        *_LINE_KEY, greatest("usage_date", lit(start)).alias("as_of")
    ).agg(F.sum("amount").alias("amount"), F.max("mark").alias("mark"))
    priced = daily.withColumn(
        "mark", F.max("mark").over(Window.partitionBy(*_LINE_KEY).orderBy("as_of"))
    )
    filled = forward_fill(priced, _LINE_KEY, "as_of", through=lit(last)).withColumns(
        {
            "month": month_index("as_of"),
            "amount": when(col("as_of") == col("observed"), col("amount")),
        }
    )

    mtd_window = Window.partitionBy(*_LINE_KEY, "month").orderBy("as_of")
    prior_month_window = (
        Window.partitionBy(*_LINE_KEY).orderBy("month").rangeBetween(-1, -1)
    )
    sums = filled.select(
        *_LINE_KEY,
        "as_of",
        F.sum("amount").over(mtd_window).alias("mtd"),
        bit_or(when(col("amount").isNotNull(), day_bit("as_of")))
        .over(mtd_window)
        .alias("days"),
        F.sum("amount").over(prior_month_window).alias("prior_month"),
        "mark",
    )
    reportable = sums.filter(
        (col("as_of") >= first) & coalesce("mtd", "prior_month").isNotNull()
    )
    return reportable.withColumns(
        {name: zeroifnull(name) for name in ("mtd", "prior_month", "days")}
    )


def _write_dates(
    output: OutputStore, sums: DataFrame, dates: list[date], prices: PriceList
) -> None:
    # Give each date its own partitions, so each task writes few files and large dates are still written in parallel.
    n_partitions = get_num_shuffle_partitions(output.spark)
    partitions_per_date = max(n_partitions // len(dates), 1)
    partition_id = dayofmonth("as_of") * partitions_per_date + pmod(
        F.hash("account"), partitions_per_date
    )
    repartitioned = sums.filter(col("as_of").isin(dates)).repartitionById(
        n_partitions, partition_id % n_partitions
    )
    lines = report_lines.build_account_lines(
        repartitioned, days_to_month_end("as_of"), prices, keep=["as_of"]
    )
    output.replace_dates(
        ACCOUNT_REPORT.table, report_lines.with_double_metrics(lines), dates
    )
