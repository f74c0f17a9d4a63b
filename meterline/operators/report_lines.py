"""Build report lines with ``account``, ``kind``, ``name``, ``unit`` and the ``exact`` metrics.

There are four kinds. A *compute* line covers all of an account's credits and a *name* line those of one warehouse
or service. A *storage* line sums the daily sizes of the account's databases, and a *total* line its billed amounts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    lit,
    when,
    zeroifnull,
)

from meterline.functions.amounts import BYTES_PER_GB, Ratio, total
from meterline.functions.text import format_amount, format_percent
from meterline.operators import trend
from meterline.operators.joins import stack
from meterline.operators.pricing import PriceList, price_rank_key
from meterline.periods import Period

# Display names of the storage and billed total lines.
STORAGE_NAME = "DATABASE_BYTES(GB)"
TOTAL_NAME = "Total Usage"


@dataclass(frozen=True)
class Report:
    """A report definition: its name and the line kinds it includes."""

    name: str
    kinds: tuple[str, ...]

    @property
    def table(self) -> str:
        return f"{self.name}_report"

    def pick(self, lines: DataFrame) -> DataFrame:
        return lines.filter(col("kind").isin(*self.kinds))


ACCOUNT_REPORT = Report("account", ("compute", "storage"))
NAME_REPORT = Report("name", ("total", "name", "storage"))
REPORTS = (ACCOUNT_REPORT, NAME_REPORT)


def with_kind(df: DataFrame, kind: str) -> DataFrame:
    return df.withColumn("kind", lit(kind))


def explode_by_report(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per ``report`` that includes it."""
    report_names = (
        when(col("kind").isin(*report.kinds), report.name) for report in REPORTS
    )
    return lines.withColumn("report", explode(array_compact(array(*report_names))))


def build_usage_lines(
    monthly_sums: DataFrame,
    remaining_days: Column | int,
    credit_unit: str = "USD",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build compute, name and storage lines from monthly sums tagged with their ``kind``.

    Storage sums are in bytes. Daily sizes are summed, so a storage line's metrics are in GB-days.
    """
    kind = col("kind")
    is_storage = kind == "storage"
    source_name = col("name") if "name" in monthly_sums.columns else lit(None)
    return monthly_sums.select(
        *keep,
        "account",
        kind,
        when(is_storage, STORAGE_NAME)
        .when(kind == "compute", col("account"))
        .otherwise(source_name)
        .alias("name"),
        when(is_storage, "GB").otherwise(credit_unit).alias("unit"),
        trend.build_exact_metrics(
            trend.mean_forecast(remaining_days),
            when(is_storage, BYTES_PER_GB).otherwise(1),
        ),
    )


def build_account_events(
    metering: DataFrame, storage: DataFrame, billing: DataFrame
) -> DataFrame:
    """Union the account report's inputs, so they can be aggregated by ``account`` and ``kind`` without a join.

    Every row has ``usage_date`` and ``loaded_at``. Usage rows have a non-null ``amount``, and billing rows have a
    price rank key in ``mark``.
    """

    def to_events(df: DataFrame, kind: str, value: Column) -> DataFrame:
        return with_kind(df.select("account", "usage_date", "loaded_at", value), kind)

    return stack(
        to_events(metering, "compute", zeroifnull("credits_used").alias("amount")),
        to_events(
            storage, "storage", zeroifnull("average_database_bytes").alias("amount")
        ),
        to_events(billing, "compute", price_rank_key().alias("mark")),
    )


def aggregate_account_events(
    events: DataFrame, period: Period, *keys: str
) -> DataFrame:
    """Aggregate :func:`build_account_events` output into monthly sums and the maximum ``mark``.

    Groups without usage are dropped. Also supports streaming DataFrames.
    """
    # A billing row's date is encoded in its rank key and must not count as a usage day.
    masked_events = events.withColumn(
        "usage_date", when(col("amount").isNotNull(), col("usage_date"))
    )
    monthly_sums = masked_events.groupBy(*keys, "account", "kind").agg(
        *trend.month_sum_aggs("amount", period),
        F.max("mark").alias("mark"),
        count("amount").alias("n_usage_rows"),
    )
    return monthly_sums.filter(col("n_usage_rows") > 0)


def build_account_lines(
    monthly_sums: DataFrame,
    remaining_days: Column | int,
    prices: PriceList,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the account report's lines from :func:`aggregate_account_events` output."""
    price = when(col("kind") == "compute", prices.at_mark(col("mark"))).otherwise(1)
    return build_usage_lines(
        trend.convert_credits_to_dollars(monthly_sums.withColumn("price", price)),
        remaining_days,
        keep=keep,
    )


def build_total_lines(billing: DataFrame, period: Period) -> DataFrame:
    """Build billed totals with a run-rate forecast. The change compares month to date with the rolling prior month."""
    billed_sums = (
        billing.groupBy("account")
        .agg(*trend.billed_sum_aggs(period))
        .withColumn("prior_month", col("prior_rolling"))
    )
    forecast = trend.run_rate_forecast(period.remaining_days)
    return _to_total_lines(
        billed_sums, trend.build_exact_metrics(forecast, compared=Ratio.of(col("mtd")))
    )


def build_plain_total_lines(billing: DataFrame) -> DataFrame:
    """Build total lines that use the full billed amount as both month to date and forecast, with no comparison."""
    billed_sums = billing.groupBy("account").agg(
        total("usage_in_currency").alias("mtd"), lit(None).alias("prior_month")
    )
    return _to_total_lines(billed_sums, trend.build_exact_metrics(Ratio.of(col("mtd"))))


def _to_total_lines(billed_sums: DataFrame, exact_metrics: Column) -> DataFrame:
    labels = {"kind": "total", "name": TOTAL_NAME, "unit": "USD"}
    return billed_sums.select(
        "account",
        *(lit(label).alias(column) for column, label in labels.items()),
        exact_metrics,
    )


def with_double_metrics(lines: DataFrame) -> DataFrame:
    """Convert lines to the report table schema: metrics as doubles for querying, plus ``exact`` for rendering."""
    return lines.select(
        *(column for column in lines.columns if column != "exact"),
        *trend.metrics_as_doubles(),
        "exact",
    )


def format_metrics_as_text(lines: DataFrame) -> DataFrame:
    """Format each line's metrics as human-readable text."""
    amounts = [
        format_amount(trend.get_exact_metric(name), col("unit")).alias(name)
        for name in trend.AMOUNT_COLUMNS
    ]
    change = format_percent(trend.get_exact_metric("change_pct")).alias("change")
    return lines.select("account", "kind", "name", *amounts, change)
