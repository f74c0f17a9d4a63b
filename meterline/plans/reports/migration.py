"""Migration support: reproduce the legacy tables and messages, and compare legacy metrics with the corrected ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, isnull, lit, trim, when

from meterline.functions.text import format_fixed_width
from meterline.operators import rendering, report_lines, trend
from meterline.operators.joins import join_lookup, stack
from meterline.operators.ordered import concat_lines_per_group
from meterline.operators.pricing import LIST_PRICES, PriceList
from meterline.operators.report_lines import REPORTS, STORAGE_NAME, with_kind
from meterline.periods import DEFAULT_AS_OF, Period
from meterline.plans.reports.as_written import (
    account_trend_as_written,
    name_trend_as_written,
    storage_trend_as_written,
)
from meterline.plans.reports.daily import build_priced_lines
from meterline.sources.catalog import BILLING, DataDir
from meterline.sources.output import OutputStore, date_partition

# The legacy number formats.
DOLLARS_FORMAT = "999,999.00"
GIGABYTES_FORMAT = "999,999,999.000"
CHANGE_FORMAT = "999,999.0"

_LINE_KEY = ("account", "kind", "name")


def report_tables_as_written(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    prices: PriceList = LIST_PRICES,
) -> DataFrame:
    """Build both legacy reports with metrics as fixed-width text, for comparison with archived copies.

    A value that overflows its format is printed as ``#`` signs, and a change without a baseline is null. Overwrites
    the as-of date partition of ``legacy_report_text``.
    """

    def format_amount(name: str) -> Column:
        gigabytes = when(
            col("kind") == "storage", format_fixed_width(col(name), GIGABYTES_FORMAT)
        )
        return gigabytes.otherwise(format_fixed_width(col(name), DOLLARS_FORMAT)).alias(
            name
        )

    change = concat(
        format_fixed_width(col("change_pct"), CHANGE_FORMAT), lit("%")
    ).alias("change")
    lines = report_lines.explode_by_report(
        _build_legacy_lines(spark, data_dir, as_of, prices)
    )
    formatted_df = lines.select(
        "report", *_LINE_KEY, *map(format_amount, trend.AMOUNT_COLUMNS), change
    )
    return OutputStore(spark, output_dir).replace(
        date_partition("legacy_report_text", as_of), formatted_df
    )


def messages_as_written(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    prices: PriceList = LIST_PRICES,
) -> DataFrame:
    """Render each account's legacy message in both formats.

    Lines are sorted descending by the forecast *string*, and keep its padding after the dollar sign. The legacy
    handler rejected the whole report if any line had a null name or change; ``message`` is null in that case.
    """
    formatted_df = report_tables_as_written(spark, data_dir, as_of, output_dir, prices)
    group_keys = ["account", "report"]
    lines = formatted_df.withColumn(
        "line",
        rendering.format_table_line(col("name"), col("forecast"), trim("change")),
    )
    message_bodies = concat_lines_per_group(
        lines, group_keys, ["forecast", "name", "kind"], "line", descending=True
    )
    invalid_counts = (
        formatted_df.filter(isnull("name") | isnull("change"))
        .groupBy(*group_keys)
        .agg(count("*").alias("n_faults"))
    )
    message = when(isnull("n_faults"), rendering.message(col("line")))
    return join_lookup(message_bodies, invalid_counts, group_keys).select(
        *group_keys, col("n_lines").alias("n_rows"), message.alias("message")
    )


def legacy_report_differences(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = DEFAULT_AS_OF,
    prices: PriceList = LIST_PRICES,
) -> DataFrame:
    """Compare legacy and corrected metrics for each report line. Metrics are null where a version lacks the line."""
    legacy_names = {name: f"legacy_{name}" for name in trend.METRIC_COLUMNS}
    legacy = _build_legacy_lines(spark, data_dir, as_of, prices).withColumnsRenamed(
        legacy_names
    )
    corrected = build_priced_lines(
        spark, data_dir, Period(as_of), REPORTS, prices
    ).select(*_LINE_KEY, *trend.metrics_as_doubles())
    agg_exprs = (
        F.max(name).alias(name)
        for metric in trend.METRIC_COLUMNS
        for name in (legacy_names[metric], metric)
    )
    return stack(legacy, corrected).groupBy(*_LINE_KEY).agg(*agg_exprs)


def _build_legacy_lines(
    spark: SparkSession, data_dir: DataDir, as_of: date, prices: PriceList
) -> DataFrame:
    """Build all four kinds of report line with legacy metrics. Only the billed total needed no correction."""
    period = Period(as_of)
    totals = report_lines.build_total_lines(
        BILLING.read(spark, data_dir, period.billing_start, as_of), period
    )
    compute = account_trend_as_written(spark, data_dir, as_of, prices).withColumn(
        "name", col("account")
    )
    storage = storage_trend_as_written(spark, data_dir, as_of).withColumn(
        "name", lit(STORAGE_NAME)
    )
    lines = stack(
        with_kind(compute, "compute"),
        with_kind(name_trend_as_written(spark, data_dir, as_of, prices), "name"),
        with_kind(storage, "storage"),
        report_lines.with_double_metrics(totals),
    )
    return lines.select(*_LINE_KEY, *trend.METRIC_COLUMNS)
