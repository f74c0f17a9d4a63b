"""Daily account and name reports. The account report has one compute line per account; the name report breaks it down."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterline.operators import report_lines, trend
from meterline.operators.joins import stack
from meterline.operators.partitioning import repartition_by_keys
from meterline.operators.pricing import LIST_PRICES, PriceList, with_price
from meterline.operators.report_lines import (
    ACCOUNT_REPORT,
    NAME_REPORT,
    REPORTS,
    Report,
    with_kind,
)
from meterline.periods import DEFAULT_AS_OF, Period
from meterline.sources.catalog import BILLING, METERING, STORAGE, DataDir
from meterline.sources.output import OutputStore, date_partition
from meterline.sources.workspace import cached


def account_report(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    prices: PriceList = LIST_PRICES,
) -> DataFrame:
    """Report compute cost and storage per account: month to date, forecast, prior month and change.

    An account gets a line for each source in which it has rows in either month. Credits are priced at its latest
    service level. Overwrites the as-of date partition of ``account_report``.
    """
    report_dfs = refresh_reports(
        OutputStore(spark, output_dir), data_dir, as_of, [ACCOUNT_REPORT], prices
    )
    return report_dfs[ACCOUNT_REPORT].drop("kind", "exact")


def name_report(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    prices: PriceList = LIST_PRICES,
) -> DataFrame:
    """Report each account's billed total, cost per warehouse or service, and storage.

    Overwrites the as-of date partition of ``name_report``.
    """
    report_dfs = refresh_reports(
        OutputStore(spark, output_dir), data_dir, as_of, [NAME_REPORT], prices
    )
    return report_dfs[NAME_REPORT].drop("exact")


def refresh_report_tables(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    prices: PriceList = LIST_PRICES,
) -> DataFrame:
    """Rebuild both reports in one run and write them with metrics formatted as human-readable text.

    Overwrites the as-of date partitions of ``account_report_text`` and ``name_report_text`` and returns their rows.
    """
    formatted_df = report_lines.format_metrics_as_text(
        build_priced_lines(spark, data_dir, Period(as_of), REPORTS, prices)
    )
    report_dfs = _replace_reports(
        OutputStore(spark, output_dir), formatted_df, as_of, REPORTS, "_text"
    )
    return stack(
        *(
            df.select(lit(report.name).alias("report"), "*")
            for report, df in report_dfs.items()
        )
    )


def credit_report(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Build both reports in credits rather than dollars, for accounts whose price is unknown or irrelevant.

    The total is the amount billed in the trailing month. Overwrites the as-of date partitions of
    ``account_report_credits`` and ``name_report_credits``; their shared storage lines are returned once.
    """
    period = Period(as_of)
    sums = stack(
        _aggregate_credits(spark, data_dir, period, REPORTS),
        _aggregate_storage(spark, data_dir, period),
    )
    lines = stack(
        report_lines.build_usage_lines(
            sums, period.remaining_days, credit_unit="credits"
        ),
        report_lines.build_plain_total_lines(
            BILLING.read(spark, data_dir, period.trailing_month_start, as_of)
        ),
    )
    output_df = report_lines.with_double_metrics(lines).drop("exact")
    report_dfs = _replace_reports(
        OutputStore(spark, output_dir), output_df, as_of, REPORTS, "_credits"
    )
    return stack(
        report_dfs[ACCOUNT_REPORT].filter(col("kind") == "compute"),
        report_dfs[NAME_REPORT],
    )


def refresh_reports(
    output: OutputStore,
    data_dir: DataDir,
    as_of: date,
    reports: Sequence[Report],
    prices: PriceList,
) -> dict[Report, DataFrame]:
    """Rebuild ``reports`` for one as-of date and return their stored lines."""
    lines = build_priced_lines(output.spark, data_dir, Period(as_of), reports, prices)
    return _replace_reports(
        output, report_lines.with_double_metrics(lines), as_of, reports
    )


def build_priced_lines(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period,
    reports: Sequence[Report],
    prices: PriceList,
) -> DataFrame:
    """Build the priced lines for ``reports``, without duplicating lines they share."""
    credit_sums = _aggregate_credits(spark, data_dir, period, reports)
    billing = BILLING.read(spark, data_dir, last=period.as_of)
    costs = trend.convert_credits_to_dollars(
        with_price(
            credit_sums, billing, prices, one_per_account=NAME_REPORT not in reports
        )
    )
    lines = report_lines.build_usage_lines(
        stack(costs, _aggregate_storage(spark, data_dir, period)), period.remaining_days
    )
    if NAME_REPORT not in reports:
        return lines
    recent_billing = BILLING.read(spark, data_dir, period.billing_start, period.as_of)
    return stack(lines, report_lines.build_total_lines(recent_billing, period))


def _aggregate_credits(
    spark: SparkSession, data_dir: DataDir, period: Period, reports: Sequence[Report]
) -> DataFrame:
    """Aggregate monthly credits for the compute and name lines in ``reports``, scanning metering once."""
    metering = METERING.read(spark, data_dir, period.prior_start, period.as_of)
    agg_exprs = trend.month_sum_aggs("credits_used", period)
    if NAME_REPORT not in reports:
        return with_kind(metering.groupBy("account").agg(*agg_exprs), "compute")
    by_name = with_kind(metering.groupBy("account", "name").agg(*agg_exprs), "name")
    if ACCOUNT_REPORT not in reports:
        return by_name
    return stack(
        by_name,
        with_kind(
            by_name.groupBy("account").agg(*trend.month_sum_merge_aggs()), "compute"
        ),
    )


def _aggregate_storage(
    spark: SparkSession, data_dir: DataDir, period: Period
) -> DataFrame:
    storage = STORAGE.read(spark, data_dir, period.prior_start, period.as_of)
    return with_kind(
        storage.groupBy("account").agg(
            *trend.month_sum_aggs("average_database_bytes", period)
        ),
        "storage",
    )


def _replace_reports(
    output: OutputStore,
    df: DataFrame,
    as_of: date,
    reports: Sequence[Report],
    suffix: str = "",
) -> dict[Report, DataFrame]:
    """Overwrite each report's as-of date partition with its subset of ``df``, computing ``df`` only once."""
    # Repartition first: caching preserves the partitions of every union input, and each would become an output file.
    with (
        cached(repartition_by_keys(df, "account", "name"))
        if len(reports) > 1
        else nullcontext(df)
    ) as lines:
        return {
            report: output.replace(
                date_partition(report.table + suffix, as_of), report.pick(lines)
            )
            for report in reports
        }
