"""Diagnostics for undelivered messages. The handler only returns a status code, and skipped accounts aren't notified."""

from __future__ import annotations

import operator
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    when,
)

from meterline.operators import handler, report_lines
from meterline.operators.joins import join_lookup
from meterline.operators.pricing import LIST_PRICES
from meterline.operators.report_lines import REPORTS
from meterline.periods import DEFAULT_AS_OF, ONE_DAY, Period, month_end, month_start
from meterline.plans.reports.daily import build_priced_lines
from meterline.sources.catalog import REQUESTS, SETTINGS, DataDir

DEFAULT_START_DATE = month_start(DEFAULT_AS_OF)
DEFAULT_END_DATE = month_end(DEFAULT_AS_OF)


def missed_report_days(
    spark: SparkSession,
    data_dir: DataDir,
    first: date = DEFAULT_START_DATE,
    last: date = DEFAULT_END_DATE,
) -> DataFrame:
    """Find gaps of consecutive dates on which an installed account sent no requests.

    Only dates from ``first`` through ``last`` are checked. A gap is ``ongoing`` if it extends to ``last``.
    """
    request_dates = (
        REQUESTS.read(spark, data_dir, first, last)
        .groupBy("account")
        .agg(collect_set("usage_date").alias("seen"))
    )
    installed = SETTINGS.read(spark, data_dir).filter(col("installed_on") <= last)
    start = greatest("installed_on", lit(first))
    # Add a sentinel date on each side of the expected range so that every gap lies between two dates.
    padded_dates = concat(
        array(date_sub(start, 1), lit(last + ONE_DAY)), coalesce("seen", array())
    )
    dates = installed.join(request_dates, "account", "left").withColumn(
        "day", explode(padded_dates)
    )
    gaps = dates.filter(col("day") >= date_sub(start, 1)).select(
        "account",
        date_add("day", 1).alias("first_date"),
        date_sub(
            lead("day").over(Window.partitionBy("account").orderBy("day")), 1
        ).alias("last_date"),
    )
    return gaps.filter(col("first_date") <= col("last_date")).withColumns(
        {
            "n_days": datediff("last_date", "first_date") + 1,
            "ongoing": col("last_date") == last,
        }
    )


def request_failure_reasons(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count requests that failed with status 400 per account and ``reason``, with their first and last timestamps.

    The reason is the first failed check: ``not_an_object``, ``no_data`` or ``bad_row`` for the body, then
    ``no_settings``, ``no_slack_address`` or ``no_teams_address``.
    """
    # Aggregate requests before joining to settings, so the join input has at most four rows per account.
    request_counts = (
        handler.parse_requests(REQUESTS.read(spark, data_dir))
        .groupBy("account", "fault")
        .agg(
            count("*").alias("n_requests"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    reason = coalesce(
        "fault",
        when(col("installed_on").isNull(), "no_settings"),
        *(
            when(~col(f"has_{channel}"), f"no_{channel}_address")
            for channel in handler.CHANNELS
        ),
    )
    return (
        join_lookup(
            request_counts,
            handler.with_channel_flags(SETTINGS.read(spark, data_dir)),
            ["account"],
        )
        .select(
            "account",
            reason.alias("reason"),
            "n_requests",
            "first_received_at",
            "last_received_at",
        )
        .filter(col("reason").isNotNull())
    )


def unserved_accounts(
    spark: SparkSession, data_dir: DataDir, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the accounts that have a report or settings but for which the daily run queues no message.

    The ``reason`` is the first of ``no_settings``, ``not_installed``, ``unknown_format``, ``no_address`` and
    ``nothing_to_report`` that applies.
    """
    lines = report_lines.explode_by_report(
        build_priced_lines(spark, data_dir, Period(as_of), REPORTS, LIST_PRICES)
    )
    available_reports = lines.groupBy("account").agg(
        collect_set("report").alias("reports")
    )
    settings = handler.with_channel_flags(SETTINGS.read(spark, data_dir))
    requirements = {
        "no_settings": col("installed_on").isNotNull(),
        "not_installed": col("installed_on") <= as_of,
        "unknown_format": col("report_format").isin(
            [report.name for report in REPORTS]
        ),
        "no_address": reduce(
            operator.or_, (col(f"has_{channel}") for channel in handler.CHANNELS)
        ),
        "nothing_to_report": array_contains("reports", col("report_format")),
    }
    reason = coalesce(
        *(when(~is_met.eqNullSafe(True), name) for name, is_met in requirements.items())
    )
    accounts = available_reports.join(settings, "account", "full").select(
        "account", reason.alias("reason")
    )
    return accounts.filter(col("reason").isNotNull())
