"""Data quality checks for the sources: rule violations, freshness and late-arriving rows."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    inline,
    last_day,
    lit,
    struct,
    when,
    zeroifnull,
)

from meterline.functions.amounts import change_pct, credit_total, total
from meterline.functions.dates import hour_start, timestamp_ntz_literal, year_month
from meterline.operators.joins import stack
from meterline.operators.pricing import STANDARD_LEVEL
from meterline.periods import DEFAULT_AS_OF, ONE_DAY
from meterline.sources.catalog import METERING, USAGE_SOURCES, DataDir


def source_quality_checks(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the rows and accounts that fail each quality rule, per usage source.

    Raises ``SchemaMismatchError`` if a source's stored schema differs from its declared schema.
    """
    results = []
    for source_name, rules in _build_quality_rules().items():
        source = USAGE_SOURCES[source_name]
        source.verify(spark, data_dir)
        dedup_columns = [column for column in source.columns if column != "loaded_at"]
        distinct_rows = (
            source.read(spark, data_dir)
            .groupBy(*dedup_columns)
            .agg(F.count("*").alias("n_copies"))
        )
        results.append(
            _count_failures(distinct_rows, rules).select(
                lit(source_name).alias("source"), "*"
            )
        )
    return stack(*results)


def source_freshness(
    spark: SparkSession, data_dir: DataDir, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Measure the data lag at the time of the midnight report and count late-arriving rows, per account and source."""
    usage_date = col("usage_date")
    is_loaded = col("loaded_at") < timestamp_ntz_literal(as_of + ONE_DAY)
    source_stats = [
        source.read(spark, data_dir, last=as_of)
        .groupBy("account")
        .agg(
            struct(
                F.max(when(is_loaded, usage_date)).alias("last_known_date"),
                count_if(~is_loaded).alias("n_pending"),
                F.min(when(~is_loaded, usage_date)).alias("oldest_pending_date"),
            ).alias(source_name)
        )
        for source_name, source in USAGE_SOURCES.items()
    ]
    accounts = (
        stack(*source_stats)
        .groupBy("account")
        .agg(*(F.max(source_name).alias(source_name) for source_name in USAGE_SOURCES))
    )
    freshness_structs = (
        struct(
            lit(source_name).alias("source"),
            col(f"{source_name}.last_known_date").alias("last_known_date"),
            datediff(lit(as_of), f"{source_name}.last_known_date").alias("days_behind"),
            zeroifnull(f"{source_name}.n_pending").alias("n_pending"),
            col(f"{source_name}.oldest_pending_date").alias("oldest_pending_date"),
        )
        for source_name in USAGE_SOURCES
    )
    return accounts.select("account", inline(array(*freshness_structs)))


def late_row_revisions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the change in credits after month close and the latest load timestamp, per account and month."""
    is_late = col("loaded_at").cast("date") > last_day("usage_date")
    credits_at_close = credit_total(where=~is_late)
    credits_final = credit_total()
    by_month = METERING.read(spark, data_dir).groupBy(
        "account", year_month("usage_date").alias("month")
    )
    return by_month.agg(
        credits_at_close.alias("credits_at_close"),
        credits_final.alias("credits_final"),
        count_if(is_late).alias("n_late"),
        change_pct(credits_final, credits_at_close).alias("revision_pct"),
        F.max("loaded_at").alias("settled_at"),
    )


def _build_quality_rules() -> dict[str, dict[str, Column]]:
    """Return the row-level failure conditions by source and rule. Every source is also checked for duplicates."""
    credits = col("credits_used")
    size = col("average_database_bytes")
    level = col("service_level")
    return {
        "metering": {
            "null_amount": credits.isNull(),
            "negative_amount": credits < 0,
            "sum_mismatch": credits
            != col("credits_used_compute") + col("credits_used_cloud_services"),
            "off_hour": col("start_time") != hour_start(col("start_time")),
            "unnamed": col("name").isNull() | (col("name") == ""),
        },
        "storage": {"null_amount": size.isNull(), "negative_amount": size < 0},
        "billing": {
            "null_amount": col("usage_in_currency").isNull(),
            "odd_level": level.isNull()
            | (
                (level != STANDARD_LEVEL)
                & level.rlike(rf"(?i)\A *{STANDARD_LEVEL} *\z")
            ),
        },
    }


def _count_failures(distinct_rows: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count failing rows and accounts per rule. Pre-aggregating by account avoids a distinct count for each rule."""
    n_copies = col("n_copies")
    failure_counts = {
        "repeated": total(n_copies - 1),
        **{rule: total(n_copies, is_invalid) for rule, is_invalid in rules.items()},
    }
    account_counts = distinct_rows.groupBy("account").agg(
        total(n_copies).alias("n_rows"),
        *(count.alias(rule) for rule, count in failure_counts.items()),
    )
    results = (
        struct(
            lit(rule).alias("rule"),
            total("n_rows").alias("n_rows"),
            total(rule).alias("n_failed"),
            count_if(col(rule) > 0).alias("n_accounts"),
        )
        for rule in failure_counts
    )
    return account_counts.agg(array(*results).alias("results")).select(
        inline("results")
    )
