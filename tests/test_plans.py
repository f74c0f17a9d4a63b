"""Test the physical plan properties required to scale to large tables."""

import re

import pytest
from pyspark.sql.functions import col, count, lit, nullif

from meterline.jobs import JOBS
from meterline.operators.exports import get_latest_exports, parse_lines, upsert_hours
from meterline.operators.joins import prefilter_by_keys
from meterline.operators.pricing import LIST_PRICES
from meterline.operators.report_lines import ACCOUNT_REPORT, REPORTS
from meterline.operators.restatements import apply_changes, get_latest_changes
from meterline.periods import DEFAULT_AS_OF, Period
from meterline.plans.reports.daily import build_priced_lines
from meterline.session import configured
from meterline.sources.catalog import BILLING, EXPORTS, METERING, RESTATEMENTS
from meterline.statements import load_statement, statement_files
from tests.support.compare import assert_same_rows, run_sql
from tests.support.plans import (
    LARGE_DATA_SETTINGS,
    SKEWED_DATA_SETTINGS,
    assert_scalable,
    get_final_plan,
    run_with_large_data_settings,
)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in statement_files()]
)
def test_jobs_without_reference_query_have_scalable_plans(spark, awkward_dir, name):
    """Jobs with a reference query have their plans checked by the tests that compare them with that query."""
    _, plans = run_with_large_data_settings(spark, JOBS[name], awkward_dir)
    assert_scalable(plans)


def test_both_reports_share_one_metering_scan(spark, sample_dir):
    with configured(spark, LARGE_DATA_SETTINGS):
        plan = get_final_plan(
            build_priced_lines(
                spark, sample_dir, Period(DEFAULT_AS_OF), REPORTS, LIST_PRICES
            )
        )
    assert len(re.findall(r"FileScan parquet \[[^\]]*credits_used", plan)) == 1


@pytest.mark.parametrize(
    "name",
    [
        "monthly_usage",
        "top_cost_movers",
        "reconciled_name_forecast",
        "forecast_backtest",
        "approx_heavy_accounts",
    ],
)
def test_reused_aggregates_scan_source_once(spark, sample_dir, name):
    with configured(spark, LARGE_DATA_SETTINGS):
        assert get_final_plan(JOBS[name](spark, sample_dir)).count("FileScan") == 1


def test_account_report_shuffles_each_source_once(spark, sample_dir):
    with configured(spark, LARGE_DATA_SETTINGS):
        plan = get_final_plan(
            build_priced_lines(
                spark, sample_dir, Period(DEFAULT_AS_OF), [ACCOUNT_REPORT], LIST_PRICES
            )
        )
    assert plan.count("Exchange hashpartitioning") == 3


def test_backfill_prunes_staged_aggregate_partitions_by_month(spark, awkward_dir):
    _, plans = run_with_large_data_settings(spark, JOBS["report_backfill"], awkward_dir)
    assert re.findall(r"PartitionFilters: \[[^\]]*month#\d+ = (\d+)", plans) == [
        "202312",
        "202401",
        "202402",
        "202403",
    ]


def test_prefilter_keeps_all_matches_with_few_false_positives_without_shuffling_input(
    spark,
):
    df = spark.range(100_000).withColumn("key", nullif("id", lit(0)))
    with configured(spark, LARGE_DATA_SETTINGS):
        filtered_df = prefilter_by_keys(df, df.filter("id % 100 = 0"), ["key"])
        assert get_final_plan(filtered_df).count("Exchange hashpartitioning") == 1
    assert set(range(0, 100_000, 100)) <= {row.id for row in filtered_df.collect()}
    assert filtered_df.count() < 1020


def test_merge_candidates_match_reference_when_account_spans_many_tiles(
    spark, sample_dir
):
    candidates_df = JOBS["warehouse_merge_candidates"](
        spark, sample_dir, sets_per_tile=2
    )
    assert_same_rows(
        candidates_df, run_sql(load_statement("warehouse_merge_candidates"), sample_dir)
    )


def add_skewed_rows(df):
    template_row = df.select(*(col(name).cast("string") for name in df.columns)).first()
    literal_columns = (
        lit(template_row[name]).cast(dtype).alias(name) for name, dtype in df.dtypes
    )
    return df.union(
        df.sparkSession.range(0, 200_000, numPartitions=8).select(*literal_columns)
    )


def test_apply_changes_uses_skew_join_for_duplicate_charges(spark, awkward_dir):
    billing_df = add_skewed_rows(BILLING.read(spark, awkward_dir)).checkpoint()
    with configured(spark, SKEWED_DATA_SETTINGS):
        restated_df = apply_changes(
            billing_df, get_latest_changes(RESTATEMENTS.read(spark, awkward_dir))
        )
        assert "skew=true" in get_final_plan(restated_df.agg(count("*")))


def test_upsert_uses_skew_join_for_duplicate_hours(spark, awkward_dir):
    history_df = add_skewed_rows(METERING.read(spark, awkward_dir)).checkpoint()
    with configured(spark, SKEWED_DATA_SETTINGS):
        merged_df = upsert_hours(
            history_df,
            get_latest_exports(parse_lines(EXPORTS.read(spark, awkward_dir))),
            lit(None),
        )
        assert get_final_plan(merged_df.agg(count("entity_id"))).count("skew=true") == 2
