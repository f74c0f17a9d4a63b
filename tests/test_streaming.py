"""Check that streaming results are independent of micro-batch boundaries and restart points."""

import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name

from meterline.jobs import JOBS
from meterline.operators import joins
from meterline.session import configured
from meterline.sources import files
from meterline.sources.keyed_table import KeyedTable
from meterline.statements import load_statement
from meterline.streaming.alerts import stream_prior_month_alerts
from meterline.streaming.redelivery import stream_daily_credits
from meterline.streaming.restatements import stream_restated_spend
from meterline.streaming.runner import TriggerConfig
from meterline.streaming.sessions import stream_activity_sessions
from meterline.streaming.totals import stream_account_report
from tests.support.awkward import generate_edge_case_rows
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.faults import stopped_at, unreadable
from tests.support.plans import LARGE_DATA_SETTINGS
from tests.support.tables import (
    make_restatement_row,
    make_billing_row,
    make_metering_row,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_result_is_unaffected_by_batching_restarts_and_replays(
    spark, tables, out, name
):
    rows = generate_edge_case_rows(seed=2)
    data_dir = tables(*rows[0::3])

    def run_job():
        return JOBS[name](
            spark,
            data_dir,
            output_dir=out,
            cadence=TriggerConfig(max_files_per_batch=1),
        )

    run_job()
    tables(*rows[1::3])
    tables(*rows[2::3])
    with stopped_at(files, "create_record", 1):
        run_job()
    with stopped_at(files, "create_record", 1, after=True):
        run_job()
    assert_same_rows(run_job(), run_sql(load_statement(name), data_dir))
    assert not spark.streams.active


def test_new_service_level_reprices_earlier_metering(spark, tables, out):
    costs = []
    for row in (
        make_metering_row("2024-03-01", 10),
        make_billing_row("2024-03-01"),
        make_billing_row("2024-03-02", level="Premium"),
    ):
        stream_account_report(spark, tables(row), output_dir=out)
        report_df = KeyedTable.current_rows(
            spark, f"{out}/live_account_report/as_of=2024-03-15"
        )
        costs += [report_row.mtd for report_row in report_df.collect()]
    assert costs == [0, 20, 37]


def test_deduplicates_redelivered_rows_across_runs(spark, tables, out):
    stream_daily_credits(spark, tables(make_metering_row("2023-01-01", 1)), out)
    duplicate, revised = (
        make_metering_row("2023-01-01", credits, loaded_at="2024-03-01")
        for credits in (1, 2)
    )
    [daily_total] = collect_rows(
        stream_daily_credits(spark, tables(duplicate, revised), out)
    )
    assert (daily_total["n_rows"], daily_total["credits"]) == (2, 3)


def test_unique_rows_are_written_without_shuffle(spark, tables, out):
    hourly_rows = [
        make_metering_row(f"2024-03-01 {hour:02d}:00", 1) for hour in range(24)
    ]
    with configured(spark, LARGE_DATA_SETTINGS):
        [daily_total] = collect_rows(
            stream_daily_credits(spark, tables(*hourly_rows, hourly_rows[0]), out)
        )
    assert (daily_total["n_rows"], daily_total["credits"]) == (24, 24)
    rows_per_file_df = (
        spark.read.parquet(f"{out}/seen_rows").groupBy(input_file_name()).count()
    )
    assert sorted(row["count"] for row in rows_per_file_df.collect()) == [1, 23]


def test_hash_and_filter_bit_collisions_do_not_drop_distinct_rows(
    spark, tables, out, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    rows = [make_metering_row("2024-03-01", 1, entity_id=i) for i in range(200)]
    # Spark's hash functions skip nulls, so these two rows collide.
    colliding_rows = [
        make_metering_row("2024-03-01", 1, name=name, service_type=service_type)
        for name, service_type in (("X", None), (None, "X"))
    ]
    tables(
        *rows,
        *colliding_rows,
        make_metering_row("2024-03-01", 1, entity_id=199, credits_used=8),
    )
    [daily_total] = collect_rows(stream_daily_credits(spark, tables(*rows[:40]), out))
    assert (daily_total["n_rows"], daily_total["credits"]) == (203, 210)


def test_ingests_file_with_old_modification_time(spark, tables, out):
    stream_daily_credits(spark, tables(make_metering_row("2024-03-01", 1)), out)
    data_dir = tables(make_metering_row("2024-03-02", 1))
    old_mtime = datetime(2020, 1, 1).timestamp()
    os.utime(
        max(Path(data_dir, "metering_history.parquet").iterdir()),
        (old_mtime, old_mtime),
    )
    assert stream_daily_credits(spark, data_dir, out).count() == 2


def test_late_row_merges_sessions_across_month_boundary(spark, tables, out):
    data_dir = tables(
        make_metering_row("2024-02-29 22:30", 1),
        make_metering_row("2024-03-01 00:30", 2),
    )
    assert stream_activity_sessions(spark, data_dir, out).count() == 2
    [session] = stream_activity_sessions(
        spark, tables(make_metering_row("2024-02-29 23:30", 4)), out
    ).collect()
    assert session[2:] == (
        datetime(2024, 2, 29, 22, 30),
        datetime(2024, 3, 1, 1, 30),
        3,
        7,
    )


def test_late_prior_month_rows_update_and_retract_alert(spark, tables, out):
    def ingest_and_get_alert_days(*rows):
        return [
            row.crossed_at.day
            for row in stream_prior_month_alerts(spark, tables(*rows), out).collect()
        ]

    assert ingest_and_get_alert_days(
        make_metering_row("2023-12-05", 5),
        make_metering_row("2024-01-10", 6),
        make_metering_row("2024-01-20", 6),
    ) == [10]
    assert ingest_and_get_alert_days(make_metering_row("2023-12-06", 1)) == [20]
    assert ingest_and_get_alert_days(make_metering_row("2023-12-07", 6)) == []


def test_out_of_order_change_does_not_undo_delete(spark, tables, out):
    billing_row = make_billing_row("2024-01-10", 100)
    stream_restated_spend(
        spark,
        tables(
            billing_row,
            make_billing_row("2024-01-11", 1),
            make_restatement_row(9, billing_row, is_deleted=True),
        ),
        out,
    )
    [monthly_total] = collect_rows(
        stream_restated_spend(
            spark,
            tables(make_restatement_row(3, make_billing_row("2024-01-10", 70))),
            out,
        )
    )
    assert (
        monthly_total["original_spend"],
        monthly_total["restated_spend"],
        monthly_total["n_changed"],
    ) == (101, 1, 1)


@pytest.mark.parametrize(
    "name",
    [
        "stream_daily_credits",
        "stream_prior_month_alerts",
        "stream_restated_spend",
        "incremental_daily_rollup",
    ],
)
def test_very_late_row_does_not_rescan_processed_input_or_unaffected_months(
    spark, tables, out, name
):
    def make_usage_rows(*days):
        return [
            row
            for day in days
            for row in (
                make_metering_row(day, 1, name=str(days)),
                make_billing_row(day),
            )
        ]

    data_dir = tables(*make_usage_rows("2023-01-02", "2023-07-01", "2024-03-30"))
    JOBS[name](spark, data_dir, output_dir=out)
    blocked_paths = [
        *Path(data_dir).glob("*/*.parquet"),
        *Path(out).rglob("usage_month=202307/*.parquet"),
    ]
    assert any(out in str(path) for path in blocked_paths)
    tables(
        *make_usage_rows("2023-01-02", "2024-03-30"),
        make_restatement_row(1, make_billing_row("2023-01-02", 5)),
    )
    with unreadable(blocked_paths):
        result_df = JOBS[name](spark, data_dir, output_dir=out)
    assert_same_rows(result_df, run_sql(load_statement(name), data_dir))
