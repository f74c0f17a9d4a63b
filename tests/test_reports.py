"""Test daily report calculations on hand-written rows, and how the reports are persisted."""

from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from meterline.operators.pricing import PriceList
from meterline.operators.trend import AMOUNT_COLUMNS, METRIC_COLUMNS
from meterline.plans.reports.as_written import (
    account_trend_as_written,
    storage_trend_as_written,
)
from meterline.plans.reports.backfill import report_backfill
from meterline.plans.reports.daily import (
    account_report,
    credit_report,
    name_report,
    refresh_report_tables,
)
from meterline.plans.reports.migration import messages_as_written
from meterline.plans.reports.revisions import report_revisions
from meterline.sources.output import OutputStore
from tests.support.compare import assert_same_rows, index_by_key, collect_rows
from tests.support.faults import stopped_at
from tests.support.tables import make_billing_row, make_metering_row, make_storage_row

GB = 2**30


def approx_metrics(row):
    return pytest.approx([row[name] for name in METRIC_COLUMNS])


def test_forecast_uses_daily_mean_not_row_mean(spark, tables):
    data_dir = tables(
        make_metering_row("2024-02-10", 50),
        make_metering_row("2024-03-01 01:00", 1),
        make_metering_row("2024-03-01 02:00", 3),
        make_metering_row("2024-03-04", 6),
        make_metering_row("2024-03-16", 1000),
        make_storage_row("2024-02-29", 2 * GB),
        make_billing_row("2023-06-01"),
    )
    lines = index_by_key(account_report(spark, data_dir), "unit")
    assert approx_metrics(lines["USD"]) == [20, 180, 100, 80]
    assert approx_metrics(lines["GB"]) == [0, 0, 2, -100]


@pytest.mark.parametrize(
    ("as_of", "expected"),
    [
        (date(2023, 12, 31), [2, 2, 0, None]),
        (date(2024, 1, 1), [4, 124, 2, 6100]),
        (date(2024, 1, 31), [4, 4, 2, 100]),
        (date(2024, 3, 1), [16, 496, 8, 6100]),
    ],
)
def test_prior_month_at_month_and_year_boundaries(spark, tables, as_of, expected):
    credits_by_day = {
        "2023-12-31": 1,
        "2024-01-01": 2,
        "2024-02-29": 4,
        "2024-03-01": 8,
    }
    data_dir = tables(
        make_billing_row("2023-01-01"),
        *(make_metering_row(day, credits) for day, credits in credits_by_day.items()),
    )
    [line] = collect_rows(account_report(spark, data_dir, as_of))
    assert approx_metrics(line) == expected


def test_price_uses_max_service_level_on_latest_billing_date(spark, tables):
    levels = {
        "tie": ["Enterprise", "Standard"],
        "case": ["Standard", "standard"],
        "null": [None],
        "unbilled": [],
    }
    data_dir = tables(
        *(make_metering_row("2024-03-15", 1, account) for account in levels),
        *(
            make_billing_row("2024-03-10", 1, account, level)
            for account in levels
            for level in levels[account]
        ),
        make_billing_row("2024-03-09", 1, "null", "Standard"),
        make_billing_row("2024-03-16", 1, "unbilled", "Standard"),
    )
    costs = {
        row["account"]: row["mtd"]
        for row in collect_rows(account_report(spark, data_dir))
    }
    assert costs == {"tie": 2, "case": 3.7, "null": 3.7, "unbilled": 0}


def test_prices_scale_amounts_but_not_change_pct(spark, sample_dir):
    baseline, tripled = (
        index_by_key(
            account_report(spark, sample_dir, prices=PriceList(price, price)).filter(
                "unit = 'USD'"
            ),
            "account",
        )
        for price in (Decimal("1.01"), Decimal("3.03"))
    )
    for account, row in baseline.items():
        assert approx_metrics(tripled[account]) == [
            *(3 * row[name] for name in AMOUNT_COLUMNS),
            row["change_pct"],
        ]


def test_name_lines_sum_to_compute_line(spark, awkward_dir):
    name_totals = Counter()
    for row in collect_rows(name_report(spark, awkward_dir).filter("kind = 'name'")):
        name_totals[row["account"]] += row["mtd"]
    compute_totals = {
        row["account"]: row["mtd"]
        for row in collect_rows(
            account_report(spark, awkward_dir).filter("unit = 'USD'")
        )
    }
    assert dict(name_totals) == pytest.approx(compute_totals)


def test_run_overwrites_only_its_date_partition(spark, tables, out):
    data_dir = tables(
        make_metering_row("2024-03-01", 1), make_billing_row("2024-03-01")
    )
    for day in (14, 15):
        account_report(spark, data_dir, date(2024, 3, day), out)
    tables(make_metering_row("2024-03-02", 10))
    account_report(spark, data_dir, date(2024, 3, 15), out)
    stored_rows = index_by_key(spark.read.parquet(f"{out}/account_report"), "as_of")
    assert {as_of.day: row["mtd"] for as_of, row in stored_rows.items()} == {
        14: 2,
        15: 22,
    }


def test_empty_run_clears_its_date_partition(spark, awkward_dir, tables, out):
    assert not account_report(spark, awkward_dir, output_dir=out).isEmpty()
    assert account_report(spark, tables(), output_dir=out).isEmpty()


@pytest.mark.parametrize(
    ("job", "suffix"), [(refresh_report_tables, "text"), (credit_report, "credits")]
)
def test_rerun_after_failure_writes_both_tables_and_cleans_up(
    spark, awkward_dir, out, job, suffix
):
    with stopped_at(OutputStore, "replace", 2):
        job(spark, awkward_dir, output_dir=out)
    assert_same_rows(job(spark, awkward_dir, output_dir=out), job(spark, awkward_dir))
    assert {path.name for path in Path(out).iterdir()} == {
        f"account_report_{suffix}",
        f"name_report_{suffix}",
    }
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_backfill_matches_daily_runs_and_preserves_other_partitions(
    spark, awkward_dir, tmp_path
):
    daily_dir = str(tmp_path / "daily")
    backfill_dir = str(tmp_path / "backfilled")
    for as_of in (date(2024, 2, 29), date(2024, 3, 1), date(2024, 3, 15)):
        account_report(spark, awkward_dir, as_of, daily_dir)
    account_report(spark, awkward_dir, date(2024, 3, 15), backfill_dir)
    report_backfill(
        spark, awkward_dir, date(2024, 2, 29), date(2024, 3, 1), backfill_dir
    )
    assert_same_rows(
        *(
            spark.read.parquet(f"{output_dir}/account_report")
            for output_dir in (backfill_dir, daily_dir)
        )
    )


def test_backfill_preserves_completed_partitions_after_restart(spark, awkward_dir, out):
    date_range = (date(2023, 12, 30), date(2024, 1, 2))
    with stopped_at(OutputStore, "replace_dates", 2):
        report_backfill(spark, awkward_dir, *date_range, out)
    completed_files = set(Path(out).rglob("*.parquet"))
    assert {path.parent.name for path in completed_files} == {
        "as_of=2023-12-30",
        "as_of=2023-12-31",
    }

    assert_same_rows(
        report_backfill(spark, awkward_dir, *date_range, out),
        report_backfill(spark, awkward_dir, *date_range),
    )
    assert completed_files < set(Path(out).rglob("*.parquet"))


def test_backfill_with_new_id_rebuilds_completed_partitions(
    spark, awkward_dir, tables, out
):
    date_range = (date(2024, 3, 1), date(2024, 3, 2))
    report_backfill(spark, awkward_dir, *date_range, out)
    [row] = collect_rows(
        report_backfill(
            spark,
            tables(make_storage_row("2024-03-02", GB)),
            *date_range,
            out,
            backfill_id="corrected",
        )
    )
    assert (row["as_of"], row["mtd"]) == (date(2024, 3, 2), 1)


def test_legacy_account_row_compares_two_oldest_months_and_squares_price(spark, tables):
    data_dir = tables(
        make_metering_row("2023-01-05", 10),
        make_metering_row("2023-02-05", 15),
        make_metering_row("2024-03-05", 999),
        make_billing_row("2024-01-01"),
    )
    [row] = collect_rows(account_trend_as_written(spark, data_dir))
    assert (row["prior_key"], row["current_key"]) == (202301, 202302)
    assert approx_metrics(row) == [30, 30, 20, 50 * 2**2]


def test_legacy_storage_row_uses_current_month_as_prior_on_31st(spark, tables):
    data_dir = tables(
        make_storage_row("2024-02-10", 7 * GB), make_storage_row("2024-03-31", GB)
    )
    [row] = collect_rows(storage_trend_as_written(spark, data_dir, date(2024, 3, 31)))
    assert approx_metrics(row) == [1, 2, 1, 100]


def test_legacy_message_sorts_lexicographically_and_preserves_padding(spark, tables):
    data_dir = tables(
        *(make_metering_row(day, 500) for day in ("2024-01-31", "2024-02-29")),
        make_storage_row("2024-02-29", 5000 * GB),
        make_billing_row("2023-01-01"),
    )
    messages = index_by_key(messages_as_written(spark, data_dir), "report")
    assert messages["account"]["message"].split("\n")[2:-1] == [
        "A                   | $   1,000.00 | 0.0%",
        "DATABASE_BYTES(GB)  |        5,000.000 | 0.0%",
    ]


def test_sent_report_excludes_late_arriving_usage_and_prices(spark, tables):
    data_dir = tables(
        make_metering_row("2024-03-14", 1),
        make_metering_row("2024-03-15", 9, loaded_at="2024-03-16"),
        make_storage_row("2024-03-15", GB),
        make_billing_row("2024-03-01"),
        make_billing_row("2024-03-15", level="Premium"),
    )
    mtd = {
        row["unit"]: (row["sent_mtd"], row["final_mtd"])
        for row in collect_rows(report_revisions(spark, data_dir))
    }
    assert mtd == {"USD": (2, 37), "GB": (None, 1)}
