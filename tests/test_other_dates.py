"""Test invariants on as-of dates other than the one used by the DuckDB reference queries."""

from datetime import date

import pytest

from meterline.jobs import JOBS
from tests.support.compare import index_by_key, collect_rows

FORECAST_JOBS = [
    "name_report",
    "credit_report",
    "organization_billed_trend",
    "service_type_trend",
    "renamed_entity_trend",
    "top_accounts_by_forecast",
    "database_storage_trend",
    "reconciled_name_forecast",
    "weekday_forecast",
    "smoothed_forecast",
]


@pytest.mark.parametrize("name", FORECAST_JOBS)
def test_forecast_equals_mtd_on_last_day_of_month(spark, awkward_dir, name):
    rows = collect_rows(JOBS[name](spark, awkward_dir, as_of=date(2024, 1, 31)))
    assert any(row["mtd"] for row in rows)
    assert [row["forecast"] for row in rows] == pytest.approx(
        [float(row["mtd"]) for row in rows]
    )


@pytest.mark.parametrize(
    ("as_of", "last_day"), [(date(2024, 1, 1), 31), (date(2024, 2, 20), 29)]
)
def test_running_curve_matches_credit_report_at_month_end(
    spark, awkward_dir, as_of, last_day
):
    report = index_by_key(
        JOBS["credit_report"](spark, awkward_dir, as_of).filter("kind = 'compute'"),
        "account",
    )
    curve = index_by_key(
        JOBS["mtd_running_curve"](spark, awkward_dir, as_of).filter(
            f"day_of_month >= {last_day}"
        ),
        "account",
    )
    assert curve.keys() == report.keys()
    for account, month_end_row in curve.items():
        assert month_end_row["projected"] == pytest.approx(report[account]["forecast"])
        assert float(month_end_row["prior_cumulative"]) == pytest.approx(
            report[account]["prior_month"]
        )
