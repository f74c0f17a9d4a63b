"""Test each job against hand-computed results on small inputs that cover a tie, a null or a boundary.

The as-of date is 2024-03-15, so 16 days of March remain. Rows are compared in sorted order, nulls first.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from meterline.jobs import JOBS
from meterline.operators.rendering import DIVIDER, FOOTNOTE, HEADER
from meterline.session import configured
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    make_request_body,
    make_restatement_row,
    make_billing_row,
    make_export_row,
    make_metering_row,
    make_request_row,
    make_settings_row,
    make_storage_row,
)

GB = 2**30
ZERO_BILLING_ROW = make_billing_row("2023-01-01", 0)


@pytest.fixture
def check(spark, tables):
    """Return a helper that runs a job and checks its output. Give expected dates as strings and decimals as numbers."""

    def normalize_value(value):
        if isinstance(value, date):
            return (
                value.isoformat(" ", "minutes")
                if isinstance(value, datetime)
                else value.isoformat()
            )
        return (
            float(value)
            if isinstance(value, (int, Decimal)) and not isinstance(value, bool)
            else value
        )

    def assert_job_output(job_name, rows, expected, where="true"):
        with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
            actual = JOBS[job_name](spark, tables(*rows)).filter(where).collect()
        assert_same_rows(
            *(
                [dict(enumerate(map(normalize_value, row))) for row in result]
                for result in (actual, expected)
            )
        )

    return assert_job_output


def make_expected_message(*names):
    return "\n".join(
        [
            HEADER,
            DIVIDER,
            *(f"{name:19} | $1           | 0%" for name in names),
            FOOTNOTE,
        ]
    )


def make_single_row_body(name):
    return make_request_body((name, "1", "0%"))


class TestReports:
    def test_text_tables_round_half_away_from_zero(self, check):
        rows = [
            make_metering_row("2024-02-01", 500),
            make_metering_row("2024-03-01", "0.0025"),
            make_storage_row("2024-03-01", GB / 16),
            ZERO_BILLING_ROW,
        ]
        expected = [
            ("account", "A", "compute", "A", "0.01", "0.09", "1,000.00", "-100.0%"),
            (
                "account",
                "A",
                "storage",
                "DATABASE_BYTES(GB)",
                "0.063",
                "1.063",
                "0.000",
                "n/a",
            ),
        ]
        check("refresh_report_tables", rows, expected, "report = 'account'")

    def test_credit_report_totals_trailing_month(self, check):
        rows = [
            make_metering_row("2024-02-29", 17, name=None),
            make_metering_row("2024-03-15", 2, name=None),
        ]
        rows += [
            make_billing_row("2024-02-15", 100),
            make_billing_row("2024-02-16", 5),
            make_billing_row("2024-03-16", 100),
        ]
        expected = [
            ("A", "compute", "A", "credits", 2, 34, 17, 100),
            ("A", "name", None, "credits", 2, 34, 17, 100),
            ("A", "total", "Total Usage", "USD", 5, 5, None, None),
        ]
        check("credit_report", rows, expected)

    def test_legacy_name_trend_uses_oldest_month_as_baseline(self, check):
        rows = [
            make_metering_row("2023-01-05", 10),
            make_metering_row("2024-02-05", 999),
            make_metering_row("2024-03-11", None),
            ZERO_BILLING_ROW,
        ]
        rows += [
            make_metering_row("2024-03-01", 1),
            make_metering_row("2024-03-01", 3),
            make_metering_row("2024-03-11", 1, name=None),
        ]
        # The forecast for WH is 4 + 2 * 30 credits, and its percent change is multiplied by the price squared.
        check(
            "name_trend_as_written",
            rows,
            [("A", "WH", 8, 128, 20, 540 * 4), ("A", None, 2, 42, 0, 42)],
        )

    def test_legacy_text_is_fixed_width(self, check):
        rows = [
            make_metering_row("2024-01-31", 500),
            make_metering_row("2024-02-29", 750),
            ZERO_BILLING_ROW,
        ]
        expected = [
            (
                "account",
                "A",
                "compute",
                "A",
                "   1,500.00",
                "   1,500.00",
                "   1,000.00",
                "     200.0%",
            )
        ]
        check("report_tables_as_written", rows, expected, "kind = 'compute'")

    def test_report_diff_includes_legacy_and_corrected_values(self, check):
        rows = [
            make_metering_row("2024-01-31", 10),
            make_metering_row("2024-02-29", 17),
            make_metering_row("2024-03-01", 2),
            ZERO_BILLING_ROW,
        ]
        expected = [("A", "compute", "A", 34, 4, 34, 68, 20, 34, 280, 100)]
        check("legacy_report_differences", rows, expected, "kind = 'compute'")


class TestMessages:
    RETRIED = (
        make_request_row(
            1, make_single_row_body("later"), received_at="2024-03-15 01:00"
        ),
        make_request_row(3, make_single_row_body("tied")),
        make_request_row(2, make_single_row_body("first")),
        make_request_row(4, None, batch_no=1),
        make_request_row(5, make_single_row_body("last"), batch_no=2),
    )

    def test_reassembly_selects_earliest_valid_request_per_batch(self, check):
        check(
            "reassemble_run_messages",
            self.RETRIED,
            [("A", 1, 5, 2, 2, True, make_expected_message("first", "last"))],
        )

    def test_stream_selects_earliest_valid_request_per_batch(self, check):
        expected = [
            ("A", 1, 0, 3, 0, 2, "2024-03-15 00:00", make_expected_message("first")),
            ("A", 1, 1, 1, 1, None, None, None),
        ]
        check("stream_request_messages", self.RETRIED, expected, "batch_no < 2")

    def test_missed_days_start_at_installation_date(self, check):
        rows = [
            make_settings_row(installed_on="2024-03-27"),
            make_request_row(1, None, received_at="2024-03-29 23:59"),
        ]
        expected = [
            ("A", "2024-03-27", "2024-03-28", 2, False),
            ("A", "2024-03-30", "2024-03-31", 2, True),
        ]
        check("missed_report_days", rows, expected)

    def test_failed_request_reports_first_failure_reason(self, check):
        bodies_by_reason = {
            "not_an_object": "[]",
            "no_data": '{"data": 1}',
            "bad_row": '{"data": [[]]}',
            "no_settings": make_request_body(),
        }
        rows = [
            make_request_row(request_id, body)
            for request_id, body in enumerate(bodies_by_reason.values())
        ]
        check(
            "request_failure_reasons",
            rows,
            [
                ("A", reason, 1, *["2024-03-15 00:00"] * 2)
                for reason in bodies_by_reason
            ],
        )

    def test_unserved_account_reports_first_matching_reason(self, check):
        rows = [
            make_metering_row("2024-03-01", 1),
            make_settings_row(installed_on="2024-03-15"),
            make_metering_row("2024-03-01", 1, "B"),
        ]
        rows += [
            make_settings_row("C", None, installed_on="2024-03-16"),
            make_settings_row("D", None),
            make_settings_row("E", webhooks="{}"),
        ]
        reasons = [
            "no_settings",
            "not_installed",
            "unknown_format",
            "no_address",
            "nothing_to_report",
        ]
        check(
            "unserved_accounts", [*rows, make_settings_row("F")], zip("BCDEF", reasons)
        )


class TestIngest:
    def test_highest_change_id_replaces_all_rows_for_charge(self, check):
        original, superseded, latest = (
            make_billing_row("2024-01-01", dollars, usage_type=None)
            for dollars in (1, 2, None)
        )
        rows = [
            original,
            original,
            make_restatement_row(9, latest, changed_at="2024-02-01"),
            make_restatement_row(8, superseded),
            make_restatement_row(7, ZERO_BILLING_ROW, is_deleted=True),
        ]
        expected = [
            ("A", "2024-01-01", "ORG", 1, "north", "Standard", None, 1, None, 9)
        ]
        check("merge_billing_restatements", rows, expected)

    def test_freshness_excludes_row_loaded_at_midnight_cutoff(self, check):
        rows = [
            make_metering_row("2024-03-13", None),
            make_metering_row("2024-03-14", 1, loaded_at="2024-03-16"),
        ]
        missing_sources = [
            ("A", source, None, None, 0, None) for source in ("billing", "storage")
        ]
        check(
            "source_freshness",
            rows,
            [("A", "metering", "2024-03-13", 2, 1, "2024-03-14"), *missing_sources],
        )

    def test_row_loaded_at_month_close_counts_as_revision(self, check):
        rows = [
            make_metering_row("2024-02-29 20:00", 8),
            make_metering_row("2024-02-29 21:00", 2),
        ]
        check(
            "late_row_revisions",
            rows,
            [("A", 202402, 8, 10, 1, 25, "2024-03-01 00:00")],
        )

    def test_completeness_increases_with_run_hour(self, check):
        rows = [
            make_metering_row(f"2024-03-01 {hour}:00", 1) for hour in (10, 20, 21, 22)
        ]
        expected = [
            ("metering", 0, 2, 50),
            ("metering", 1, 3, 75),
            ("metering", 2, 4, 100),
        ]
        check("completeness_by_run_hour", rows, expected, "run_hour < 3")

    def test_empty_date_is_flagged_low_volume_against_weekday_baseline(self, check):
        rows = [
            make_metering_row(day, 1)
            for day in ("2024-03-01", "2024-03-01", "2024-03-15", "2024-03-15")
        ]
        check(
            "source_daily_volume",
            rows,
            [("metering", "2024-03-08", 0, 2, True)],
            "is_thin",
        )


class TestBilling:
    def test_price_uses_max_service_level_on_latest_date(self, check):
        rows = [
            make_billing_row("2024-03-15", level=level)
            for level in ("Standard", "Premium", None)
        ]
        rows += [
            make_billing_row("2024-03-16", level="standard"),
            make_metering_row("2024-03-01", 1, "B"),
        ]
        check(
            "credit_price",
            rows,
            [("A", "2024-03-15", "Standard", 2, False), ("B", None, None, 0, True)],
        )

    def test_date_gaps_and_null_levels_do_not_end_service_period(self, check):
        levels_by_day = {
            "01": "Standard",
            "02": None,
            "05": "Standard",
            "09": "Standard ",
        }
        expected = [
            ("A", "2024-01-01", "2024-01-09", "Standard", None, 2, 2),
            ("A", "2024-01-09", None, "Standard ", "Standard", 3.7, 1),
        ]
        check(
            "service_level_history",
            [
                make_billing_row(f"2024-01-{day}", level=level)
                for day, level in levels_by_day.items()
            ],
            expected,
        )

    def test_cost_uses_price_in_effect_each_day(self, check):
        rows = [make_metering_row(f"2024-01-0{day}", 10**day) for day in (1, 2, 3)]
        rows += [
            make_billing_row("2024-01-02"),
            make_billing_row("2024-01-03", level=None),
        ]
        check("cost_at_daily_price", rows, [("A", 202401, 1110, 200 + 3700, 4107, 10)])

    def test_volume_effect_rounds_half_cent_away_from_zero(self, check):
        rows = [
            make_billing_row("2023-12-01", "0.05", quantity=2),
            make_billing_row("2024-01-01", 1),
            make_billing_row("2024-03-01", 9),
        ]
        check("price_volume_split", rows, [("A", 202401, 1, 1, 1, 0.95, -0.03, 0.98)])

    def test_organization_trend_window_bounds_are_inclusive(self, check):
        spend_by_day = {"01-15": 999, "01-16": 4, "02-14": 6, "02-15": 10, "03-15": 20}
        rows = [
            make_billing_row(f"2024-{day}", amount, day[:2], organization=None)
            for day, amount in spend_by_day.items()
        ]
        check(
            "organization_billed_trend", rows, [(None, 3, 20, 30, 10, 16, 36, 125, 100)]
        )

    def test_rollup_distinguishes_null_usage_type_from_subtotal(self, check):
        expected = [
            (202401, "usage_type", "ORG", "A", "compute", 5, 0, 1),
            (202401, "usage_type", "ORG", "A", None, -2, -2, 1),
            (202401, "account", "ORG", "A", None, 3, -2, 1),
            (202401, "organization", "ORG", None, None, 3, -2, 1),
            (202401, "all", None, None, None, 3, -2, 1),
        ]
        check(
            "billed_spend_rollup",
            [
                make_billing_row("2024-01-01", 5),
                make_billing_row("2024-01-31", -2, usage_type=None),
            ],
            expected,
        )

    def test_pivot_distinguishes_missing_rows_from_null_spend(self, check):
        rows = [
            make_billing_row("2023-08-31", 9),
            make_billing_row("2023-09-01", None),
            make_billing_row("2024-03-15", 4),
            make_billing_row("2024-03-16", 9),
        ]
        check(
            "monthly_spend_pivot",
            rows,
            [("A", "compute", 0, None, None, None, None, None, 4, 4)],
        )

    def test_growth_is_null_when_baseline_month_has_no_spend(self, check):
        rows = [
            make_billing_row("2023-01-01", 10),
            make_billing_row("2023-12-01", 20),
            make_billing_row("2024-01-01", 30),
        ]
        expected = [
            ("A", 202311, 0, None, None, 10),
            ("A", 202312, 20, None, None, 30),
            ("A", 202401, 30, 50, 200, 30),
        ]
        check("monthly_spend_growth", rows, expected, "month > 202310")

    def test_run_rate_excludes_charges_outside_30_day_window(self, check):
        expected = [
            ("A", "2024-01-30", 0, 30, 30, 31),
            ("A", "2024-01-31", 6, 36, 6, 36),
        ]
        rows = [make_billing_row("2024-01-01", 30), make_billing_row("2024-01-31", 6)]
        check("rolling_run_rate", rows, expected, "usage_date > '2024-01-29'")

    def test_null_quantity_is_classified_as_mismatch_not_unbilled(self, check):
        rows = [make_metering_row(f"2024-01-0{day}", 1) for day in (1, 2, 3)]
        rows += [
            make_billing_row("2024-01-01"),
            make_billing_row("2024-01-03", quantity=None),
            make_billing_row("2024-01-04"),
        ]
        expected = [
            ("A", "2024-01-02", 1, 0, 1, "unbilled"),
            ("A", "2024-01-03", 1, 0, 1, "mismatch"),
            ("A", "2024-01-04", 0, 1, -1, "unmetered"),
        ]
        check("metered_vs_billed", rows, expected)

    def test_refund_rounding_remainder_is_allocated_to_first_name(self, check):
        rows = [
            make_metering_row("2024-01-01", 1, name=name) for name in (None, "X", "Y")
        ]
        allocations = [
            ("A", 202401, name, 1, cost, False)
            for name, cost in ((None, -0.34), ("X", -0.33), ("Y", -0.33))
        ]
        rows += [make_billing_row("2024-01-01", -1), make_billing_row("2024-02-01", 7)]
        check(
            "billed_cost_allocation",
            rows,
            [*allocations, ("A", 202402, None, 0, 7, True)],
        )

    def test_effective_price_counts_each_row_once(self, check):
        rows = [
            make_metering_row("2024-01-01", 1),
            make_metering_row("2024-01-01", 3),
            make_metering_row("2024-01-02", 1),
        ]
        rows += [
            make_billing_row("2024-01-01", 10),
            make_billing_row("2024-01-01", None, level=None),
        ]
        rows += [make_billing_row("2024-01-02", usage_type=None)]
        check("stream_effective_price", rows, [("A", "2024-01-01", 4, 10, 2.5, 2)])

    def test_month_end_close_corrects_all_three_sources(self, check):
        premium_row = make_billing_row("2024-03-30", 50, level="Premium")
        rows = [
            make_metering_row("2024-03-01", 1),
            make_metering_row("2024-03-01", 2, loaded_at="2024-03-09"),
            make_metering_row("2024-03-31", 10),
            make_export_row(1, "A,WH,2024-03-31 00:00:00,20,0,20"),
            make_export_row(2, "A,WH,2024-04-01 00:00:00,99,0,99"),
            make_storage_row("2024-03-29", GB),
            make_storage_row("2024-04-02", 9 * GB),
            make_billing_row("2024-03-01", 5),
            premium_row,
            make_restatement_row(1, premium_row, is_deleted=True),
        ]
        check("month_end_close", rows, [("A", 202403, 22, 2, 44, 3, 5, 13, 1, 55)])


class TestUsage:
    def test_days_are_counted_separately_at_account_and_name_level(self, check):
        rows = [
            make_metering_row("2024-03-01", 2, name=None),
            make_metering_row("2024-03-15 23:00", None),
            make_metering_row("2024-03-16", 9),
        ]
        expected = [
            ("A", "account", None, 202403, 2, 0, 2, 2, "2024-03-15 23:00", 18),
            ("A", "name", None, 202403, 2, 0, 2, 1, "2024-03-01 00:00", 34),
            ("A", "name", "WH", 202403, 0, 0, 0, 1, "2024-03-15 23:00", 0),
        ]
        check("monthly_usage", rows, expected)

    def test_service_type_cost_uses_per_account_price(self, check):
        rows = [
            make_metering_row("2024-03-01", 1, account, service_type=None)
            for account in "ABC"
        ]
        rows += [ZERO_BILLING_ROW, make_billing_row("2024-01-01", 1, "B", "Premium")]
        check("service_type_trend", rows, [(None, 3, 5.7, 96.9, 0, None)])

    def test_new_and_stopped_names_ignores_zero_credit_rows(self, check):
        usage = [
            ("2024-01-31", 0, "N"),
            ("2024-03-01", 1, "N"),
            ("2024-01-31", 1, "R"),
            ("2024-03-02", 2, "R"),
        ]
        usage += [("2024-02-01", 3, None), ("2024-03-01", 0, None)]
        expected = [
            ("A", "N", "new", 1, 0, "2024-03-01", "2024-03-01"),
            ("A", "R", "resumed", 2, 0, "2024-01-31", "2024-03-02"),
            ("A", None, "stopped", 0, 3, "2024-02-01", "2024-02-01"),
        ]
        check(
            "new_and_stopped_names",
            [
                make_metering_row(day, credits, name=name)
                for day, credits, name in usage
            ],
            expected,
        )

    def test_renamed_warehouse_uses_max_of_latest_names(self, check):
        usage = [
            ("2024-02-01", 9, "B"),
            ("2024-03-01", 1, "A"),
            ("2024-03-01", 1, "B"),
            ("2024-03-02", 0, None),
        ]
        rows = [
            make_metering_row(day, credits, name=name) for day, credits, name in usage
        ]
        check(
            "renamed_entity_trend",
            rows,
            [("A", 1, "B", "2024-02-01 00:00", 2, 2, 18, 9, 100)],
        )

    def test_mtd_curve_is_projected_after_as_of_date(self, check):
        rows = [make_metering_row("2024-02-29", 7), make_metering_row("2024-03-15", 2)]
        expected = [
            ("A", 14, 0, 0, 0),
            ("A", 15, 2, 0, 2),
            ("A", 16, None, 0, 4),
            ("A", 31, None, 7, 34),
        ]
        check("mtd_running_curve", rows, expected, "day_of_month IN (14, 15, 16, 31)")

    def test_top_movers_rank_by_absolute_change_and_exclude_unchanged(self, check):
        rows = [
            make_metering_row("2024-02-01", 17, name=name) for name in (None, "STEADY")
        ]
        rows += [
            make_metering_row("2024-03-01", 1, name=name) for name in ("UP", "STEADY")
        ]
        check(
            "top_cost_movers",
            rows,
            [("A", 1, None, 0, 17, -17, 50), ("A", 2, "UP", 17, 0, 17, 50)],
        )

    def test_accounts_with_equal_forecasts_rank_by_name(self, check):
        rows = [
            make_metering_row("2024-03-01", credits, account)
            for account, credits in (("A", "3.7"), ("B", 2), ("C", 9))
        ]
        expected = [
            (1, "A", 7.4, 125.8, 50, 50),
            (2, "B", 7.4, 125.8, 50, 100),
            (3, "C", 0, 0, 0, 100),
        ]
        check(
            "top_accounts_by_forecast",
            [*rows, ZERO_BILLING_ROW, make_billing_row("2024-01-01", 1, "B", None)],
            expected,
        )

    def test_concentration_threshold_includes_exactly_80_percent(self, check):
        rows = [
            make_metering_row("2024-01-01", credits, name=name)
            for name, credits in ((None, 4), ("X", 4), ("Y", 2), ("Z", -1))
        ]
        check("credit_concentration", rows, [("A", 202401, 3, 10, None, 40, 2)])

    def test_weekly_profile_includes_idle_weekdays(self, check):
        rows = [
            make_metering_row("2024-01-01 09:30", 6),
            make_metering_row("2024-01-08 10:00", 2),
        ]
        expected = [("A", 1, 9, 6, 3, 75), ("A", 2, 9, 0, 0, 0)]
        check("hour_of_week_profile", rows, expected, "weekday < 3 AND hour_of_day = 9")

    def test_peak_hour_tie_resolves_to_earliest_hour(self, check):
        rows = [
            make_metering_row("2024-01-01 09:00", 2),
            make_metering_row("2024-01-01 09:59", 2, name=None),
            make_metering_row("2024-01-02", 4),
        ]
        check(
            "monthly_peak_hours",
            rows,
            [("A", 202401, 2, "2024-01-01 09:00", 4, 2, None, 2)],
        )

    def test_spike_must_exceed_three_times_median(self, check):
        rows = [
            make_metering_row(date(2024, 1, day), credits)
            for day, credits in enumerate([1, 1, 1, 1, 2, 2, 2, 3, 0, 6], 1)
        ]
        check("daily_credit_spikes", rows, [("A", "WH", "2024-01-10", 6, 1.5, 8, 4)])

    def test_cloud_services_usage_at_allowance_is_not_overage(self, check):
        rows = [
            make_metering_row(date(2024, 1, day), 10, credits_used_cloud_services=day)
            for day in (1, 3)
        ]
        check("cloud_services_overhead", rows, [("A", 202401, 20, 4, 20, 1, 2)])

    def test_account_with_usage_at_idle_window_start_is_not_dormant(self, check):
        rows = [make_storage_row("2024-03-15", GB, account) for account in "ABC"]
        rows += [
            make_metering_row("2024-03-09", 1),
            make_metering_row("2024-03-08", 1, "B"),
            make_metering_row("2024-03-15", 0, "B"),
        ]
        check(
            "dormant_storage_accounts",
            rows,
            [("B", "2024-03-15", 1, "2024-03-08"), ("C", "2024-03-15", 1, None)],
        )

    def test_one_percent_of_daily_credits_qualifies_as_heavy_hitter(self, check):
        rows = [
            make_metering_row("2024-01-01", credits, account)
            for account, credits in (("A", "98.6"), ("B", 1), ("C", "0.4"), ("B", -5))
        ]
        check(
            "approx_heavy_accounts",
            rows,
            [("2024-01-01", "A", 98.6, 100), ("2024-01-01", "B", 1, 100)],
        )

    def test_sliding_window_end_is_exclusive(self, check):
        rows = [
            make_metering_row("2024-01-02 05:59", 1),
            make_metering_row("2024-01-02 06:00", None),
        ]
        expected = [
            ("A", "2024-01-01 06:00", "2024-01-02 06:00", 1, 1, 0),
            ("A", "2024-01-01 12:00", "2024-01-02 12:00", 2, 1, 0),
            ("A", "2024-01-01 18:00", "2024-01-02 18:00", 2, 1, 0),
            ("A", "2024-01-02 00:00", "2024-01-03 00:00", 2, 1, 0),
            ("A", "2024-01-02 06:00", "2024-01-03 06:00", 1, 0, 0),
        ]
        check("stream_sliding_burn", rows, expected)

    def test_merge_candidate_tie_resolves_to_lowest_entity_id(self, check):
        hours_by_entity = {1: [1, 2], 2: [1, 2], 3: [1, 2, 2], 4: [2, 3, 4], 5: [9]}
        rows = [
            make_metering_row(f"2024-02-15 0{hour}:30", 1, entity_id=entity_id)
            for entity_id, hours in hours_by_entity.items()
            for hour in hours
        ]
        expected = [
            ("A", 1, "WH", 2, 2, 2, 2, 100),
            ("A", 2, "WH", 2, 2, 1, 2, 100),
            ("A", 3, "WH", 3, 2, 1, 2, 100),
            ("A", 4, "WH", 3, 3, 1, 1, 25),
            ("A", 5, "WH", 1, 1, None, 0, 0),
        ]
        check(
            "warehouse_merge_candidates",
            [*rows, make_metering_row("2024-02-14 23:59", 1, entity_id=6)],
            expected,
        )


class TestStorage:
    def test_database_uses_max_name_on_latest_date(self, check):
        rows = [
            make_storage_row("2024-02-01", 17 * GB, database_name="Z"),
            make_storage_row("2024-03-01", 3 * GB, database_id=2),
        ]
        rows += [
            make_storage_row("2024-03-01", GB),
            make_storage_row("2024-03-01", None, database_name=None),
        ]
        check(
            "database_storage_trend",
            rows,
            [("A", 1, "DB", 1, 17, 17, 0, 25), ("A", 2, "DB", 3, 51, 0, None, 75)],
        )

    def test_null_size_row_counts_as_prior_month_data(self, check):
        rows = [
            make_storage_row("2024-01-31", 1),
            make_storage_row("2024-03-02", GB),
            make_storage_row("2024-03-02", GB),
        ]
        rows += [
            make_storage_row("2024-02-29", None, "B"),
            make_storage_row("2024-03-01", 1, "B"),
        ]
        check("storage_missing_prior", rows, [("A", "2024-03-02", 1, 2, "2024-01-31")])

    def test_forward_fill_uses_max_of_same_day_readings(self, check):
        readings = [("02-28", 5), ("02-28", 7), ("02-29", None), ("03-01", 0)]
        filled_rows = [
            ("2024-02-28", 7, 0, None),
            ("2024-02-29", 7, 1, 0),
            ("2024-03-01", 0, 0, -7),
        ]
        expected = [("A", 1, *row) for row in filled_rows]
        check(
            "storage_daily_filled",
            [make_storage_row(f"2024-{day}", size) for day, size in readings],
            expected,
        )

    def test_size_forecast_is_clamped_at_zero(self, check):
        readings = [
            ("01", 1, "A"),
            ("11", 6, "A"),
            ("01", 6, "B"),
            ("11", 1, "B"),
            ("15", 2, "C"),
        ]
        rows = [
            make_storage_row(f"2024-03-{day}", size * GB, account)
            for day, size, account in readings
        ]
        check(
            "storage_size_forecast",
            rows,
            [("A", 2, 6, 0.5, 16), ("B", 2, 1, -0.5, 0), ("C", 1, 2, 0, 2)],
        )


class TestForecasts:
    def test_remaining_account_forecast_is_allocated_across_names(self, check):
        rows = [
            make_metering_row("2024-03-01", 1, name=None),
            make_metering_row("2024-03-02", 3),
        ]
        check(
            "reconciled_name_forecast",
            rows,
            [("A", None, 1, 17, 1 + 8), ("A", "WH", 3, 51, 3 + 24)],
        )

    def test_weekday_without_history_falls_back_to_mean(self, check):
        # Wednesday (6), Thursday (0) and Friday (3) each occur twice more; the other ten days use the mean of 3.
        check(
            "weekday_forecast",
            [make_metering_row("2024-03-13", 6), make_metering_row("2024-03-15", 3)],
            [("A", "WH", 9, 3, 9 + 48)],
        )

    def test_smoothing_treats_missing_day_as_zero(self, check):
        # The daily forecast declines from 79 to 64 over the remaining days.
        check(
            "smoothed_forecast",
            [make_metering_row("2024-03-14", 100)],
            [("A", 2, 100, 80, -1, 100 + 1144)],
        )

    def test_error_of_exactly_25_percent_is_within_tolerance(self, check):
        rows = [
            make_metering_row("2024-02-28", 3),
            make_metering_row("2024-02-29", 5),
            make_metering_row("2024-03-01", 1),
        ]
        daily_metrics = [(28, 1, 0, 1, -25, 25), (29, 1, 1, 1, 0, 0)]
        check(
            "forecast_backtest",
            rows,
            [
                (level, *metrics)
                for level in ("account", "name")
                for metrics in daily_metrics
            ],
        )

    def test_errors_are_reported_per_forecast_method(self, check):
        rows = [
            make_metering_row("2024-01-16", 99),
            make_metering_row("2024-01-17", 26),
            make_metering_row("2024-02-16", 36),
        ]
        rows += [
            make_metering_row("2024-02-09", 4),
            make_metering_row("2024-02-09", None),
        ]
        # February's actual total is 40. The forecasts are 4 + 14 * 4, 4 + 2 * 20 and 4 + 14 * 30 / 30, respectively.
        expected = [
            ("A", "daily_mean", 1, 20, 20),
            ("A", "row_mean", 1, 4, 4),
            ("A", "run_rate", 1, -22, 22),
        ]
        check("forecast_method_errors", rows, expected)
