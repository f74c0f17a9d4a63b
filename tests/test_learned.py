"""Evaluate the learned forecasts against the held-out remainder of the current month."""

from datetime import date

import numpy as np
import pytest

from meterline.operators.month_cases import build_month_cases
from meterline.plans.forecasts.learned import (
    forecast_intervals,
    learned_month_end_forecast,
    overrun_risk,
)
from meterline.sources.catalog import METERING, table_paths
from tests.support.compare import assert_same_rows, index_by_key, collect_rows, run_sql
from tests.support.tables import make_metering_row

JOBS = [learned_month_end_forecast, forecast_intervals, overrun_risk]

MARCH_TOTALS_SQL = """
    SELECT account, name,
           sum(if(day BETWEEN '2024-03-01' AND '2024-03-15', credits, 0)) AS mtd,
           sum(if(day BETWEEN '2024-02-01' AND '2024-02-29', credits, 0)) AS prior_month,
           sum(if(day BETWEEN '2024-03-01' AND '2024-03-31', credits, 0)) AS actual,
           count(DISTINCT day) FILTER (day BETWEEN '2024-03-01' AND '2024-03-15') AS n_days,
           mtd + 16 * mtd / n_days AS plain_forecast
    FROM (SELECT *, start_time::DATE AS day, coalesce(credits_used, 0) AS credits FROM metering_history)
    GROUP BY account, name
    HAVING n_days > 0
"""


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return str(data_root / request.param)


def check_and_collect_with_actuals(result_df, data_dir, condition="true"):
    """Validate the non-prediction columns and return all numeric columns, including ``actual``, as arrays."""
    expected = index_by_key(
        run_sql(f"{MARCH_TOTALS_SQL} AND {condition}", data_dir), "account", "name"
    )
    predictions = index_by_key(result_df, "account", "name")
    checked_columns = [
        name
        for name in result_df.columns
        if name in ("account", "name", "mtd", "prior_month", "plain_forecast")
    ]
    assert_same_rows(
        *(
            [
                {column: row[column] for column in checked_columns}
                for row in rows.values()
            ]
            for rows in (predictions, expected)
        )
    )
    merged_rows = [expected[key] | row for key, row in predictions.items()]
    return {
        column: np.array([float(row[column]) for row in merged_rows])
        for column in list(merged_rows[0])[2:]
    }


def log_scale(credits):
    return np.log1p(np.maximum(credits, 0))


def test_learned_forecast_has_lower_error_than_baseline(spark, data_dir):
    results = check_and_collect_with_actuals(
        learned_month_end_forecast(spark, data_dir), data_dir
    )
    log_actual = log_scale(results["actual"])
    model_errors, baseline_errors = (
        np.abs(log_scale(results[name]) - log_actual)
        for name in ("forecast", "plain_forecast")
    )
    assert model_errors.mean() <= 0.7 * baseline_errors.mean()


def test_intervals_have_about_80_percent_coverage_and_outperform_fixed_band(
    spark, data_dir
):
    results = check_and_collect_with_actuals(
        forecast_intervals(spark, data_dir), data_dir
    )

    def compute_interval_score(low, high):
        low, high, actual = map(log_scale, (low, high, results["actual"]))
        return np.mean(high - low + 10 * np.abs(actual - np.clip(actual, low, high)))

    assert (
        0.65
        <= np.mean(
            (results["low"] <= results["actual"])
            & (results["actual"] <= results["high"])
        )
        <= 0.92
    )
    assert compute_interval_score(
        results["low"], results["high"]
    ) <= 0.7 * compute_interval_score(
        0.75 * results["plain_forecast"], 1.25 * results["plain_forecast"]
    )


def test_overrun_probabilities_outperform_base_rate(spark, data_dir):
    results = check_and_collect_with_actuals(
        overrun_risk(spark, data_dir), data_dir, "prior_month > 0"
    )
    is_overrun = results["actual"] > results["prior_month"]
    assert (
        np.mean((results["probability"] - is_overrun) ** 2) <= 0.85 * is_overrun.var()
    )


@pytest.mark.parametrize("job", JOBS)
def test_predictions_are_independent_of_future_usage_and_row_order(
    spark, sample_dir, out, job
):
    history_df = METERING.read(spark, sample_dir, last=date(2024, 3, 15)).select(
        *METERING.columns
    )
    history_df.repartition(5).write.parquet(out)
    assert_same_rows(
        job(spark, table_paths(sample_dir) | {METERING.name: out}),
        job(spark, sample_dir),
    )


def test_closed_month_features_are_point_in_time_correct(spark, awkward_dir):
    def build_february_features(as_of):
        cases_df = build_month_cases(
            METERING.read(spark, awkward_dir, last=as_of), as_of
        )
        return cases_df.filter("month_start = '2024-02-01'").drop("actual")

    assert_same_rows(
        build_february_features(date(2024, 3, 15)),
        build_february_features(date(2024, 2, 15)),
    )


@pytest.mark.parametrize(
    "as_of", [date(2024, 3, 1), date(2024, 3, 15), date(2024, 3, 31)]
)
def test_predictions_stay_in_valid_range_on_edge_case_data(spark, awkward_dir, as_of):
    forecasts, intervals, risks = (
        collect_rows(job(spark, awkward_dir, as_of)) for job in JOBS
    )
    assert forecasts and all(0 <= row["forecast"] < np.inf for row in forecasts)
    assert intervals and all(
        0 <= row["low"] <= row["high"] < np.inf for row in intervals
    )
    assert risks and all(0 <= row["probability"] <= 1 for row in risks)


def test_forecast_stays_near_baseline_with_one_training_example(spark, tables):
    data_dir = tables(
        make_metering_row("2024-02-29", 10),
        *(make_metering_row(date(2024, 3, day), 10) for day in range(1, 16)),
    )
    [forecast], [interval], [risk] = (
        collect_rows(job(spark, data_dir)) for job in JOBS
    )
    assert forecast["forecast"] == pytest.approx(310, rel=0.02)
    assert interval["low"] < forecast["forecast"] < interval["high"]
    assert risk["probability"] > 0.9


@pytest.mark.parametrize(
    "first", [date(2024, 2, 1), date(2024, 1, 1), date(2023, 12, 1)]
)
def test_predictions_are_bounded_and_outperform_baseline_with_short_history(
    spark, sample_dir, out, first
):
    METERING.read(spark, sample_dir, first).select(*METERING.columns).write.parquet(out)
    forecasts_df, intervals_df, risks_df = (
        job(spark, {METERING.name: out}) for job in JOBS
    )
    results = check_and_collect_with_actuals(forecasts_df, sample_dir)
    log_actual = log_scale(results["actual"])
    model_errors, baseline_errors = (
        np.abs(log_scale(results[name]) - log_actual)
        for name in ("forecast", "plain_forecast")
    )
    assert model_errors.mean() <= 0.7 * baseline_errors.mean()
    assert all(
        0 <= row.low <= row.high < 100 * (1 + row.plain_forecast)
        for row in intervals_df.collect()
    )
    assert all(0 <= row.probability <= 1 for row in risks_df.collect())


def test_extra_training_example_changes_forecast_only_slightly(spark, tables):
    def make_training_rows(index):
        return [
            make_metering_row(
                date(2024, 2, day), 1 + (index + day) % 5, name=f"W{index}"
            )
            for day in range(1, 30, 2)
        ]

    data_dir = tables(
        *(row for index in range(49) for row in make_training_rows(index)),
        make_metering_row("2024-03-14", 9),
    )
    [before] = learned_month_end_forecast(spark, data_dir).collect()
    [after] = learned_month_end_forecast(
        spark, tables(*make_training_rows(49))
    ).collect()
    assert after.forecast != before.forecast
    assert after.forecast == pytest.approx(before.forecast, rel=0.02)
