"""Test line fits, level shifts, clusters and anomaly scores against brute force or known synthetic patterns."""

import math
from collections import defaultdict
from datetime import date
from functools import cache
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.operators.fitting import least_absolute_line, segment_bounds
from meterline.periods import dates_between
from meterline.plans.storage.growth import robust_database_growth
from meterline.plans.usage.behaviour import (
    load_profile_clusters,
    usage_anomaly_scores,
    usage_level_shifts,
)
from meterline.session import configured
from meterline.statements import load_statement
from tests.support.compare import assert_same_rows, index_by_key, collect_rows, run_sql
from tests.support.plans import LARGE_DATA_SETTINGS
from tests.support.tables import make_billing_row, make_metering_row, make_storage_row

VALUES = st.sampled_from([0.0, 1.0, 1.0, 2.0, -3.0, 1e6]) | st.integers(-50, 50).map(
    float
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def brute_force_min_line_error(x, y):
    """Return the minimum total absolute error over the lines through every pair of points."""
    errors = [np.abs(y - y[0]).sum()]
    for i in range(len(x) - 1):
        slopes = (y[i + 1 :] - y[i]) / (x[i + 1 :] - x[i])
        errors.append(np.abs(y - y[i] - slopes[:, None] * (x - x[i])).sum(axis=1).min())
    return min(errors)


def segmentation_cost(values, bounds):
    squared_error = sum(
        values[start:end].var() * (end - start) for start, end in pairwise(bounds)
    )
    return squared_error + (len(bounds) - 2) * 3 * math.log(len(values)) * values.var()


def brute_force_min_segmentation_cost(values, min_length):
    """Return the minimum segmentation cost by trying every position for the next change point."""
    penalty = 3 * math.log(len(values)) * values.var()

    @cache
    def min_cost_from(start):
        suffix = values[start:] - values[start]
        squared_errors = np.cumsum(suffix**2) - np.cumsum(suffix) ** 2 / np.arange(
            1, len(suffix) + 1
        )
        lengths = range(min_length, len(suffix) - min_length + 1)
        return min(
            [
                squared_errors[-1],
                *(
                    squared_errors[length - 1] + penalty + min_cost_from(start + length)
                    for length in lengths
                ),
            ]
        )

    return min_cost_from(0)


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(-500, 0), VALUES, min_size=1, max_size=25))
def test_line_fit_minimizes_absolute_error(points):
    x, y = map(np.array, zip(*sorted(points.items())))
    intercept, slope, error = least_absolute_line(x, y)
    assert error == pytest.approx(np.abs(y - intercept - slope * x).sum(), abs=1e-6)
    assert error <= brute_force_min_line_error(x, y) + 1e-9 * np.abs(y).sum()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(VALUES, st.integers(1, 8)), min_size=1, max_size=8),
    st.integers(1, 5),
)
def test_segmentation_minimizes_cost(runs, min_length):
    values = np.array([value for value, length in runs for _ in range(length)])
    bounds = segment_bounds(values, min_length, 3)
    assert (bounds[0], bounds[-1]) == (0, len(values))
    assert len(bounds) == 2 or min(np.diff(bounds)) >= min_length
    assert segmentation_cost(values, bounds) == pytest.approx(
        brute_force_min_segmentation_cost(values, min_length)
    )


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.tuples(VALUES, st.sampled_from([1, 2, 15])), min_size=2, max_size=5),
    st.integers(1, 4),
)
def test_segmentation_minimizes_cost_with_long_constant_runs(runs, min_length):
    values = np.array([value for value, length in runs for _ in range(length)])
    bounds = segment_bounds(values, min_length, 3)
    assert segmentation_cost(values, bounds) == pytest.approx(
        brute_force_min_segmentation_cost(values, min_length)
    )


def test_idle_days_before_far_future_row_form_one_segment():
    values = np.repeat([5.0, 9.0, 0.0, 0.001], [200, 200, 2_900_000, 1])
    assert segment_bounds(values, 14, 3) == [0, 200, 400, len(values)]


def test_database_growth_fit_minimizes_absolute_error(spark, data_dir):
    series = defaultdict(dict)
    for row in run_sql(load_statement("storage_readings"), data_dir):
        series[row["account"], row["database_id"]][row["usage_date"]] = (
            float(row["bytes"]) / 2**30
        )
    result = index_by_key(
        robust_database_growth(spark, data_dir), "account", "database_id"
    )

    assert result.keys() == series.keys()
    for key, sizes in series.items():
        row = result[key]
        x = np.array([(day - max(sizes)).days for day in sizes])
        y = np.array(list(sizes.values()))
        tolerance = {"abs": 1e-9 * np.abs(y).sum()}
        assert (row["n_days"], row["last_date"]) == (len(sizes), max(sizes))
        assert row["abs_error_gb"] == pytest.approx(
            np.abs(row["fitted_gb"] + row["gb_per_day"] * x - y).sum(), **tolerance
        )
        assert row["abs_error_gb"] == pytest.approx(
            brute_force_min_line_error(x, y), **tolerance
        )
        assert len(sizes) > 1 or row["gb_per_day"] == 0


def test_level_shifts_minimize_segmentation_cost(spark, data_dir):
    series = defaultdict(lambda: defaultdict(int))
    segments_by_account = defaultdict(list)
    for row in run_sql(load_statement("dated_metering"), data_dir):
        series[row["account"]][row["usage_date"]] += row["amount"]
    for row in usage_level_shifts(spark, data_dir).orderBy("first_date").collect():
        segments_by_account[row.account].append(row)

    assert segments_by_account.keys() == series.keys()
    for account, segments in segments_by_account.items():
        days = dates_between(min(series[account]), max(series[account]))
        values = np.array([float(series[account][day]) for day in days])
        bounds = [0, *np.cumsum([row.n_days for row in segments])]
        means = [values[start:end].mean() for start, end in pairwise(bounds)]
        assert [
            day
            for row in segments
            for day in dates_between(row.first_date, row.last_date)
        ] == days
        assert len(segments) == 1 or min(row.n_days for row in segments) >= 14
        assert [row.mean_credits for row in segments] == pytest.approx(means)
        assert [row["shift"] for row in segments] == pytest.approx(
            [None, *np.diff(means)]
        )
        assert segmentation_cost(values, bounds) == pytest.approx(
            brute_force_min_segmentation_cost(values, 14)
        )


def test_clusters_converge(spark, data_dir):
    hourly_credits = defaultdict(lambda: np.zeros(24))
    for row in run_sql(load_statement("dated_metering"), data_dir):
        if row["amount"] > 0:
            hourly_credits[row["account"], row["name"]][
                row["start_time"].hour
            ] += float(row["amount"])
    result = index_by_key(load_profile_clusters(spark, data_dir), "account", "name")
    profiles, labels, distances = (
        np.array([result[key][name] for key in hourly_credits])
        for name in ("profile", "cluster_id", "distance")
    )

    assert result.keys() == hourly_credits.keys() and set(labels) <= set(range(8))
    assert profiles == pytest.approx(
        np.array([credits / credits.sum() for credits in hourly_credits.values()])
    )
    centroids = {label: profiles[labels == label].mean(axis=0) for label in set(labels)}
    centroid_distances = {
        label: np.linalg.norm(profiles - centroid, axis=1)
        for label, centroid in centroids.items()
    }
    assert distances == pytest.approx(
        [centroid_distances[label][index] for index, label in enumerate(labels)],
        abs=1e-9,
    )
    assert (
        np.mean(distances <= np.min(list(centroid_distances.values()), axis=0) + 1e-9)
        >= 0.98
    )
    assert (distances**2).sum() <= 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_clusters_do_not_depend_on_partitioning(spark, sample_dir):
    baseline_rows = collect_rows(load_profile_clusters(spark, sample_dir))
    with configured(spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(load_profile_clusters(spark, sample_dir), baseline_rows)


def test_identical_profiles_form_one_cluster(spark, tables):
    rows = collect_rows(
        load_profile_clusters(
            spark,
            tables(*(make_metering_row("2024-01-01", 1, name=name) for name in "abc")),
        )
    )
    assert [(row["cluster_id"], row["distance"]) for row in rows] == [(0, 0)] * 3


@pytest.mark.parametrize("n_shapes", [2, 5])
def test_few_distinct_profiles_form_one_cluster_each(spark, tables, n_shapes):
    hours = [index % n_shapes for index in range(30)]
    data_dir = tables(
        *(
            make_metering_row(f"2024-01-01 {hour:02}:00", 1, name=f"N{index}")
            for index, hour in enumerate(hours)
        )
    )
    rows = collect_rows(load_profile_clusters(spark, data_dir))
    assert len({row["cluster_id"] for row in rows}) == n_shapes
    assert {row["distance"] for row in rows} == {0}


def test_injected_anomalies_rank_first_despite_seasonality_and_trend(spark, tables):
    rng, start = Random(1), date(2024, 1, 1)
    anomalies = {
        date(2024, 1, 21): "credits",
        date(2024, 2, 15): "storage_gb",
        date(2024, 3, 11): "billed",
    }
    rows = []
    for day_index, day in enumerate(dates_between(start, date(2024, 3, 31))):
        credits = rng.randint(90, 110) // (1 if day.weekday() < 5 else 10)
        baseline = {
            "credits": credits,
            "storage_gb": 100 + day_index,
            "billed": 2 * credits,
        }
        observed = {
            metric: value + 400 * (anomalies.get(day) == metric)
            for metric, value in baseline.items()
        }
        rows += [
            make_metering_row(day, observed["credits"]),
            make_storage_row(day, observed["storage_gb"] * 2**30),
            make_billing_row(day, observed["billed"]),
        ]

    ranked = usage_anomaly_scores(spark, tables(*rows)).orderBy("rank_no").collect()
    assert {row.usage_date: row.main_factor for row in ranked[:3]} == anomalies
    assert ranked[2].score > 4 * ranked[3].score


def test_every_day_has_finite_score_and_rank(spark, awkward_dir):
    account_days_sql = """
        SELECT account, start_time::DATE AS usage_date FROM metering_history
        UNION SELECT account, usage_date FROM storage_usage WHERE average_database_bytes IS NOT NULL
        UNION SELECT account, usage_date FROM usage_in_currency_daily
    """
    rows = collect_rows(usage_anomaly_scores(spark, awkward_dir))
    rows_by_rank = index_by_key(rows, "account", "rank_no")
    key_columns = ("account", "usage_date")
    assert (
        index_by_key(rows, *key_columns).keys()
        == index_by_key(run_sql(account_days_sql, awkward_dir), *key_columns).keys()
    )
    assert all(0 <= row["score"] < math.inf for row in rows)
    assert all(
        row["score"] <= rows_by_rank[account, max(rank - 1, 1)]["score"]
        for (account, rank), row in rows_by_rank.items()
    )
