"""Test sketch-based approximations against exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from meterline.plans.usage.fleet import (
    QUANTILES,
    approx_active_names,
    approx_credit_quantiles,
    approx_peer_percentile,
)
from meterline.statements import load_statement
from tests.support.compare import assert_same_rows, index_by_key, collect_rows, run_sql
from tests.support.tables import make_metering_row


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_dated_metering(data_dir):
    return run_sql(load_statement("dated_metering"), data_dir)


def test_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in read_dated_metering(data_dir):
        if row["credits_used"] is not None:
            groups[row["service_type"], row["month"]].append(row["credits_used"])
    result = index_by_key(
        approx_credit_quantiles(spark, data_dir), "service_type", "month"
    )

    assert result.keys() == groups.keys()
    for key, row in result.items():
        values = sorted(groups[key])
        rank_tolerance = 0.005 * len(values) + 1
        assert row["n_rows"] == len(values)
        assert row["p50"] <= row["p90"] <= row["p99"]
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(values)
                <= max_rank + rank_tolerance
            )


def test_peer_percentiles_are_monotonic_and_within_tolerance(spark, data_dir):
    credit_totals = defaultdict(lambda: defaultdict(int))
    for row in read_dated_metering(data_dir):
        credit_totals[row["month"], row["service_type"]][
            row["account"], row["name"]
        ] += row["amount"]
    result = index_by_key(
        approx_peer_percentile(spark, data_dir),
        "month",
        "service_type",
        "account",
        "name",
    )

    for group, peers in credit_totals.items():
        values = sorted(peers.values())
        rows = [result.pop((*group, *peer)) for peer in peers]
        rows.sort(key=lambda row: (row["credits"], -row["percentile"]))
        assert [row["percentile"] for row in rows] == sorted(
            row["percentile"] for row in rows
        )
        for row in rows:
            assert (row["credits"], row["n_peers"]) == (
                peers[row["account"], row["name"]],
                len(peers),
            )
            assert row["percentile"] == pytest.approx(
                100 * bisect_right(values, row["credits"]) / len(peers), abs=1
            )
    assert not result


def assert_active_counts_are_close(result, data_dir):
    names_by_date = defaultdict(list)
    for row in read_dated_metering(data_dir):
        if row["amount"] > 0:
            names_by_date[row["usage_date"]].append((row["account"], row["name"]))
    estimates = index_by_key(result, "usage_date")

    assert estimates.keys() == names_by_date.keys()
    for day, row in estimates.items():
        names = [
            name
            for offset in range(30)
            for name in names_by_date.get(day - timedelta(days=offset), [])
        ]
        assert row["n_rows"] == len(names)
        assert row["n_names"] == pytest.approx(len(set(names)), rel=0.05)
        assert row["n_accounts"] == pytest.approx(
            len({account for account, _ in names}), rel=0.05
        )


def test_active_counts_are_within_tolerance(spark, data_dir):
    assert_active_counts_are_close(approx_active_names(spark, data_dir), data_dir)


def test_active_counts_above_sketch_size_are_within_tolerance_and_ignore_duplicates(
    spark, tables
):
    rows = [
        make_metering_row(
            date(2024, 1, 1 + index % 2), 1, f"A{index // 3}", f"N{index % 3}"
        )
        for index in range(70_000)
    ]
    data_dir = tables(*rows)
    baseline_rows = collect_rows(approx_active_names(spark, data_dir))
    assert_active_counts_are_close(baseline_rows, data_dir)

    with_duplicates_df = approx_active_names(spark, tables(*rows[::-3])).drop("n_rows")
    assert_same_rows(
        with_duplicates_df,
        [
            {name: row[name] for name in with_duplicates_df.columns}
            for row in baseline_rows
        ],
    )


def test_quantiles_of_large_values_preserve_decimal_precision(spark, tables):
    near_max_values = [
        Decimal("999999999999999.9999") - Decimal(offset).scaleb(-4)
        for offset in range(50, -1, -1)
    ]
    groups = {
        "A": [Decimal("12345678901234.5678")],
        "B": [-near_max_values[0], *range(48), *near_max_values],
    }
    rows = (
        make_metering_row("2024-01-01", 0, service_type=service_type, credits_used=x)
        for service_type, values in groups.items()
        for x in values
    )
    result = (
        approx_credit_quantiles(spark, tables(*rows)).orderBy("service_type").collect()
    )
    assert [row[3:] for row in result] == [
        (groups["A"][0],) * 3,
        tuple(groups["B"][rank - 1] for rank in (50, 90, 99)),
    ]
