"""Test the invariants shared by all jobs and the CLI that runs them."""

import json
from datetime import date
from pathlib import Path

import pytest

from meterline.cli import build_parser, main
from meterline.jobs import JOBS
from meterline.session import configured
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import simulate_executor_loss
from tests.support.plans import LARGE_DATA_SETTINGS
from tests.support.tables import make_billing_row, make_metering_row


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_empty_result(spark, tables, name):
    rows = JOBS[name](spark, tables()).collect()
    if name == "source_quality_checks":
        assert [(row.n_rows, row.n_failed, row.n_accounts) for row in rows] == [
            (0, 0, 0)
        ] * 12
    else:
        assert rows == []


@pytest.mark.parametrize(
    "name",
    [
        "billed_cost_allocation",
        "credit_concentration",
        "approx_peer_percentile",
        "load_profile_clusters",
    ],
)
def test_sampling_based_results_are_stable_after_executor_loss(
    spark, awkward_dir, name
):
    with configured(spark, LARGE_DATA_SETTINGS):
        result_df = JOBS[name](spark, awkward_dir)
        rows_before_loss = collect_rows(result_df)
        simulate_executor_loss(spark)
        assert_same_rows(result_df, rows_before_loss)


def test_every_job_has_cli_help(capsys):
    parser = build_parser()
    for name, job in JOBS.items():
        assert name in parser.format_help()
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


def test_cli_passes_options_to_job(spark, tables, out, tmp_path):
    data_dir = tables(
        make_metering_row("2024-01-31", 10), make_billing_row("2024-01-01")
    )
    options = ["--as-of", "2024-01-31", "--standard-price", "2.5", "--output-dir", out]
    main(
        [
            "account_report",
            data_dir,
            *options,
            "--save",
            str(tmp_path / "saved"),
            "--format",
            "json",
        ]
    )
    [row] = [
        json.loads(line)
        for path in (tmp_path / "saved").glob("*.json")
        for line in path.read_text().splitlines()
    ]
    assert row["forecast"] == 25
    assert Path(out, "account_report", "as_of=2024-01-31").is_dir()


def test_cli_requires_as_of_date(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["account_report", "folder"])
    assert "required: --as-of" in capsys.readouterr().err
    as_of = (
        build_parser()
        .parse_args(["account_report", "folder", "--as-of", "yesterday"])
        .as_of
    )
    assert 0 <= (date.today() - as_of).days <= 2


def test_post_chat_messages_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["post_chat_messages", "folder", "--as-of", "yesterday"]
        )
    assert "required: --output-dir" in capsys.readouterr().err


def test_table_option_overrides_source_path(spark, tables, capsys):
    table_override = f"metering_history={tables(make_metering_row('2024-03-01', 1, 'ELSEWHERE'))}/metering_history.parquet"
    main(
        [
            "stream_daily_credits",
            "no-such-folder",
            "--table",
            table_override,
            "--max-files-per-batch",
            "1",
        ]
    )
    assert "ELSEWHERE" in capsys.readouterr().out
