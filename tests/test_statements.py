"""Check that every job with a reference DuckDB query returns the same result as that query."""

import pytest

from meterline.jobs import JOBS
from meterline.statements import load_statement, statement_files
from tests.support.compare import assert_same_rows, run_sql
from tests.support.plans import assert_scalable, run_with_large_data_settings

JOBS_WITH_SQL = [name for name in JOBS if name in statement_files()]


def get_expected_rows(job_name, data_dir):
    rows = run_sql(load_statement(job_name), data_dir)
    assert rows
    return rows


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_sample_data(spark, sample_dir, name):
    assert_same_rows(JOBS[name](spark, sample_dir), get_expected_rows(name, sample_dir))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_edge_cases_with_scalable_plan(
    spark, awkward_dir, name
):
    rows, plans = run_with_large_data_settings(spark, JOBS[name], awkward_dir)
    assert_same_rows(rows, get_expected_rows(name, awkward_dir))
    assert_scalable(plans)


def test_every_sql_file_belongs_to_job_or_is_included_by_another():
    all_sql = "".join(
        path.read_text(encoding="utf-8") for path in statement_files().values()
    )
    assert [
        name
        for name in statement_files()
        if name not in JOBS and "{{" + name + "}}" not in all_sql
    ] == []
