"""Test that loads and merges are idempotent and resumable. The malformed export lines are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from meterline.operators.exports import HEADER
from meterline.plans.billing.close import month_end_close
from meterline.plans.ingest import loading
from meterline.plans.ingest.quality import source_quality_checks
from meterline.plans.ingest.rollup import incremental_daily_rollup
from meterline.sources import files
from meterline.sources.catalog import (
    BILLING,
    METERING,
    STORAGE,
    SchemaMismatchError,
    table_paths,
)
from meterline.sources.output import OutputStore
from meterline.statements import load_statement
from tests.support.compare import assert_same_rows, index_by_key, collect_rows, run_sql
from tests.support.faults import stopped_at
from tests.support.tables import make_export_row, make_metering_row


def test_line_status_is_first_validation_error(spark, tables):
    expected_statuses = {
        'A,"x, ""y""\nz",2024-02-29 23:00:00,-1.5,,2': "ok",
        "A,WH,2024-04-01 00:00:00,1,0": "shape",
        'A,W"H,2024-04-01 00:00:00,1,0,1': "shape",
        'A,"WH"x,2024-04-01 00:00:00,1,0,1': "shape",
        None: "shape",
        '"",WH,never,x,0,1': "account",
        "A,WH,2023-02-29 00:00:00,x,0,1": "time",
        "A,WH,2024-04-01 00:00:60,1,0,1": "time",
        "A,WH,2024-04-01 00:00:00,1,0, 1": "number",
        'A,WH,2024-04-01 00:00:00,1,0,"1\n"': "number",
    }
    data_dir = tables(
        make_export_row(-1, HEADER),
        *(
            make_export_row(line_id, line)
            for line_id, line in enumerate(expected_statuses)
        ),
    )
    rows = collect_rows(
        loading.load_metering_exports(spark, data_dir).orderBy("line_id")
    )
    assert [row["status"] for row in rows] == list(expected_statuses.values())
    assert list(rows[0].values())[2:] == [
        "A",
        'x, "y"\nz',
        datetime(2024, 2, 29, 23),
        -1.5,
        None,
        2,
    ]


def test_load_writes_no_duplicates_after_restart_or_new_files(spark, tables, out):
    data_dir = tables(
        make_export_row(1, "A,WH,2024-03-31 23:00:00,1,0,1"),
        make_export_row(2, "cut sh", "first.csv"),
    )
    with stopped_at(OutputStore, "append", 2):
        loading.load_metering_exports(spark, data_dir, out)
    tables(make_export_row(3, "A,WH,2024-04-01 00:00:00,1,0,1"))
    for _ in range(2):
        assert set(
            index_by_key(loading.load_metering_exports(spark, data_dir, out), "line_id")
        ) == {1, 2, 3}

    loaded_df = spark.read.parquet(f"{out}/{loading.LOADED_EXPORTS_TABLE}")
    assert dict(loaded_df.select("line_id", "usage_month").collect()) == {
        1: 202403,
        3: 202404,
    }
    assert collect_rows(spark.read.parquet(f"{out}/{loading.QUARANTINE_TABLE}")) == [
        {"line_id": 2, "file_name": "first.csv", "line": "cut sh", "status": "shape"}
    ]


def test_upsert_replaces_all_rows_for_hour_and_preserves_entity_id(spark, tables, out):
    data_dir = tables(
        make_metering_row("2024-03-31", 1, name=None, entity_id=7),
        make_metering_row("2024-03-31", 2, name="", entity_id=7),
        make_export_row(2, "A,,2024-03-31 00:00:00,5,0,5"),
        make_export_row(1, "A,,2024-03-31 00:00:00,9,0,9"),
        make_export_row(3, "A,,2024-03-31 00:00:00,x,0,8"),
    )
    loading.merge_metering_exports(spark, data_dir, out)
    [row] = METERING.read(
        spark, {METERING.name: f"{out}/{loading.MERGED_METERING_TABLE}"}
    ).collect()
    assert (row.credits_used, row.entity_id, row.loaded_at) == (
        5,
        7,
        datetime(2024, 4, 1),
    )


@pytest.mark.parametrize(
    ("job", "source", "table", "counters"),
    [
        (
            loading.merge_metering_exports,
            METERING,
            loading.MERGED_METERING_TABLE,
            ["n_updated", "n_inserted"],
        ),
        (
            loading.merge_billing_restatements,
            BILLING,
            loading.RESTATED_BILLING_TABLE,
            [],
        ),
        (
            loading.metering_latest_rows,
            METERING,
            loading.CLEANED_METERING_TABLE,
            ["n_versions", "overcount"],
        ),
    ],
)
def test_job_is_idempotent_on_its_own_output(
    spark, awkward_dir, out, job, source, table, counters
):
    first_run_rows = collect_rows(job(spark, awkward_dir, out).drop(*counters))
    assert_same_rows(job(spark, awkward_dir, out).drop(*counters), first_run_rows)

    rerun_paths = table_paths(awkward_dir) | {source.name: f"{out}/{table}"}
    with pytest.raises(ValueError, match="would change the input"):
        job(spark, rerun_paths, out)
    assert_same_rows(job(spark, rerun_paths).drop(*counters), first_run_rows)


@pytest.mark.parametrize("step", [1, 2, 3])
def test_rollup_counts_each_load_exactly_once_after_failure_at_any_step(
    spark, awkward_dir, out, step
):
    with stopped_at(files, "create_record", step):
        incremental_daily_rollup(spark, awkward_dir, out)
    expected = run_sql(load_statement("incremental_daily_rollup"), awkward_dir)
    assert_same_rows(incremental_daily_rollup(spark, awkward_dir, out), expected)


def test_rollup_writes_only_days_affected_by_new_load(spark, tables, out):
    data_dir = tables(
        make_metering_row("2023-05-01", 1),
        make_metering_row("2023-05-02", 2),
        make_metering_row("2024-03-10", 4),
    )
    incremental_daily_rollup(spark, data_dir, out)
    existing_files = set(Path(out).rglob("*.parquet"))

    tables(make_metering_row("2023-05-01", 10, loaded_at="2024-03-20"))
    for _ in range(2):
        daily_rows = (
            incremental_daily_rollup(spark, data_dir, out)
            .orderBy("usage_date")
            .collect()
        )
        assert [row.credits for row in daily_rows] == [11, 2, 4]
    assert (
        spark.read.parquet(
            *map(str, set(Path(out).rglob("*.parquet")) - existing_files)
        ).count()
        == 1
    )


def test_rollup_counts_multi_file_and_late_arriving_loads(spark, tables, out):
    incremental_daily_rollup(spark, tables(make_metering_row("2024-03-10", 1)), out)
    data_dir = tables(
        make_metering_row("2024-03-10", 10),
        make_metering_row("2024-03-10", 100, loaded_at="2023-01-01"),
    )
    [row] = incremental_daily_rollup(spark, data_dir, out).collect()
    assert (row.n_rows, row.credits) == (3, 111)


def test_export_with_outlier_date_merges_without_affecting_other_rows(
    spark, tables, out
):
    days = ("0001-01-01", "2024-04-01", "2042-04-01", "9999-12-31")
    data_dir = tables(
        *(
            make_export_row(line_id, f"A,WH,{day} 23:00:00,1,0,1")
            for line_id, day in enumerate(days)
        )
    )
    merged_df = loading.merge_metering_exports(spark, data_dir, out)
    assert sorted(str(row.usage_date) for row in merged_df.collect()) == [*days]
    stored_df = spark.read.parquet(f"{out}/{loading.MERGED_METERING_TABLE}").orderBy(
        "line_id"
    )
    expected_loaded_at = [
        datetime(1, 1, 2),
        datetime(2024, 4, 2),
        datetime(2042, 4, 2),
        datetime.max,
    ]
    assert stored_df.toArrow()["loaded_at"].to_pylist() == expected_loaded_at


def test_month_end_close_writes_same_tables_after_restart(spark, awkward_dir, out):
    with stopped_at(OutputStore, "replace", 1):
        month_end_close(spark, awkward_dir, output_dir=out)
    statements_df = month_end_close(spark, awkward_dir, output_dir=out)
    assert_same_rows(
        statements_df, run_sql(load_statement("month_end_close"), awkward_dir)
    )
    rejected_sql = f"SELECT line_id FROM ({load_statement('load_metering_exports')}) WHERE status != 'ok'"
    assert_same_rows(
        spark.read.parquet(f"{out}/{loading.QUARANTINE_TABLE}").select("line_id"),
        run_sql(rejected_sql, awkward_dir),
    )


def test_quality_checks_raise_on_schema_mismatch(spark, awkward_dir, out):
    altered_df = (
        STORAGE.read(spark, awkward_dir)
        .drop("database_name")
        .withColumn("database_id", lit("one"))
    )
    altered_df.write.parquet(out)
    with pytest.raises(
        SchemaMismatchError,
        match="database_id should be bigint but is string; database_name .* missing",
    ):
        source_quality_checks(spark, table_paths(awkward_dir) | {STORAGE.name: out})
