"""Check that task count, not task size, scales with input, even in a session configured for a single partition."""

import shutil
from unittest.mock import patch

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from meterline.jobs import JOBS
from meterline.operators.partitioning import SHUFFLE_PARTITIONS_SETTING, small_tasks
from meterline.session import configured
from meterline.sources.workspace import materialize
from meterline.statements import load_statement
from meterline.streaming import alerts
from meterline.streaming.runner import TriggerConfig
from tests.support.compare import assert_same_rows, run_sql
from tests.support.plans import LARGE_DATA_SETTINGS
from tests.support.tables import (
    make_restatement_row,
    make_billing_row,
    make_metering_row,
    write_tables,
)

SINGLE_TASK_CONF = LARGE_DATA_SETTINGS | {
    SHUFFLE_PARTITIONS_SETTING: "1",
    "spark.sql.files.minPartitionNum": "1",
}
ONE_FILE_PER_TASK_CONF = {"spark.sql.files.maxPartitionBytes": "512k"}


@pytest.fixture(scope="module")
def many_files(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("many-files")
    for account in (f"AB{i:06d}" for i in range(96)):
        write_tables(
            data_dir,
            [
                make_metering_row("2024-03-10", 1, account=account),
                make_billing_row("2024-03-10", account=account),
            ],
        )
    return str(data_dir)


@pytest.fixture(autouse=True)
def large_portions(spark):
    with configured(
        spark, SINGLE_TASK_CONF | {"spark.sql.files.maxPartitionBytes": "1GB"}
    ):
        yield


def max_task_row_fraction(df, task_id_col):
    counts = [
        row["count"]
        for row in df.withColumn("task", task_id_col).groupBy("task").count().collect()
    ]
    return max(counts) / sum(counts)


def max_file_row_fraction(spark, path):
    return max_task_row_fraction(spark.read.parquet(path), input_file_name())


def test_small_tasks_scales_with_input_keeps_lower_size_limit_and_restores_conf(spark):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2m"}):
        original_conf = spark.conf.getAll
        for n_partitions in (3, 30):
            with small_tasks(
                spark, spark.range(0, 100, numPartitions=n_partitions)
            ) as n_tasks:
                assert (
                    n_tasks
                    == int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
                    == 2 * n_partitions
                )
                assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(
                    2 * 2**20
                )
        assert spark.conf.getAll == original_conf


def test_anomaly_scoring_is_distributed_across_tasks(spark, many_files):
    assert (
        max_task_row_fraction(
            JOBS["usage_anomaly_scores"](spark, many_files), spark_partition_id()
        )
        < 0.5
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("merge_metering_exports", "metering_merged"),
        ("merge_billing_restatements", "billing_restated"),
        ("metering_latest_rows", "metering_cleaned"),
    ],
)
def test_source_rewrite_distributes_sort_across_tasks(
    spark, many_files, out, name, table
):
    JOBS[name](spark, many_files, output_dir=out)
    assert max_file_row_fraction(spark, f"{out}/{table}") < 0.5


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_sliding_burn", "sliding_burn"),
        ("stream_restated_spend", "charges"),
        ("stream_prior_month_alerts", "hourly_credits"),
        ("stream_daily_credits", "seen_rows"),
    ],
)
def test_large_batch_distributes_aggregation_across_tasks(
    spark, many_files, out, name, table
):
    JOBS[name](spark, many_files, output_dir=out)
    assert max_file_row_fraction(spark, f"{out}/{table}") < 0.5


def test_small_batch_distributes_large_state_compaction_across_tasks(
    spark, many_files, tables, out
):
    job = JOBS["stream_restated_spend"]
    data_dir = shutil.copytree(many_files, tables(), dirs_exist_ok=True)
    job(spark, data_dir, output_dir=out)
    for i in range(7):
        tables(
            make_restatement_row(
                i, make_billing_row("2024-03-10", 5, account=f"AB{i:06d}")
            )
        )
    with configured(spark, ONE_FILE_PER_TASK_CONF):
        result_df = job(
            spark,
            data_dir,
            output_dir=out,
            cadence=TriggerConfig(max_files_per_batch=1),
        )
    assert_same_rows(
        result_df, run_sql(load_statement("stream_restated_spend"), data_dir)
    )
    assert max_file_row_fraction(spark, f"{out}/charges/update={8:012d}-*/*=*") < 0.25


def test_small_batch_distributes_hourly_state_reevaluation_across_tasks(
    spark, many_files, tables, out
):
    row_fractions = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        if "prior_month" in materialized_df.columns:
            row_fractions.append(
                max_task_row_fraction(materialized_df, spark_partition_id())
            )
        return materialized_df

    data_dir = shutil.copytree(many_files, tables(), dirs_exist_ok=True)
    alerts.stream_prior_month_alerts(spark, data_dir, out)
    tables(
        *(make_metering_row("2024-02-10", 0.5, account=f"AB{i:06d}") for i in range(96))
    )
    with configured(spark, ONE_FILE_PER_TASK_CONF), patch.object(
        alerts, "materialize", materialize_spy
    ):
        result_df = alerts.stream_prior_month_alerts(spark, data_dir, out)
    assert_same_rows(
        result_df, run_sql(load_statement("stream_prior_month_alerts"), data_dir)
    )
    assert max(row_fractions) < 0.25
