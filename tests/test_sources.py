"""Tests for reading source tables and persisting results."""

from datetime import date
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, isnull, lit, repeat, zeroifnull

from meterline.plans.ingest.loading import CLEANED_METERING_TABLE, metering_latest_rows
from meterline.sources import files
from meterline.sources.catalog import (
    METERING,
    MONTH_PARTITION,
    STORAGE,
    SchemaMismatchError,
)
from meterline.sources.keyed_table import KeyedTable
from meterline.sources.output import OutputStore
from meterline.sources.workspace import (
    MAX_BROADCAST_BYTES,
    SHARED_DIR_SETTING,
    broadcast_if_small,
    get_shared_dir,
)
from meterline.streaming.redelivery import stream_daily_credits
from tests.support.compare import assert_same_rows
from tests.support.faults import stopped_at
from tests.support.plans import get_final_plan
from tests.support.tables import make_metering_row

FIRST, LAST = date(2024, 2, 1), date(2024, 3, 15)


def test_date_range_includes_full_start_and_end_days(spark, tables):
    timestamps = [
        "2024-01-31 23:59:59.999999",
        "2024-02-01",
        "2024-03-15 23:59:59.999999",
        "2024-03-16",
    ]
    data_dir = tables(
        *(make_metering_row(timestamp, i) for i, timestamp in enumerate(timestamps))
    )
    rows = METERING.read(spark, data_dir, FIRST, LAST).collect()
    assert [(row.usage_date, row.credits_used) for row in rows] == [
        (FIRST, 1),
        (LAST, 2),
    ]


def test_date_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_final_plan(
        STORAGE.read(spark, sample_dir, FIRST, LAST).select("account")
    )
    assert "GreaterThanOrEqual(usage_date,2024-02-01)" in plan
    assert "ReadSchema: struct<account:string,usage_date:date>" in plan


def write_metering_with_time_unit(tables, unit, **write_options):
    """Write a three-row metering table with start_time in the given unit and return the data directory."""
    data_dir = tables(
        make_metering_row("1969-12-31", 1),
        make_metering_row("2024-02-01", 2),
        make_metering_row("2024-03-16", 4),
    )
    [path] = Path(METERING.path(data_dir)).iterdir()
    arrow_table = pq.read_table(path)
    column_types = dict(zip(arrow_table.schema.names, arrow_table.schema.types)) | {
        "start_time": pa.timestamp(unit)
    }
    pq.write_table(arrow_table.cast(pa.schema(column_types)), path, **write_options)
    return data_dir


@pytest.mark.parametrize(
    ("unit", "as_int96"), [("ms", False), ("us", False), ("ns", True)]
)
def test_date_filter_works_across_timestamp_encodings(spark, tables, unit, as_int96):
    data_dir = write_metering_with_time_unit(
        tables, unit, use_deprecated_int96_timestamps=as_int96
    )
    for start_date, end_date, expected in (
        (FIRST, LAST, [2]),
        (date(1969, 12, 31), FIRST, [1, 2]),
        (LAST, date.max, [4]),
    ):
        assert [
            row.credits_used
            for row in METERING.read(spark, data_dir, start_date, end_date).collect()
        ] == expected


def test_unsupported_timestamp_encoding_raises_instead_of_dropping_rows(spark, tables):
    with pytest.raises(
        Exception, match="PARQUET_COLUMN_DATA_TYPE_MISMATCH|PARQUET_TYPE_ILLEGAL"
    ):
        METERING.read(
            spark, write_metering_with_time_unit(tables, "ns"), FIRST, LAST
        ).collect()


def test_date_filter_prunes_month_partitions(spark, awkward_dir, out):
    store = OutputStore(spark, out)
    store.replace_by_month(
        "monthly",
        METERING.read(spark, awkward_dir).select(*METERING.columns),
        "start_time",
    )
    df = METERING.read(spark, {METERING.name: store.path("monthly")}, FIRST, LAST)
    assert ">= 202402" in get_final_plan(df).split("PartitionFilters")[1]
    assert_same_rows(df, METERING.read(spark, awkward_dir, FIRST, LAST))


def test_csv_catalog_view_is_cast_to_declared_schema(spark, tables, out):
    data_dir = tables(
        make_metering_row("2024-01-31", 1), make_metering_row("2024-02-01", "2.5")
    )
    METERING.read(spark, data_dir).write.csv(out, header=True)
    spark.read.csv(out, header=True).createOrReplaceTempView("metering_as_text")
    view_source = {METERING.name: "table:metering_as_text"}
    assert_same_rows(
        METERING.read(spark, view_source, FIRST, LAST),
        METERING.read(spark, data_dir, FIRST, LAST),
    )
    with pytest.raises(
        SchemaMismatchError, match="start_time should be timestamp_ntz but is string"
    ):
        METERING.verify(spark, view_source)


def test_catalog_table_can_be_streamed_but_not_overwritten(spark, awkward_dir, out):
    metering_latest_rows(spark, awkward_dir, out)
    table_path = f"{out}/{CLEANED_METERING_TABLE}"
    spark.catalog.createTable("cleaned_metering", table_path, "parquet")
    spark.catalog.recoverPartitions("cleaned_metering")
    table_source = {METERING.name: "table:cleaned_metering"}
    assert_same_rows(
        stream_daily_credits(spark, table_source),
        stream_daily_credits(spark, {METERING.name: table_path}),
    )
    with pytest.raises(ValueError, match="would change the input"):
        metering_latest_rows(spark, table_source, out)


def test_output_defaults_to_unique_path_in_shared_dir(spark):
    first_store = OutputStore(spark, None)
    second_store = OutputStore(spark, None)
    assert first_store.folder != second_store.folder
    assert first_store.folder.startswith(get_shared_dir(spark))


def test_append_ignores_uncommitted_files_from_killed_run(spark, out):
    staging_dir = Path(
        out, "queue", "_temporary", "0", "task_202401010000_0001_m_000000"
    )
    staging_dir.mkdir(parents=True)
    (staging_dir / "part-00000-killed.json").write_text('{"id": 0}\n')
    assert sorted(
        row.id
        for row in OutputStore(spark, out)
        .enqueue("queue", spark.range(2), ["id"])
        .collect()
    ) == [0, 1]


def test_cluster_requires_shared_dir_setting():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        get_shared_dir(cluster_session)


@pytest.mark.parametrize(
    ("text_length", "is_broadcast"), [(10, True), (MAX_BROADCAST_BYTES // 100, False)]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, text_length, is_broadcast):
    lookup_df = broadcast_if_small(
        spark.range(100).withColumn("text", repeat(lit("x"), text_length))
    )
    assert (
        "strategy=broadcast" in lookup_df._jdf.queryExecution().analyzed().toString()
    ) == is_broadcast


class TestKeyedTable:
    SCHEMA = "key int, value int"

    def open(self, spark, path):
        return KeyedTable(
            spark, path, ["key"], self.SCHEMA, zeroifnull("key") % 2 + 202401
        )

    def test_matches_reference_dict_across_upserts_deletes_and_compaction(
        self, spark, out
    ):
        rng, expected = Random(1), {}
        for step in range(10):
            changes = {
                key: rng.choice([None, step, step])
                for key in rng.sample([None, *range(7)], 3)
            }
            table = self.open(spark, out)
            table.upsert(
                spark.createDataFrame(changes.items(), self.SCHEMA),
                {"step": step},
                isnull("value"),
            )
            expected = {
                key: value
                for key, value in (expected | changes).items()
                if value is not None
            }
            assert dict(table.read().collect()) == expected

        reopened = self.open(spark, out)
        assert (reopened.note, reopened.live_versions()) == ({"step": 9}, [10, 9, 8])
        unused_folders = KeyedTable.unused_folders(spark, out)
        assert len(unused_folders) == 7
        assert not [
            folder
            for folder in unused_folders
            for file in reopened.read().inputFiles()
            if folder in file
        ]
        assert dict(KeyedTable.current_rows(spark, out).collect()) == expected
        odd_key_entries = {
            key: value for key, value in expected.items() if key and key % 2
        }
        assert (
            dict(reopened.read(col(MONTH_PARTITION) == 202402).collect())
            == odd_key_entries
        )

    def test_uncommitted_upsert_is_invisible_and_superseded(self, spark, out):
        with stopped_at(files, "create_record", 1):
            self.open(spark, out).upsert(spark.createDataFrame([(1, 1)], self.SCHEMA))
        assert list(Path(out).rglob("*.parquet"))
        assert self.open(spark, out).read().isEmpty()

        self.open(spark, out).upsert(spark.createDataFrame([(2, 2)], self.SCHEMA))
        assert dict(KeyedTable.current_rows(spark, out).collect()) == {2: 2}

    def test_stale_writer_fails_without_corrupting_table(self, spark, out):
        first_writer = self.open(spark, out)
        stale_writer = self.open(spark, out)
        first_writer.upsert(spark.createDataFrame([(1, 1)], self.SCHEMA))
        with pytest.raises(FileExistsError):
            stale_writer.upsert(spark.createDataFrame([(2, 2)], self.SCHEMA))
        assert dict(KeyedTable.current_rows(spark, out).collect()) == {1: 1}
