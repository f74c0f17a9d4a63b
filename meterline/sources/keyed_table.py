"""A Parquet table with one current row per key, for jobs that upsert their results incrementally."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from meterline.operators.joins import join_lookup, prefilter_by_keys, stack
from meterline.operators.partitioning import enough_tasks
from meterline.sources import files
from meterline.sources.catalog import MONTH_PARTITION

_COMPACTION_INTERVAL = 8
_UPDATE_COLUMN = "update"
_TOMBSTONE_COLUMN = "_removed"


class KeyedTable:
    """A merge-on-read table that emulates ``MERGE INTO``, which plain Parquet doesn't support.

    Each update writes only its changed rows to a new ``update=<id>`` directory, then commits them with a record in
    ``_commits``. Uncommitted updates are invisible to readers. The rows are committed atomically with ``note``,
    metadata describing the input they cover, so a job can resume exactly where it stopped.

    To limit read amplification, every 8th update also compacts the previous 7, every 64th the previous 63, and so
    on. Files are never overwritten or deleted: the caller is responsible for cleaning up :meth:`unused_folders`.

    ``month`` is an optional YYYYMM expression over the key columns. If set, it partitions the table so that months
    can be read individually.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType | str,
        month: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self.month = month
        self.version, commit = _read_latest_commit(spark, path)
        self.updates: list[str] = commit.get("updates", [])
        self.note: dict[str, Any] = commit.get("note", {})

    @classmethod
    def current_rows(cls, spark: SparkSession, path: str) -> DataFrame:
        """Read the table at ``path`` using the key and schema from its latest commit."""
        version, commit = _read_latest_commit(spark, path)
        if not version:
            raise FileNotFoundError(f"No table has been published at {path}")
        return cls(spark, path, commit["key"], commit["schema"]).read()

    @staticmethod
    def unused_folders(spark: SparkSession, path: str) -> list[str]:
        """List the directories under ``path`` left by compacted updates, or by failed updates that were retried."""
        version, commit = _read_latest_commit(spark, path)
        finished = (
            update
            for update in files.list_partition_values(spark, path, _UPDATE_COLUMN)
            if _parse_version(update) <= version
        )
        return [
            f"{path}/{_UPDATE_COLUMN}={update}"
            for update in finished
            if update not in commit["updates"]
        ]

    def live_versions(self) -> list[int]:
        """Return the versions of the updates in the current snapshot, newest first."""
        return [_parse_version(update) for update in self.updates]

    def read(
        self, month_filter: Column | None = None, wanted: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot. ``month_filter`` is a predicate on ``usage_month`` that prunes partitions.

        ``wanted`` holds key column or ``usage_month`` values to prefilter by before any shuffle. The prefilter is
        approximate, so a few other rows may remain.
        """
        df = self._merged(self.updates, wanted)
        return self._visible(df if month_filter is None else df.filter(month_filter))

    def last_written(self) -> DataFrame:
        """Return the rows of the latest update, including those of any earlier updates it compacted."""
        return self._visible(self._scan(self.updates[:1]))

    def sized_shuffles(self, spark: SparkSession) -> AbstractContextManager[None]:
        """Return a context manager that sizes shuffles for the stored rows, which even a small update can touch."""
        return (
            enough_tasks(spark, self._scan(self.updates))
            if self.updates
            else nullcontext()
        )

    def upsert(
        self,
        df: DataFrame,
        note: dict[str, Any] | None = None,
        removed: Column | None = None,
    ) -> None:
        """Upsert ``df``, which must have at most one row per key. Keys are deleted where ``removed`` is true."""
        version = self.version + 1
        update = f"{version:012d}-{uuid.uuid4().hex}"
        retained = [
            previous
            for previous in self.updates
            if _parse_version(previous) <= version - _count_compacted_versions(version)
        ]
        to_compact = [previous for previous in self.updates if previous not in retained]

        partitions = {} if self.month is None else {MONTH_PARTITION: self.month}
        changes = df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema),
            (lit(False) if removed is None else removed).alias(_TOMBSTONE_COLUMN),
            lit(update).alias(_UPDATE_COLUMN),
        ).withColumns(partitions)
        if to_compact:
            changes = self._newest(stack(changes, self._scan(to_compact)))
        with self.sized_shuffles(changes.sparkSession):
            changes.drop(_UPDATE_COLUMN).write.parquet(
                self._folder(update), partitionBy=list(partitions) or None
            )

        commit = {
            "key": self.key,
            "schema": self.schema.toDDL(),
            "updates": [update, *retained],
            "note": note or {},
        }
        files.create_record(self.spark, f"{self.path}/_commits/{version:012d}", commit)
        self.version, self.updates, self.note = (
            version,
            commit["updates"],
            commit["note"],
        )

    def _merged(self, updates: list[str], wanted: DataFrame | None) -> DataFrame:
        """Return the latest row per key, minimizing the shuffle of the oldest update, which is by far the largest."""
        deltas = updates[:-1]
        scans = (self._scan(subset) for subset in (updates[-1:], deltas))
        base, changes = (
            df if wanted is None else prefilter_by_keys(df, wanted, wanted.columns)
            for df in scans
        )
        if not deltas:
            return base
        in_changed_partition = (
            lit(True)
            if self.month is None
            else col(MONTH_PARTITION).isin(self._months_in(deltas))
        )
        return stack(
            base.filter(~in_changed_partition),
            join_lookup(
                base.filter(in_changed_partition),
                changes.select(*self.key),
                self.key,
                "left_anti",
            ),
            self._newest(changes) if len(deltas) > 1 else changes,
        )

    def _months_in(self, updates: list[str]) -> list[int]:
        months_per_update = (
            files.list_partition_values(
                self.spark, self._folder(update), MONTH_PARTITION
            )
            for update in updates
        )
        return sorted({int(month) for months in months_per_update for month in months})

    def _scan(self, updates: list[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add(_TOMBSTONE_COLUMN, "boolean")
            .add(_UPDATE_COLUMN, "string")
        )
        reader = self.spark.read.schema(
            schema if self.month is None else schema.add(MONTH_PARTITION, "integer")
        )
        if not updates:
            return reader.parquet()
        return reader.option("basePath", self.path).parquet(*map(self._folder, updates))

    def _newest(self, df: DataFrame) -> DataFrame:
        # The month is derived from the key. Grouping by it too lets Spark push month filters down to the scan.
        key = self.key if self.month is None else [*self.key, MONTH_PARTITION]
        value_columns = [column for column in df.columns if column not in key]
        return (
            df.groupBy(*key)
            .agg(max_by(struct(*value_columns), _UPDATE_COLUMN).alias("newest"))
            .select(*key, "newest.*")
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter(~col(_TOMBSTONE_COLUMN)).select(*self.schema.names)

    def _folder(self, update: str) -> str:
        return f"{self.path}/{_UPDATE_COLUMN}={update}"


def _read_latest_commit(spark: SparkSession, path: str) -> tuple[int, dict[str, Any]]:
    names = files.list_names(spark, f"{path}/_commits")
    return (
        (int(names[-1]), files.read_record(spark, f"{path}/_commits/{names[-1]}"))
        if names
        else (0, {})
    )


def _parse_version(update: str) -> int:
    return int(update.partition("-")[0])


def _count_compacted_versions(version: int) -> int:
    """Return the number of consecutive versions compacted into ``version``, including itself."""
    n_versions = 1
    while version % (n_versions * _COMPACTION_INTERVAL) == 0:
        n_versions *= _COMPACTION_INTERVAL
    return n_versions
