"""Storage for job output tables.

All write modes are safe to retry: if a run fails before Spark commits a write, the rerun produces the same table
as an uninterrupted run.
"""

from __future__ import annotations

import secrets
import uuid
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.types import StructType

from meterline.functions.dates import year_month
from meterline.functions.json_text import UNLIMITED_STRING_OPTIONS
from meterline.operators.joins import join_lookup
from meterline.sources import files
from meterline.sources.catalog import MONTH_PARTITION, DataDir, Source
from meterline.sources.workspace import get_shared_dir


def date_partition(table: str, as_of: date) -> str:
    """Return the relative path of the ``as_of`` partition of ``table``, usable in place of a table name."""
    return f"{table}/as_of={as_of.isoformat()}"


class OutputStore:
    """Reads and writes named tables under ``output_dir``.

    Without ``output_dir``, a new shared directory is used, and later runs won't resume from it.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self.spark = spark
        self.folder = (
            str(output_dir)
            if output_dir
            else f"{get_shared_dir(spark)}/meterline-{uuid.uuid4().hex}"
        )

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def read(
        self, table: str, schema: StructType | str, file_format: str = "parquet"
    ) -> DataFrame:
        return self.spark.read.load(
            self.path(table), file_format, schema, **UNLIMITED_STRING_OPTIONS
        )

    def check_apart(self, table: str, data_dir: DataDir, *sources: Source) -> None:
        """Raise ``ValueError`` if the output path of ``table`` overlaps any of the job's input ``sources``."""
        for path in set().union(
            *(source.stored_at(self.spark, data_dir) for source in sources)
        ):
            if files.overlap(self.spark, self.path(table), path):
                raise ValueError(
                    f"Writing {self.path(table)} would change the input {path}"
                )

    def replace(self, table: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite ``table`` with ``df``, even if it is empty, and read the result back."""
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(self.path(table), "overwrite", list(partition_by) or None)
        return self.read(table, df.schema)

    def replace_by_month(
        self, table: str, df: DataFrame, date_column: str
    ) -> DataFrame:
        """Like :meth:`replace`, but partition by usage month so that source readers can prune partitions."""
        return self.replace(
            table, with_month_partition(df, date_column), MONTH_PARTITION
        ).drop(MONTH_PARTITION)

    def replace_dates(self, table: str, df: DataFrame, dates: Iterable[date]) -> None:
        """Overwrite the ``as_of`` partitions for ``dates`` with ``df``, leaving other partitions unchanged."""
        existing_dates = map(
            date.fromisoformat,
            files.list_partition_values(self.spark, self.path(table), "as_of"),
        )
        stale_dates = set(dates).intersection(existing_dates)
        df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path(table), "overwrite", ["as_of"]
        )
        if stale_dates:
            # Dynamic partition overwrite skips dates that no longer have rows, so clear those explicitly.
            for empty_date in stale_dates.difference(
                df.agg(collect_set("as_of")).first()[0]
            ):
                self.replace(
                    date_partition(table, empty_date),
                    df.drop("as_of").filter(lit(False)),
                )

    def not_stored(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        file_format: str = "parquet",
    ) -> DataFrame:
        """Return the rows of ``df`` whose key isn't in ``table``, so appending them won't duplicate existing keys."""
        if not files.list_names(self.spark, self.path(table)):
            return df
        existing_keys = self.read(table, df.select(*key).schema, file_format).select(
            *key
        )
        return join_lookup(df, existing_keys, key, "left_anti")

    def append(
        self,
        table: str,
        df: DataFrame,
        *partition_by: str,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Append ``df`` to ``table`` and return the full table."""
        # A killed run leaves uncommitted files, which a later write with the same attempt ID would commit.
        writer = df.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.save(self.path(table), file_format, "append", list(partition_by) or None)
        return self.read(table, df.schema, file_format)

    def enqueue(self, table: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Append a JSON record for each row whose key isn't already queued, and return the full queue."""
        return self.append(
            table, self.not_stored(table, df, key, "json"), file_format="json"
        )


def with_month_partition(df: DataFrame, date_column: str) -> DataFrame:
    """Add the month partition column and sort by date within partitions to enable Parquet page skipping."""
    return df.withColumn(MONTH_PARTITION, year_month(date_column)).sortWithinPartitions(
        MONTH_PARTITION, date_column
    )
