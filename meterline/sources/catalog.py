"""Input table definitions with declared schemas and batch and streaming readers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, time
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from meterline.functions.dates import timestamp_ntz_literal
from meterline.periods import month_number
from meterline.sources import files

# A directory with one ``<table>.parquet`` file or directory per table, or a mapping of table names to locations.
# A location is a Parquet path, or ``table:NAME`` for a table or view of any format in the session's catalog.
DataDir = str | Mapping[str, str]
CATALOG_PREFIX = "table:"

# Tables may be partitioned by ``usage_month=YYYYMM``, which enables partition pruning for date range reads.
MONTH_PARTITION = "usage_month"


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


@dataclass(frozen=True)
class Source:
    """An input table. If ``time_column`` is set, ``usage_date`` is derived from it on read."""

    name: str
    types: Mapping[str, str]
    time_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )

    def path(self, data_dir: DataDir) -> str:
        return (
            str(data_dir[self.name])
            if isinstance(data_dir, Mapping)
            else f"{data_dir}/{self.name}.parquet"
        )

    def read(
        self,
        spark: SparkSession,
        data_dir: DataDir,
        first: date | None = None,
        last: date | None = None,
    ) -> DataFrame:
        """Read rows dated ``first`` through ``last``, inclusive. Either bound may be omitted."""
        return self._between(self._load(spark.read, self.path(data_dir)), first, last)

    def stream(
        self,
        spark: SparkSession,
        data_dir: DataDir,
        options: Mapping[str, str],
        first: date | None = None,
        last: date | None = None,
    ) -> DataFrame:
        """Stream the same rows as :meth:`read` from existing and newly arriving files."""
        location = self.path(data_dir)
        if not location.startswith(CATALOG_PREFIX) and files.is_file(spark, location):
            # The file source requires a directory or a glob, so use a glob that matches only this file.
            location = f"{location[:-1]}[{location[-1]}]"
        return self._between(
            self._load(spark.readStream.options(**options), location), first, last
        )

    def verify(self, spark: SparkSession, data_dir: DataDir) -> None:
        """Raise :class:`SchemaMismatchError` if the stored and declared schemas differ. Extra columns are allowed."""
        location = self.path(data_dir)
        table = _parse_catalog_name(location)
        actual_types = dict(
            (spark.table(table) if table else spark.read.parquet(location)).dtypes
        )
        mismatches = [
            f"{column} should be {data_type} but is {actual_types.get(column, 'missing')}"
            for column, data_type in self.types.items()
            if actual_types.get(column) != data_type
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.name}: " + "; ".join(mismatches))

    def stored_at(self, spark: SparkSession, data_dir: DataDir) -> set[str]:
        """Return the paths that contain the table's data files."""
        location = self.path(data_dir)
        table = _parse_catalog_name(location)
        return (
            {
                unquote(file).rpartition("/")[0]
                for file in spark.table(table).inputFiles()
            }
            if table
            else {location}
        )

    def _load(
        self, reader: DataFrameReader | DataStreamReader, location: str
    ) -> DataFrame:
        if not (table := _parse_catalog_name(location)):
            return reader.schema(self.schema).parquet(location)
        df = reader.table(table)
        declared_columns = [
            col(column).cast(data_type).alias(column)
            for column, data_type in self.types.items()
        ]
        return df.select(*declared_columns, *{MONTH_PARTITION}.intersection(df.columns))

    def _between(
        self, df: DataFrame, first: date | None, last: date | None
    ) -> DataFrame:
        if MONTH_PARTITION in df.columns:
            if first:
                df = df.filter(col(MONTH_PARTITION) >= month_number(first))
            if last:
                df = df.filter(col(MONTH_PARTITION) <= month_number(last))
            df = df.drop(MONTH_PARTITION)
        event_time = col(self.time_column or "usage_date")
        if first:
            df = df.filter(
                event_time
                >= (timestamp_ntz_literal(first) if self.time_column else first)
            )
        if last:
            df = df.filter(
                event_time
                <= (
                    timestamp_ntz_literal(datetime.combine(last, time.max))
                    if self.time_column
                    else last
                )
            )
        return (
            df.withColumn("usage_date", event_time.cast("date"))
            if self.time_column
            else df
        )


def _parse_catalog_name(location: str) -> str | None:
    return (
        location.removeprefix(CATALOG_PREFIX)
        if location.startswith(CATALOG_PREFIX)
        else None
    )


METERING = Source(
    "metering_history",
    {
        "account": "string",
        "service_type": "string",
        "entity_id": "bigint",
        "name": "string",
        "start_time": "timestamp_ntz",
        "credits_used_compute": "decimal(18,4)",
        "credits_used_cloud_services": "decimal(18,4)",
        "credits_used": "decimal(19,4)",
        "loaded_at": "timestamp_ntz",
    },
    time_column="start_time",
)

# Maps each metering credit column to the output alias of its sum.
CREDIT_SUM_ALIASES = {
    "credits_used_compute": "credits_compute",
    "credits_used_cloud_services": "credits_cloud_services",
    "credits_used": "credits",
}
CREDIT_COLUMNS = tuple(CREDIT_SUM_ALIASES)

STORAGE = Source(
    "storage_usage",
    {
        "account": "string",
        "usage_date": "date",
        "database_id": "bigint",
        "database_name": "string",
        "average_database_bytes": "decimal(26,2)",
        "loaded_at": "timestamp_ntz",
    },
)

CHARGE_TYPES = {
    "account": "string",
    "usage_date": "date",
    "organization": "string",
    "contract_number": "bigint",
    "region": "string",
    "service_level": "string",
    "usage_type": "string",
    "quantity": "decimal(18,4)",
    "usage_in_currency": "decimal(18,2)",
}

BILLING = Source(
    "usage_in_currency_daily", {**CHARGE_TYPES, "loaded_at": "timestamp_ntz"}
)

RESTATEMENTS = Source(
    "billing_restatements",
    {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "is_deleted": "boolean",
        **CHARGE_TYPES,
    },
)

EXPORTS = Source(
    "metering_exports", {"line_id": "bigint", "file_name": "string", "line": "string"}
)

SETTINGS = Source(
    "account_settings",
    {
        "account": "string",
        "report_format": "string",
        "webhooks": "string",
        "installed_on": "date",
    },
)

REQUESTS = Source(
    "report_requests",
    {
        "request_id": "bigint",
        "account": "string",
        "run_id": "bigint",
        "batch_no": "int",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    time_column="received_at",
)

WEBHOOK_RESPONSES = Source(
    "webhook_responses",
    {
        "response_id": "bigint",
        "url": "string",
        "attempt": "int",
        "status_code": "int",
        "body": "string",
    },
)

SOURCES = (
    METERING,
    STORAGE,
    BILLING,
    RESTATEMENTS,
    EXPORTS,
    SETTINGS,
    REQUESTS,
    WEBHOOK_RESPONSES,
)
USAGE_SOURCES = {"metering": METERING, "storage": STORAGE, "billing": BILLING}


def table_paths(data_dir: DataDir) -> dict[str, str]:
    """Map table names to paths. Override an entry to change a job's input, e.g. from raw to restated billing."""
    return {source.name: source.path(data_dir) for source in SOURCES}
