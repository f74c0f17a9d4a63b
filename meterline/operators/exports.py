"""Parse and validate metering export files, and upsert the valid records into the metering history."""

from __future__ import annotations

import operator
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    date_add,
    explode,
    get,
    least,
    lit,
    nullif,
    struct,
    unix_date,
    when,
)

from meterline.functions.csv_text import parse_csv_fields, parse_credits, parse_time
from meterline.functions.dates import timestamp_ntz_literal
from meterline.operators.joins import join_lookup, stack
from meterline.sources.catalog import CREDIT_COLUMNS, METERING
from meterline.sources.workspace import materialize

FIELDS = ("account", "name", "start_time", *CREDIT_COLUMNS)
HEADER = ",".join(FIELDS)
ACCEPTED_STATUS = "ok"

_UPSERT_KEY = ("account", "name_key", "start_time")


def parse_lines(exports: DataFrame) -> DataFrame:
    """Drop header lines and add ``status`` and the typed :data:`FIELDS` to the remaining lines.

    ``status`` is the first failed check (``shape``, ``account``, ``time`` or ``number``), or ``ok`` if all pass.
    Fields are populated only for valid lines, and empty fields become null.
    """
    lines = exports.filter(~col("line").eqNullSafe(HEADER))
    # Spark inlines a regular column's expression into every filter on it. Using explode parses each line only once.
    split = lines.withColumn(
        "fields", explode(array(parse_csv_fields(col("line"), len(FIELDS))))
    )
    raw = {
        name: nullif(get("fields", position), lit(""))
        for position, name in enumerate(FIELDS)
    }
    typed = split.withColumns(
        {
            **raw,
            "start_time": parse_time(raw["start_time"]),
            **{
                name: parse_credits(raw[name]).cast(METERING.types[name])
                for name in CREDIT_COLUMNS
            },
        }
    )
    has_invalid_number = reduce(
        operator.or_,
        (raw[name].isNotNull() & col(name).isNull() for name in CREDIT_COLUMNS),
    )
    status = (
        when(col("fields").isNull(), "shape")
        .when(col("account").isNull(), "account")
        .when(col("start_time").isNull(), "time")
        .when(has_invalid_number, "number")
        .otherwise(ACCEPTED_STATUS)
    )
    accepted_fields = (
        when(col("status") == ACCEPTED_STATUS, col(name)).alias(name) for name in FIELDS
    )
    return typed.withColumn("status", status).select(
        *exports.columns, "status", *accepted_fields
    )


def get_latest_exports(parsed: DataFrame) -> DataFrame:
    """Return the latest accepted line for each account, name and start time. Empty names are already null."""
    keys = ("account", "name", "start_time")
    latest = F.max(struct("line_id", *CREDIT_COLUMNS)).alias("latest")
    return (
        parsed.filter(col("status") == ACCEPTED_STATUS)
        .groupBy(*keys)
        .agg(latest)
        .select(*keys, "latest.*")
    )


def merge_into(
    history: DataFrame, parsed: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Upsert the accepted lines into ``history``. Only dates in the export are joined; other rows pass through.

    New rows are timestamped with ``loaded_at``, which defaults to the end of each row's own date.
    """
    incoming = materialize(get_latest_exports(parsed))
    day = col("start_time").cast("date")
    is_affected = unix_date(day).isin(
        incoming.agg(collect_set(unix_date(day))).first()[0]
    )
    end_of_day = least(
        date_add(day, 1).cast("timestamp_ntz"), timestamp_ntz_literal(datetime.max)
    )
    return stack(
        history.filter(~is_affected).select(*METERING.columns),
        upsert_hours(
            history.filter(is_affected),
            incoming,
            timestamp_ntz_literal(loaded_at) if loaded_at else end_of_day,
        ),
    )


def upsert_hours(
    history: DataFrame, incoming: DataFrame, loaded_at: Column
) -> DataFrame:
    """Upsert rows from :func:`get_latest_exports`, replacing all history rows with the same account, name and hour.

    Upserted rows include their ``line_id`` and a ``replaced`` flag. Exports have no service type or entity, so these
    are taken from the most recently loaded of the replaced rows.
    """
    name_key = coalesce("name", lit(""))
    history = history.withColumn("name_key", name_key)
    incoming = incoming.withColumn("name_key", name_key)
    incoming_keys = incoming.select(*_UPSERT_KEY)
    replaced = (
        join_lookup(history, incoming_keys, _UPSERT_KEY, "left_semi")
        .groupBy(*_UPSERT_KEY)
        .agg(F.max(struct("loaded_at", "entity_id", "service_type")).alias("old"))
    )
    new_rows = join_lookup(incoming, replaced, _UPSERT_KEY).select(
        *FIELDS,
        "old.service_type",
        "old.entity_id",
        loaded_at.alias("loaded_at"),
        "line_id",
        col("old").isNotNull().alias("replaced"),
    )
    return stack(
        join_lookup(history, incoming_keys, _UPSERT_KEY, "left_anti").select(
            *METERING.columns
        ),
        new_rows,
    )
