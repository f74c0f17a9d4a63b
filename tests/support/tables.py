"""Factories for test input rows with default values, and helpers to write them as Parquet tables."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from meterline.sources import catalog

# Fake webhook URLs under the reserved .invalid top-level domain.
SLACK_URL = "https://first-chat.invalid/hooks/made-up-token"
TEAMS_URL = "https://second-chat.invalid/incoming/made-up-token"
BOTH_WEBHOOKS = json.dumps({"slack_url": SLACK_URL, "teams_url": TEAMS_URL})

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class TableRow(NamedTuple):
    source: catalog.Source
    values: dict[str, Any]


def make_metering_row(
    timestamp, credits, account="A", name="WH", **overrides
) -> TableRow:
    defaults = {
        "service_type": "WAREHOUSE",
        "entity_id": 1,
        "credits_used_compute": credits,
        "credits_used_cloud_services": 0,
        "loaded_at": _parse_timestamp(timestamp) + timedelta(hours=3),
    }
    values = {
        "account": account,
        "name": name,
        "start_time": timestamp,
        "credits_used": credits,
    }
    return TableRow(catalog.METERING, defaults | values | overrides)


def make_storage_row(day, size, account="A", **overrides) -> TableRow:
    defaults = {
        "database_id": 1,
        "database_name": "DB",
        "loaded_at": _parse_timestamp(day) + timedelta(days=1),
    }
    values = {"account": account, "usage_date": day, "average_database_bytes": size}
    return TableRow(catalog.STORAGE, defaults | values | overrides)


def make_billing_row(
    day, dollars=1, account="A", level="Standard", **overrides
) -> TableRow:
    defaults = {
        "organization": "ORG",
        "contract_number": 1,
        "region": "north",
        "usage_type": "compute",
        "quantity": 1,
        "loaded_at": _parse_timestamp(day) + timedelta(days=1),
    }
    values = {
        "account": account,
        "usage_date": day,
        "service_level": level,
        "usage_in_currency": dollars,
    }
    return TableRow(catalog.BILLING, defaults | values | overrides)


def make_restatement_row(
    change_id, updated_row: TableRow, is_deleted=False, changed_at="2024-04-01"
) -> TableRow:
    change_metadata = {
        "change_id": change_id,
        "changed_at": changed_at,
        "is_deleted": is_deleted,
    }
    return TableRow(catalog.RESTATEMENTS, updated_row.values | change_metadata)


def make_export_row(line_id, line, file_name="export.csv") -> TableRow:
    return TableRow(
        catalog.EXPORTS, {"line_id": line_id, "file_name": file_name, "line": line}
    )


def make_settings_row(
    account="A",
    report_format="account",
    webhooks=BOTH_WEBHOOKS,
    installed_on="2023-01-01",
) -> TableRow:
    values = {
        "account": account,
        "report_format": report_format,
        "webhooks": webhooks,
        "installed_on": installed_on,
    }
    return TableRow(catalog.SETTINGS, values)


def make_request_row(
    request_id, body, account="A", run_id=1, batch_no=0, received_at="2024-03-15"
) -> TableRow:
    values = {
        "account": account,
        "run_id": run_id,
        "batch_no": batch_no,
        "received_at": received_at,
    }
    return TableRow(
        catalog.REQUESTS, {"request_id": request_id, "body": body, **values}
    )


def make_response_row(response_id, url, attempt, status_code, body=None) -> TableRow:
    values = {
        "response_id": response_id,
        "url": url,
        "attempt": attempt,
        "status_code": status_code,
        "body": body,
    }
    return TableRow(catalog.WEBHOOK_RESPONSES, values)


def make_request_body(*rows) -> str:
    """Build a JSON request body from (name, forecast, change) rows."""
    return json.dumps({"data": [[index, *row] for index, row in enumerate(rows)]})


def write_tables(data_dir: Path, rows: Iterable[TableRow]) -> str:
    """Append one Parquet file to each table referenced by ``rows``, and create any other missing tables as empty."""
    rows = list(rows)
    for source in catalog.SOURCES:
        source_rows = [row.values for row in rows if row.source is source]
        table_dir = Path(source.path(str(data_dir)))
        if source_rows or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            columns = {
                name: _to_arrow_array(
                    [values[name] for values in source_rows], data_type
                )
                for name, data_type in source.types.items()
            }
            pq.write_table(
                pa.table(columns),
                table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
            )
    return str(data_dir)


def _parse_timestamp(value) -> datetime:
    return datetime.fromisoformat(str(value))


def _to_arrow_array(values: list, data_type: str) -> pa.Array:
    if data_type.startswith("decimal"):
        arrow_type, parse = (
            pa.decimal128(*map(int, data_type[len("decimal(") : -1].split(","))),
            Decimal,
        )
    else:
        arrow_type, parse = _ARROW_TYPES[data_type], {
            "date": date.fromisoformat,
            "timestamp_ntz": _parse_timestamp,
        }.get(data_type)
    return pa.array(
        [
            parse(str(value)) if parse and value is not None else value
            for value in values
        ],
        arrow_type,
    )
