"""Small random tables covering edge cases: ties, nulls, duplicates, zero sums and period boundary dates.

All data is synthetic, including the webhook URLs and the deliberately malformed CSV lines and request bodies.
"""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from random import Random

from meterline.operators.exports import FIELDS, HEADER
from tests.support import tables
from tests.support.tables import TableRow

ACCOUNTS = [
    "HOT",
    "hot",
    "",
    "ÄCC",
    "X(GB)",
    *(f"A{number:02d}" for number in range(40)),
]
NAMES = [
    None,
    "",
    "WH",
    "wh",
    "WH ",
    "É",
    "E\N{COMBINING ACUTE ACCENT}",
    "🚀",
    "ＷＨ",
    'a,"b"|c',
    "C(GB)",
    "L" * 250,
]
NAMES += ["Total Usage", "DATABASE_BYTES(GB)"]
LEVELS = [
    None,
    "Standard",
    "Standard",
    "Standard",
    "standard",
    "Standard ",
    "Enterprise",
    "Premium",
]
CREDITS = [
    None,
    "0",
    "1",
    "1",
    "1",
    "-1",
    "-1",
    "2",
    "0.0025",
    "0.5",
    "7.3333",
    "1234567.565",
]
DOLLARS = [None, "0", "1", "1", "-1", "0.01", "10", "-33.33", "99999.99"]
SIZES = [
    None,
    "0",
    "1073741824",
    "1073741824",
    "-1073741824",
    "536870.91",
    "123456789012345.67",
]
EDGE_DATES = """
    2022-03-31 2022-12-31 2023-01-01 2023-03-15 2023-08-31 2023-09-01 2023-10-31 2023-11-01 2023-12-31 2024-01-01
    2024-01-15 2024-01-16 2024-01-19 2024-01-20 2024-01-31 2024-02-01 2024-02-14 2024-02-15 2024-02-16 2024-02-29
    2024-03-01 2024-03-14 2024-03-15 2024-03-16 2024-03-31 2024-04-01
""".split()
WEBHOOKS = [
    *[tables.BOTH_WEBHOOKS] * 6,
    json.dumps({"slack_url": tables.SLACK_URL, "teams_url": ""}),
    json.dumps({"teams_url": tables.TEAMS_URL}),
    json.dumps({"slack_url": 5, "teams_url": [tables.TEAMS_URL]}),
    f"[{tables.BOTH_WEBHOOKS}]",
    tables.BOTH_WEBHOOKS[:-1],
    tables.BOTH_WEBHOOKS + "}",
    "",
    None,
]


def generate_edge_case_rows(seed: int) -> list[TableRow]:
    rng = Random(seed)
    metering_rows = _with_duplicates(
        rng, [_random_metering_row(rng) for _ in range(1500)]
    )
    charge_rows = _with_duplicates(rng, [_random_charge_row(rng) for _ in range(700)])
    rows = [
        *metering_rows,
        *charge_rows,
        *_with_duplicates(rng, [_random_storage_row(rng) for _ in range(400)]),
        *_random_change_rows(rng, charge_rows),
        *_random_export_rows(rng, metering_rows),
        *(_random_settings_row(rng, account) for account in ACCOUNTS[:-5]),
        *(_random_request_row(rng, request_id) for request_id in range(300)),
    ]
    rng.shuffle(rows)
    return rows


def _random_account(rng: Random) -> str:
    """Pick an account from a skewed distribution: the first gets about half of all rows, the last ones very few."""
    return rng.choices(
        ACCOUNTS, [rank**-1.6 for rank in range(1, len(ACCOUNTS) + 1)]
    )[0]


def _random_date(rng: Random) -> date:
    if rng.random() < 0.5:
        return date.fromisoformat(rng.choice(EDGE_DATES))
    return date(2024, 3, 20) - timedelta(days=rng.randrange(60))


def _random_timestamp(rng: Random) -> datetime:
    minutes = rng.choice([0, 0, 30, 60, 90, 120, 121, 23 * 60, 24 * 60 - 1e-6])
    return datetime.fromisoformat(str(_random_date(rng))) + timedelta(minutes=minutes)


def _with_duplicates(rng: Random, rows: list[TableRow]) -> list[TableRow]:
    """Add exact duplicates, duplicates from a later load, and duplicates with different amounts."""
    duplicates = []
    for row in rng.sample(rows, len(rows) // 5):
        load_override = {
            "loaded_at": row.values["loaded_at"]
            + timedelta(days=rng.choice([0, 1, 40]))
        }
        sampled_values = rng.choice([row, rng.choice(rows)]).values
        amounts = {
            name: value
            for name, value in sampled_values.items()
            if row.source.types[name].startswith("decimal")
        }
        duplicates.append(TableRow(row.source, row.values | load_override | amounts))
    return rows + duplicates


def _random_metering_row(rng: Random) -> TableRow:
    return tables.make_metering_row(
        _random_timestamp(rng),
        rng.choice(CREDITS),
        _random_account(rng),
        rng.choice(NAMES),
        service_type=rng.choice([None, "WAREHOUSE", "TASK"]),
        entity_id=rng.choice([None, 1, 2]),
        credits_used_compute=rng.choice(CREDITS),
        credits_used_cloud_services=rng.choice(CREDITS),
    )


def _random_storage_row(rng: Random) -> TableRow:
    database = {"database_id": rng.randrange(3), "database_name": rng.choice(NAMES)}
    return tables.make_storage_row(
        _random_date(rng), rng.choice(SIZES), _random_account(rng), **database
    )


def _random_charge_row(rng: Random) -> TableRow:
    return tables.make_billing_row(
        _random_date(rng),
        rng.choice(DOLLARS),
        _random_account(rng),
        rng.choice(LEVELS),
        organization=rng.choice([None, "ORG", "org"]),
        contract_number=rng.choice([None, 1]),
        usage_type=rng.choice(
            [None, "compute", "compute", "compute", "Compute", "storage"]
        ),
        quantity=rng.choice(CREDITS),
    )


def _random_change_rows(rng: Random, charge_rows: list[TableRow]) -> Iterator[TableRow]:
    targets = rng.sample(charge_rows, 40) + [_random_charge_row(rng) for _ in range(15)]
    for change_id in range(120):
        target = rng.choice(targets)
        updated_row = TableRow(
            target.source,
            target.values | {"usage_in_currency": rng.choice(DOLLARS), "region": None},
        )
        yield tables.make_restatement_row(
            change_id, updated_row, rng.random() < 0.3, _random_timestamp(rng)
        )


def _random_export_rows(
    rng: Random, metering_rows: list[TableRow]
) -> Iterator[TableRow]:
    source_rows = rng.sample(metering_rows, 60) + [
        _random_metering_row(rng) for _ in range(40)
    ]
    invalid_fields = ["", " 1", "+1", "1.", ".5", "1e3", "1.00001", "١", "9" * 15]
    invalid_fields += ["2023-02-29 00:00:00", "2024-03-01 24:00:00"]
    for line_id in range(400):
        values = rng.choice(source_rows).values | {"credits_used": rng.choice(CREDITS)}
        fields = [values[name] for name in FIELDS]
        if rng.random() < 0.2:
            fields[rng.randrange(len(fields))] = rng.choice(invalid_fields)
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator="",
        ).writerow(fields)
        line = buffer.getvalue()
        malformed_lines = [
            None,
            "",
            HEADER,
            line[: rng.randrange(len(line))],
            f"{line},",
            f'x"{line}',
            f'"{line}',
        ]
        yield tables.make_export_row(
            line_id, rng.choice(malformed_lines) if rng.random() < 0.2 else line
        )


def _random_settings_row(rng: Random, account: str) -> TableRow:
    report_format = rng.choice(["account", "name"] * 4 + ["Name", "", None])
    return tables.make_settings_row(
        account, report_format, rng.choice(WEBHOOKS), _random_date(rng)
    )


def _random_request_row(rng: Random, request_id: int) -> TableRow:
    forecasts = ["   1,204.50", "0.00", "", "9" * 14, 7, -7, None] * 4 + [
        1.5,
        True,
        [1],
    ]
    changes = [
        " -3.5%",
        "\t1%\N{NO-BREAK SPACE}",
        "",
        "\N{IDEOGRAPHIC SPACE}n/a\n",
    ] * 5 + [None, 12]
    rows = [
        [rng.choice(choices) for choices in (NAMES, forecasts, changes)]
        for _ in range(rng.randrange(4))
    ]
    body = tables.make_request_body(*rows)
    malformed_bodies = [
        None,
        "",
        "{}",
        "null",
        body[:-2],
        f"[{body}]",
        f"{body} x",
        '{"data": 1}',
        '{"data": [null]}',
    ]
    malformed_bodies += [
        tables.make_request_body(("a", "1")),
        tables.make_request_body(("a", "1", "2%", "more")),
        '{"data": "[]"}',
    ]
    return tables.make_request_row(
        request_id,
        rng.choice(malformed_bodies) if rng.random() < 0.2 else body,
        _random_account(rng),
        run_id=rng.randrange(4),
        batch_no=rng.choice([0, 0, 0, 1, 1, 2, 3] * 5 + [-1, 5000]),
        received_at=_random_timestamp(rng),
    )
