"""Test message rendering, queueing and request handling. All request bodies and webhook URLs are synthetic."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from meterline.plans.messages.chat import (
    account_messages,
    daily_notification_run,
    name_messages,
    paged_name_messages,
)
from meterline.plans.messages.diagnosis import request_failure_reasons
from meterline.plans.messages.requests import (
    handle_requests,
    reassemble_run_messages,
    report_request_bodies,
    request_messages,
)
from meterline.sources.output import OutputStore
from meterline.streaming.totals import stream_request_messages
from tests.support.compare import index_by_key, collect_rows
from tests.support.faults import stopped_at
from tests.support.tables import (
    SLACK_URL,
    make_request_body,
    make_billing_row,
    make_metering_row,
    make_request_row,
    make_settings_row,
    make_storage_row,
)

SHORT_MESSAGE = """\
Account             | Forecast*    | Change
-------------------------------------------
A                   | $3,400.00    | -15.0%
DATABASE_BYTES(GB)  | 8.500        | n/a
* Forecast components may be ±15-25%"""


def make_usage_rows(account):
    return [
        make_metering_row("2024-02-01", 2000, account),
        make_metering_row("2024-03-01", 100, account),
        make_storage_row("2024-03-01", 2**29, account),
        make_billing_row("2024-03-01", 1, account),
    ]


def read_queued_messages(output_dir):
    return [
        json.loads(line)
        for path in Path(output_dir).rglob("*.json")
        for line in path.read_bytes().splitlines()
    ]


def read_all_stored_text(output_dir):
    return str(
        [
            read_queued_messages(output_dir),
            *(
                pq.read_table(path).to_pylist()
                for path in Path(output_dir).rglob("*.parquet")
            ),
        ]
    )


def test_short_message_layout(spark, tables, out):
    data_dir = tables(*make_usage_rows("A"))
    for _ in range(2):
        assert collect_rows(account_messages(spark, data_dir, output_dir=out)) == [
            {"account": "A", "n_rows": 2, "message": SHORT_MESSAGE}
        ]
    assert {path.name for path in Path(out).iterdir()} == {
        "account_report",
        "account_messages",
    }


def test_pagination_preserves_all_message_lines(spark, awkward_dir):
    pages = index_by_key(
        paged_name_messages(spark, awkward_dir, rows_per_page=3), "account", "page_no"
    )
    for account, unpaged_row in index_by_key(
        name_messages(spark, awkward_dir), "account"
    ).items():
        account_pages = [
            pages.pop((account, page_index + 1))
            for page_index in range(pages[account, 1]["n_pages"])
        ]
        assert all(page["n_rows"] == 3 for page in account_pages[:-1])
        lines = [
            line for page in account_pages for line in page["message"].split("\n")[2:-1]
        ]
        assert lines == unpaged_row["message"].split("\n")[2:-1]
    assert not pages


def test_rendered_request_bodies_match_paged_messages(spark, awkward_dir, tables):
    bodies = collect_rows(report_request_bodies(spark, awkward_dir, rows_per_batch=4))
    pages = index_by_key(
        paged_name_messages(spark, awkward_dir, rows_per_page=4), "account", "page_no"
    )
    data_dir = tables(
        *(
            make_request_row(request_id, row["body"])
            for request_id, row in enumerate(bodies)
        )
    )
    rendered = index_by_key(request_messages(spark, data_dir), "request_id")
    assert len(bodies) == len(pages)
    for request_id, row in enumerate(bodies):
        assert (
            rendered[request_id]["message"]
            == pages[row["account"], row["batch_no"] + 1]["message"]
        )
        assert [cells[0] for cells in json.loads(row["body"])["data"]] == list(
            range(row["n_rows"])
        )


def test_outbox_receives_each_payload_exactly_once_across_restarts(spark, tables, out):
    data_dir = tables(
        *make_usage_rows("A"), *make_usage_rows("B"), make_settings_row("A")
    )
    with stopped_at(OutputStore, "append", 1):
        daily_notification_run(spark, data_dir, output_dir=out)
    daily_notification_run(spark, data_dir, output_dir=out)
    tables(make_settings_row("B", "name"))
    daily_notification_run(spark, data_dir, output_dir=out)

    payloads = index_by_key(read_queued_messages(out), "account", "channel")
    assert set(payloads) == {
        (account, channel) for account in "AB" for channel in ("slack", "teams")
    }
    assert payloads["A", "slack"]["text"] == f"```{SHORT_MESSAGE}```"
    assert payloads["A", "teams"]["text"] == f"```\n{SHORT_MESSAGE}\n```"
    assert "made-up-token" not in read_all_stored_text(out)


def test_each_date_has_its_own_outbox(spark, tables, out):
    data_dir = tables(*make_usage_rows("A"), make_settings_row("A"))
    for day in (14, 15):
        assert (
            daily_notification_run(spark, data_dir, date(2024, 3, day), out).count()
            == 2
        )
    assert len(read_queued_messages(out)) == 4


def test_invalid_body_or_settings_fail_only_affected_request(spark, tables, out):
    valid_body = make_request_body(("WH", "1.00", "5%"))
    data_dir = tables(
        make_request_row(1, valid_body),
        make_request_row(2, valid_body[:-3]),
        make_request_row(3, valid_body, "first channel only"),
        make_request_row(4, valid_body, "unknown"),
        make_settings_row(),
        make_settings_row(
            "first channel only", webhooks=json.dumps({"slack_url": SLACK_URL})
        ),
    )
    for _ in range(2):
        responses = index_by_key(handle_requests(spark, data_dir, out), "request_id")
        assert {
            request_id: row["status_code"] for request_id, row in responses.items()
        } == {1: 200, 2: 400, 3: 400, 4: 400}
        assert set(
            index_by_key(read_queued_messages(out), "request_id", "channel")
        ) == {(1, "slack"), (1, "teams"), (3, "slack")}
    assert "made-up-token" not in read_all_stored_text(out)


def test_request_rows_preserve_json_types(spark, tables):
    expected_amounts = {
        '[{"any": ["thing"]}, "a", 12, "b"]': "$12",
        '[null, "a", 123456789012345678901234567890, "b"]': "$123456789012345678901234567890",
        '[0, "a(GB)", null, "b"]': "None",
        '[0, "a", " \\"x\\"", "b"]': '$ "x"',
        '[0, "a", 1.0, "b"]': None,
        '[0, "a", 1e2, "b"]': None,
        '[0, "a", false, "b"]': None,
        '[0, 1, "2", "b"]': None,
        '[0, "a", "1", {"b": 1}]': None,
        '"[0, \\"a\\", \\"1\\", \\"b\\"]"': None,
    }
    data_dir = tables(
        *(
            make_request_row(request_id, f'{{"data": [{row}]}}')
            for request_id, row in enumerate(expected_amounts)
        )
    )
    messages = [
        row.message
        for row in request_messages(spark, data_dir).orderBy("request_id").collect()
    ]
    assert [
        text and text.split("\n")[2].split(" | ")[1].rstrip() for text in messages
    ] == list(expected_amounts.values())


def test_edge_case_bodies_are_validated_consistently_across_jobs(spark, tables):
    valid_rows = ['{"a": 1, "a": 2}, "a", 1', "[" * 1100 + "]" * 1100 + ', "a", 1']
    valid_rows += [f'0, "a", {"9" * n_digits}' for n_digits in (39, 5000)]
    rows = [
        *valid_rows,
        '0, "a", 1234567890123456789.0',
        "[" * 1100 + "]" * 1099 + '}, "a", 1',
    ]
    bodies = (f'{{"data": [[{row}, "b"]]}}' for row in rows)
    data_dir = tables(
        make_settings_row(),
        *(
            make_request_row(request_id, body, run_id=request_id)
            for request_id, body in enumerate(bodies)
        ),
    )

    def get_rendered_ids(job, id_column, text_column):
        return sorted(
            row[id_column]
            for row in job(spark, data_dir).collect()
            if row[text_column] is not None
        )

    assert get_rendered_ids(request_messages, "request_id", "message") == [0, 1, 2, 3]
    assert get_rendered_ids(handle_requests, "request_id", "teams_text") == [0, 1, 2, 3]
    assert get_rendered_ids(reassemble_run_messages, "run_id", "message") == [
        0,
        1,
        2,
        3,
    ]
    assert get_rendered_ids(stream_request_messages, "run_id", "message") == [
        0,
        1,
        2,
        3,
    ]
    failures_df = request_failure_reasons(spark, data_dir).select(
        "reason", "n_requests"
    )
    assert dict(failures_df.collect()) == {"bad_row": 1, "not_an_object": 1}


def test_large_batch_is_rendered_without_truncation(spark, tables):
    rows = [(f"name {index}", "1.00", "0.0%") for index in range(50_000)]
    [row] = collect_rows(
        request_messages(spark, tables(make_request_row(1, make_request_body(*rows))))
    )
    assert [
        line.split(" | ")[0].strip() for line in row["message"].split("\n")[2:-1]
    ] == [name for name, _, _ in rows]
