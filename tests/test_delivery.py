"""Test webhook delivery with mock transports. All URLs are fake."""

import io
import json
import time
import urllib.error
import urllib.request
from contextlib import nullcontext
from types import SimpleNamespace
from unittest.mock import Mock, patch

import pytest

from meterline.plans.messages.delivery import post_chat_messages, rehearse_chat_posts
from meterline.sources.keyed_table import KeyedTable
from meterline.sources.webhooks import WebhookClient, https_post
from tests.support.compare import index_by_key, collect_rows
from tests.support.faults import stopped_at
from tests.support.tables import (
    SLACK_URL,
    TEAMS_URL,
    make_billing_row,
    make_metering_row,
    make_response_row,
    make_settings_row,
)
from tests.test_messages import SHORT_MESSAGE, read_all_stored_text, make_usage_rows


def make_recording_poster(posts_dir, status_by_url):
    """Build a client whose transport records each post to a file and returns the status configured for its URL."""
    posts_dir.mkdir()

    def transport(url, body, headers):
        file_name = f"{time.time_ns()}-{headers['Idempotency-Key']}"
        (posts_dir / file_name).write_text(
            json.dumps({"address": url, **json.loads(body), **headers})
        )
        return status_by_url[url], f"said {url}"

    return WebhookClient(transport, max_attempts=1)


def read_recorded_posts(posts_dir):
    return [json.loads(path.read_text()) for path in sorted(posts_dir.iterdir())]


def test_rerun_resends_only_failed_posts(spark, tables, out, tmp_path):
    data_dir = tables(*make_usage_rows("A"), make_settings_row("A"))

    def run_delivery(run_name, status_by_url):
        client = make_recording_poster(tmp_path / run_name, status_by_url)
        receipts_df = post_chat_messages(spark, data_dir, output_dir=out, poster=client)
        return {
            row["channel"]: (row["outcome"], row["http_status"], row["succeeded"])
            for row in collect_rows(receipts_df)
        }

    success = ("posted", 200, True)
    assert run_delivery("first", {SLACK_URL: 404, TEAMS_URL: 200}) == {
        "slack": ("refused", 404, False),
        "teams": success,
    }
    assert run_delivery("second", {SLACK_URL: 200}) == {
        "slack": success,
        "teams": success,
    }

    first_posts, second_posts = (
        index_by_key(read_recorded_posts(tmp_path / run_name), "address")
        for run_name in ("first", "second")
    )
    assert first_posts[TEAMS_URL]["text"] == f"```\n{SHORT_MESSAGE}\n```"
    assert (
        first_posts[TEAMS_URL]["Idempotency-Key"]
        != first_posts[SLACK_URL]["Idempotency-Key"]
    )
    assert second_posts == {SLACK_URL: first_posts[SLACK_URL]}
    assert "made-up-token" not in read_all_stored_text(out)


def test_invalid_urls_are_recorded_without_failing_the_job(spark, tables):
    receipts = collect_rows(
        post_chat_messages(spark, tables(*make_usage_rows("A"), make_settings_row("A")))
    )
    outcomes = [
        (row["outcome"], row["http_status"], row["succeeded"]) for row in receipts
    ]
    assert outcomes == [("bad_address", None, False)] * 2


def test_rerun_after_crash_skips_completed_buckets(spark, tables, out, tmp_path):
    accounts = [f"A{index}" for index in range(12)]
    data_dir = tables(
        *(
            row
            for account in accounts
            for row in (*make_usage_rows(account), make_settings_row(account))
        )
    )
    client = make_recording_poster(tmp_path / "posts", {SLACK_URL: 200, TEAMS_URL: 200})
    with stopped_at(KeyedTable, "upsert", 2):
        post_chat_messages(
            spark, data_dir, output_dir=out, poster=client, posts_per_bucket=12
        )
    assert 0 < len(read_recorded_posts(tmp_path / "posts")) < 24
    assert (
        post_chat_messages(spark, data_dir, output_dir=out, poster=client)
        .filter("succeeded")
        .count()
        == 24
    )
    assert (
        len(index_by_key(read_recorded_posts(tmp_path / "posts"), "Idempotency-Key"))
        == 24
    )


def test_long_message_is_paginated_and_posted_in_order(spark, tables, tmp_path):
    metering_rows = [
        make_metering_row("2024-03-01", 100 - index, name=f"W{index}")
        for index in range(7)
    ]
    data_dir = tables(
        *metering_rows,
        make_billing_row("2023-01-01"),
        make_settings_row("A", "name", json.dumps({"slack_url": SLACK_URL})),
    )
    post_chat_messages(
        spark,
        data_dir,
        poster=make_recording_poster(tmp_path / "posts", {SLACK_URL: 200}),
        rows_per_page=3,
    )
    pages = [
        [line[:2] for line in post["text"].split("\n")[2:-1]]
        for post in read_recorded_posts(tmp_path / "posts")
    ]
    assert pages == [["W0", "W1", "W2"], ["W3", "W4", "W5"], ["W6"]]


def test_dry_run_replays_recorded_responses(spark, tables):
    responses = [
        make_response_row(1, SLACK_URL, 1, None, "timed out"),
        make_response_row(2, SLACK_URL, 3, 200),
        make_response_row(4, TEAMS_URL, 1, 410, f"{TEAMS_URL}\nwas withdrawn"),
        make_response_row(3, TEAMS_URL, 1, 200),
    ]
    receipts_df = rehearse_chat_posts(
        spark, tables(*make_usage_rows("A"), make_settings_row("A"), *responses)
    ).orderBy("channel")
    assert receipts_df.select(
        "outcome", "http_status", "n_attempts", "reason"
    ).collect() == [
        ("posted", 200, 3, None),
        ("refused", 410, 1, "[address] was withdrawn"),
    ]


@pytest.mark.parametrize(
    ("answers", "receipt"),
    [
        ([(202, "ok")], ("posted", 202, 1, None)),
        ([TimeoutError(), (429, ""), (200, "")], ("posted", 200, 3, None)),
        (
            [(403, f"no {SLACK_URL}; see {SLACK_URL}")],
            ("refused", 403, 1, "no [address]; see [address]"),
        ),
        ([(302, None)], ("refused", 302, 1, None)),
        ([(500, ""), (502, ""), (503, "busy")], ("refused", 503, 3, "busy")),
        (
            [OSError(f"{SLACK_URL} was reset")] * 3,
            ("unreachable", None, 3, "[address] was reset"),
        ),
    ],
)
def test_only_transient_errors_are_retried(answers, receipt):
    assert (
        WebhookClient(Mock(side_effect=answers), first_pause_seconds=0).post(
            SLACK_URL, "text", "id"
        )
        == receipt
    )


def test_partial_url_in_response_is_redacted():
    client = WebhookClient(Mock(return_value=(404, r"no route \/hooks\/MadeUp123")))
    assert (
        client.post("https://chat.invalid/hooks/madeup123", "text", "id").reason
        == r"no route \/hooks\/[address]"
    )


@pytest.mark.parametrize(
    "address",
    ["file:///etc/hosts", "http://chat.example/x", "https:///x", "nonsense", SLACK_URL],
)
def test_default_transport_rejects_invalid_or_non_https_urls(address):
    with patch.object(
        urllib.request.OpenerDirector, "open"
    ) as mock_open, pytest.raises(ValueError):
        https_post(address, b"{}", {})
    mock_open.assert_not_called()


def test_default_transport_returns_any_http_status():
    url = "https://chat.example/made-up"
    http_error = urllib.error.HTTPError(url, 410, "Gone", {}, io.BytesIO(b"archived"))
    responses = [nullcontext(SimpleNamespace(status=200)), http_error]
    with patch.object(
        urllib.request.OpenerDirector, "open", side_effect=responses
    ) as mock_open:
        assert [https_post(url, b"{}", {}) for _ in responses] == [
            (200, ""),
            (410, "archived"),
        ]
    sent_request = mock_open.call_args.args[0]
    assert (sent_request.method, sent_request.full_url, sent_request.data) == (
        "POST",
        url,
        b"{}",
    )
