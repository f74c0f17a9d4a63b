"""Post messages to chat webhooks from Spark tasks."""

from __future__ import annotations

import http.client
import json
import re
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from itertools import chain, count, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POSTED = "posted"
REFUSED = "refused"
UNREACHABLE = "unreachable"
BAD_ADDRESS = "bad_address"
RECEIPT_SCHEMA = "outcome string, http_status int, n_attempts int, reason string"
REDACTED_URL = "[address]"

_TOO_MANY_REQUESTS = 429
_MAX_RESPONSE_BYTES = 2**16
_MAX_REASON_CHARS = 500
# Shorter URL segments, such as "com", aren't sensitive.
_MIN_REDACTED_SEGMENT_LENGTH = 6
_CONSUMED_COLUMNS = ("address", "text", "message_id", "replies")

# Takes the URL, request body and headers, and returns the HTTP status and response body. Raises ValueError
# for an invalid URL, and OSError if no response was received.
Transport = Callable[[str, bytes, dict[str, str]], tuple[int, str | None]]


class Receipt(NamedTuple):
    """A delivery result. On failure, ``reason`` is the last response or error, truncated and with the URL redacted."""

    outcome: str
    http_status: int | None
    n_attempts: int
    reason: str | None = None


class _NoRedirectHandler(urllib.request.HTTPRedirectHandler):
    """Disables redirects, which would turn the POST into a GET to another host and could falsely report success."""

    def redirect_request(self, *_):
        return None


def https_post(
    address: str, body: bytes, headers: dict[str, str], timeout: float = 10
) -> tuple[int, str]:
    """Send an HTTPS POST. This is the default transport.

    Hosts under the reserved ``invalid`` TLD are rejected without a DNS lookup (RFC 6761).
    """
    parts = urlsplit(address)
    if (
        parts.scheme != "https"
        or not parts.hostname
        or parts.hostname.rstrip(".").split(".")[-1] == "invalid"
    ):
        raise ValueError("Not a usable HTTPS address")
    request = urllib.request.Request(address, body, headers, method="POST")
    try:
        try:
            with urllib.request.build_opener(_NoRedirectHandler).open(
                request, timeout=timeout
            ) as response:
                return response.status, ""
        except urllib.error.HTTPError as http_error:
            with http_error:
                return http_error.code, http_error.read(_MAX_RESPONSE_BYTES).decode(
                    errors="replace"
                )
    except http.client.InvalidURL:
        raise ValueError("Not a usable HTTPS address") from None
    except http.client.HTTPException:
        raise OSError("The answer wasn't HTTP") from None


def make_replay_transport(responses: dict[int, dict]) -> Transport:
    """Build an offline transport for one message that replays each attempt's recorded ``status_code`` and ``body``."""
    attempts = count(1)

    def replay_response(*_) -> tuple[int, str | None]:
        response = responses.get(
            next(attempts), {"status_code": None, "body": "No reply is recorded"}
        )
        if response["status_code"] is None:
            raise OSError(response["body"] or "")
        return response["status_code"], response["body"]

    return replay_response


@dataclass(frozen=True)
class WebhookClient:
    """Posts messages to webhooks, retrying network errors and 5xx or 429 responses with exponential backoff."""

    transport: Transport = https_post
    max_attempts: int = 3
    first_pause_seconds: float = 1.0
    posts_at_once_per_task: int = 8

    def post_all(self, messages: DataFrame) -> DataFrame:
        """Post each row's ``text`` to its ``address``, replacing those columns and ``message_id`` with a receipt.

        Consecutive rows with the same address are posted in order. If a ``replies`` column is present, no requests
        are sent and :func:`make_replay_transport` supplies the responses.

        Requests are sent every time the result is evaluated, so write it with a single action. Retried Spark tasks
        post again; ``message_id`` is sent as the idempotency key so that receivers can deduplicate.
        """
        passthrough_schema = messages.drop(*_CONSUMED_COLUMNS).schema
        passthrough_columns = passthrough_schema.names

        def post_in_order(rows: list[dict]) -> list[Receipt]:
            return [
                self._for(row).post(row["address"], row["text"], row["message_id"])
                for row in rows
            ]

        def post_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            receipt_type = pa.struct(
                zip(Receipt._fields, [pa.string(), pa.int32(), pa.int32(), pa.string()])
            )
            with ThreadPoolExecutor(self.posts_at_once_per_task) as pool:
                for batch in batches:
                    by_address = [
                        list(rows)
                        for _, rows in groupby(batch.to_pylist(), itemgetter("address"))
                    ]
                    receipts = pa.array(
                        list(chain.from_iterable(pool.map(post_in_order, by_address))),
                        receipt_type,
                    )
                    columns = [
                        *batch.select(passthrough_columns).columns,
                        *receipts.flatten(),
                    ]
                    yield pa.record_batch(
                        columns, [*passthrough_columns, *Receipt._fields]
                    )

        return messages.mapInArrow(
            post_batches, f"{passthrough_schema.toDDL()}, {RECEIPT_SCHEMA}"
        )

    def post(self, address: str | None, text: str, message_id: str) -> Receipt:
        """Post one message with retries. Transport errors are caught here because they could leak the URL."""
        if not address:
            return Receipt(BAD_ADDRESS, None, 0)
        body = json.dumps({"text": text}).encode()
        headers = {"Content-Type": "application/json", "Idempotency-Key": message_id}
        status = response = None
        for attempt in range(1, self.max_attempts + 1):
            if attempt > 1:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 2))
            try:
                status, response = self.transport(address, body, headers)
            except OSError as error:
                response = str(error)
                continue
            except ValueError:
                return Receipt(BAD_ADDRESS, None, 0)
            if 200 <= status < 300:
                return Receipt(POSTED, status, attempt)
            if status < 500 and status != _TOO_MANY_REQUESTS:
                return Receipt(
                    REFUSED, status, attempt, _sanitize_response(response, address)
                )
        return Receipt(
            UNREACHABLE if status is None else REFUSED,
            status,
            self.max_attempts,
            _sanitize_response(response, address),
        )

    def _for(self, row: dict) -> WebhookClient:
        if "replies" not in row:
            return self
        return replace(
            self,
            transport=make_replay_transport(dict(row["replies"] or ())),
            first_pause_seconds=0,
        )


def _sanitize_response(response: str | None, address: str) -> str | None:
    """Redact the URL from ``response``, collapse whitespace and truncate the result.

    Individual URL segments are also redacted, since the response may contain a partial or escaped URL.
    """
    segments = [
        segment
        for segment in re.findall(r"\w+", address)
        if len(segment) >= _MIN_REDACTED_SEGMENT_LENGTH
    ]
    pattern = "|".join(
        map(re.escape, sorted([address, *segments], key=len, reverse=True))
    )
    return (
        " ".join(
            re.sub(pattern, REDACTED_URL, response or "", flags=re.IGNORECASE).split()
        )[:_MAX_REASON_CHARS]
        or None
    )
