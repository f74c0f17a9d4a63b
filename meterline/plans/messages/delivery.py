"""Webhook delivery of the daily messages."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    lit,
    map_from_entries,
    max_by,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from meterline.operators import rendering
from meterline.operators.handler import CHANNELS, with_webhook_urls
from meterline.operators.joins import join_lookup
from meterline.operators.partitioning import repartition_by_keys
from meterline.operators.pricing import LIST_PRICES, PriceList
from meterline.periods import DEFAULT_AS_OF
from meterline.plans.messages.chat import (
    OUTBOX_KEY,
    ROWS_PER_PAGE,
    fan_out_to_channels,
    get_recipient_accounts,
    refresh_recipient_lines,
)
from meterline.sources.catalog import WEBHOOK_RESPONSES, SETTINGS, DataDir
from meterline.sources.keyed_table import KeyedTable
from meterline.sources.output import OutputStore, date_partition
from meterline.sources.webhooks import POSTED, RECEIPT_SCHEMA, WebhookClient

SCHEMA = f"account string, channel string, page_no int, n_pages int, {RECEIPT_SCHEMA}"
POSTS_PER_BUCKET = 10_000

_PAGE_KEY = (*OUTBOX_KEY, "page_no")


def post_chat_messages(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    prices: PriceList = LIST_PRICES,
    poster: WebhookClient = WebhookClient(),
    rows_per_page: int = ROWS_PER_PAGE,
    posts_per_bucket: int = POSTS_PER_BUCKET,
) -> DataFrame:
    """Queue the day's messages, post them to each account's webhooks and record a delivery receipt for each post.

    Long messages are paginated and sent in order from ``page_outbox``. Each page's ``outcome`` is ``posted``,
    ``refused``, ``unreachable`` or ``bad_address``, with the service's ``reason``, and does not affect other posts.

    Accounts are processed in buckets of about ``posts_per_bucket`` posts. Each bucket's receipts are committed to the
    keyed table ``deliveries`` before the next bucket starts. A rerun with the same ``output_dir`` skips pages already
    posted, so at most one bucket is resent after an interruption. Webhook URLs are looked up just before posting and
    never stored.
    """
    output = OutputStore(spark, output_dir)
    pages = _queue_pages(output, data_dir, as_of, prices, rows_per_page)
    return _deliver(
        output,
        as_of,
        pages,
        _read_webhook_urls(spark, data_dir),
        poster,
        posts_per_bucket,
    )


def rehearse_chat_posts(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = DEFAULT_AS_OF,
    max_attempts: int = WebhookClient.max_attempts,
) -> DataFrame:
    """Dry-run delivery against the responses in ``webhook_responses`` and return the simulated receipts.

    Nothing is sent, and the real receipts aren't modified. Use this to find dead URLs and evaluate the benefit of more
    retries. If an attempt has multiple responses, the latest is used; if it has none, it is treated as unanswered.
    """
    output = OutputStore(spark, None)
    latest_response = max_by(struct("status_code", "body"), "response_id").alias(
        "reply"
    )
    attempts = WEBHOOK_RESPONSES.read(spark, data_dir).filter(
        col("attempt").between(1, max_attempts)
    )
    responses = (
        attempts.groupBy(col("url").alias("address"), "attempt")
        .agg(latest_response)
        .groupBy("address")
        .agg(
            map_from_entries(collect_list(struct("attempt", "reply"))).alias("replies")
        )
    )
    pages = _queue_pages(output, data_dir, as_of, LIST_PRICES, ROWS_PER_PAGE)
    webhook_urls = join_lookup(
        _read_webhook_urls(spark, data_dir), responses, ["address"]
    )
    return _deliver(
        output,
        as_of,
        pages,
        webhook_urls,
        WebhookClient(max_attempts=max_attempts),
        POSTS_PER_BUCKET,
    )


def _queue_pages(
    output: OutputStore,
    data_dir: DataDir,
    as_of: date,
    prices: PriceList,
    rows_per_page: int,
) -> DataFrame:
    """Queue a message's pages together and only once, so they stay consistent if the report changes before a rerun."""
    recipients = get_recipient_accounts(output.spark, data_dir, as_of)
    short_lines, detailed_lines = refresh_recipient_lines(
        output, data_dir, as_of, prices, recipients
    ).values()
    pages = fan_out_to_channels(
        rendering.render_paged_messages(
            short_lines.unionByName(detailed_lines), rows_per_page
        ),
        recipients,
    )
    return output.enqueue(
        date_partition("page_outbox", as_of),
        pages.select(*_PAGE_KEY, "n_pages", "text"),
        OUTBOX_KEY,
    )


def _read_webhook_urls(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    settings = with_webhook_urls(
        SETTINGS.read(spark, data_dir).select("account", "webhooks")
    )
    return settings.unpivot(
        "account",
        [col(f"{channel}_url").alias(channel) for channel in CHANNELS],
        "channel",
        "address",
    )


def _deliver(
    output: OutputStore,
    as_of: date,
    pages: DataFrame,
    webhook_urls: DataFrame,
    poster: WebhookClient,
    posts_per_bucket: int,
) -> DataFrame:
    receipts = KeyedTable(
        output.spark,
        output.path(date_partition("deliveries", as_of)),
        _PAGE_KEY,
        SCHEMA,
    )
    unsent = pages.join(
        receipts.read().filter(col("outcome") == POSTED), list(_PAGE_KEY), "left_anti"
    )
    n_buckets = math.ceil(unsent.count() / posts_per_bucket)
    bucket = pmod(xxhash64("account"), max(n_buckets, 1))
    staged = OutputStore(output.spark, None).replace(
        "unsent", unsent.withColumn("bucket", bucket), "bucket"
    )
    message_id = sha2(concat_ws("/", lit(as_of), "channel", "page_no", "account"), 256)
    for bucket_id in range(n_buckets):
        posts = (
            staged.filter(col("bucket") == bucket_id)
            .drop("bucket")
            .join(webhook_urls, list(OUTBOX_KEY), "left")
        )
        # Posting is network-bound, so repartition across many tasks even when the data is small.
        sorted_posts = repartition_by_keys(
            posts.withColumn("message_id", message_id), *OUTBOX_KEY
        ).sortWithinPartitions(*_PAGE_KEY)
        receipts.upsert(poster.post_all(sorted_posts))
    return receipts.read().select(
        lit(as_of).alias("as_of"), "*", (col("outcome") == POSTED).alias("succeeded")
    )
