"""Publish landed HTTP responses to the topic as keyed messages.

Pollers only fetch and store raw responses, one row per attempt. This job decides which attempt to
use, when a cycle ends and what to publish, so those decisions are auditable and reproducible.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    replace,
    struct,
    to_json,
    when,
)

from tidemark.feeds import BLOCKTIP, FEES, PRICE
from tidemark.functions import clock
from tidemark.ingest.messages import build_envelope
from tidemark.sources import scratch
from tidemark.sources.datasets import load
from tidemark.sources.topics import FolderTopic, Topic

# Polling policy: request order within a cycle, and retry settings for throttled requests.
ENDPOINTS = ("price", "tip_height", "tip_hash", "fees")
STATUS_OK = 200
STATUS_THROTTLED = 429
MAX_ATTEMPTS = 6
INITIAL_BACKOFF_MS = 1_000
MAX_BACKOFF_MS = 16_000

# The last endpoint that each tag's message needs. Its fetch time becomes the message timestamp.
FINAL_ENDPOINT_BY_TAG = {PRICE.tag: "price", BLOCKTIP.tag: "tip_hash", FEES.tag: "fees"}


def resolve_request_outcomes(responses: DataFrame) -> DataFrame:
    """Return the terminal attempt and outcome for each cycle and endpoint.

    The first non-throttled attempt is terminal, so a 500 followed by a 200 counts as an error.
    """
    requests = responses.groupBy("cycle_id", "endpoint").agg(
        F.min(_terminal_attempt()).alias("settled")
    )
    outcome = (
        when(isnull("settled"), "throttled")
        .when(isnull("settled.status"), "no_response")
        .when(col("settled.status") == STATUS_OK, "admitted")
        .otherwise("http_error")
    )
    attempt_columns = [
        f"settled.{name}" for name in ("attempt", "status", "fetched_ms", "body")
    ]
    return requests.select(
        "cycle_id", "endpoint", outcome.alias("outcome"), *attempt_columns
    )


def build_messages(responses: DataFrame) -> DataFrame:
    """Build the messages that each cycle completed before its first missing or failed request.

    Height and hash are fetched separately and published as one message once both succeed.
    """
    cycles = aggregate_by_cycle(responses)
    completed, all_ok = {}, lit(True)
    for endpoint in ENDPOINTS:
        all_ok = completed[endpoint] = all_ok & (col(f"{endpoint}.status") == STATUS_OK)
    return build_completed_messages(cycles, completed)


def aggregate_by_cycle(responses: DataFrame, *aggregates: Column) -> DataFrame:
    """Pivot each cycle's terminal attempts into one column per endpoint, plus ``aggregates``."""
    attempts = responses.withColumn("settled", _terminal_attempt())
    pivoted = (
        F.min(when(col("endpoint") == e, col("settled"))).alias(e) for e in ENDPOINTS
    )
    return attempts.groupBy("cycle_id").agg(*pivoted, *aggregates)


def build_completed_messages(
    cycles: DataFrame, completed: Mapping[str, Column]
) -> DataFrame:
    """Build messages whose final endpoint is ``completed`` from :func:`aggregate_by_cycle` rows."""

    def build_message(tag: str, payload: Column) -> Column:
        final_endpoint = FINAL_ENDPOINT_BY_TAG[tag]
        fetched_ms = col(f"{final_endpoint}.fetched_ms")
        record = struct(
            col(f"{final_endpoint}.poller_id").alias("poller_id"),
            clock.try_from_millis(fetched_ms).alias("append_time"),
            lit(tag).alias("msg_key"),
            build_envelope(lit(tag), fetched_ms, payload).alias("msg_value"),
        )
        return when(completed[final_endpoint], record)

    tip = struct(
        col("tip_height.body").alias("height"), col("tip_hash.body").alias("hash")
    )
    candidates = array(
        build_message(PRICE.tag, col("price.body")),
        build_message(BLOCKTIP.tag, to_json(tip)),
        build_message(FEES.tag, col("fees.body")),
    )
    return cycles.select("cycle_id", inline(candidates)).filter(isnotnull("msg_key"))


def publish(responses: DataFrame, topic: Topic) -> None:
    """Write only the messages that are not already in the topic, so reruns are idempotent."""
    topic.write(unpublished(build_messages(responses), topic, responses))


def unpublished(messages: DataFrame, topic: Topic, cycles: DataFrame) -> DataFrame:
    """Return messages not yet in the topic, checking only the cycle ID range of ``cycles``."""
    min_cycle_id, max_cycle_id = cycles.agg(
        F.min("cycle_id"), F.max("cycle_id")
    ).first()
    published = topic.read().filter(col("cycle_id").between(min_cycle_id, max_cycle_id))
    return messages.join(published, ["cycle_id", "msg_key"], "left_anti")


def _terminal_attempt() -> Column:
    """Build a struct that sorts by attempt number; null for throttled or out-of-range attempts.

    Keeps only HTTP 200 bodies, with line breaks removed, so error pages are never shuffled.
    """
    status = col("status")
    is_terminal = col("attempt").between(1, MAX_ATTEMPTS) & ~status.eqNullSafe(
        STATUS_THROTTLED
    )
    cleaned_body = replace(replace(coalesce("body", lit("")), lit("\r")), lit("\n"))
    body = when(status == STATUS_OK, cleaned_body).alias("body")
    return when(
        is_terminal, struct("attempt", "status", "fetched_ms", "poller_id", body)
    )


def report_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the final outcome and response body of each HTTP request after retries."""
    return resolve_request_outcomes(load(spark, data_dir, "poll_responses"))


def publish_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the landed responses to a new file-backed topic and read the messages back."""
    topic = FolderTopic(spark, scratch.new_scratch_path(spark, "topic"))
    publish(load(spark, data_dir, "poll_responses"), topic)
    return topic.read().select("cycle_id", "msg_key", "msg_value")
