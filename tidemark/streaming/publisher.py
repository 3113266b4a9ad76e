"""Streaming publisher: publish each message as soon as no later response can change it.

A cycle's attempts can arrive out of order. For each request, a streaming aggregate tracks the
attempt that currently determines its outcome and the batch in which each attempt first arrived.
A request is final once all attempts up to that one have arrived, and its message is published in
the batch containing the last of them. Incomplete cycles never time out, so state is kept on disk.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    current_timestamp,
    forall,
    isnotnull,
    lit,
    when,
)

from tidemark.ingest.publish import (
    ENDPOINTS,
    MAX_ATTEMPTS,
    STATUS_OK,
    aggregate_by_cycle,
    build_completed_messages,
    unpublished,
)
from tidemark.sources import scratch
from tidemark.sources.datasets import SCHEMAS, dataset_path
from tidemark.sources.topics import FolderTopic, Topic, stream_parquet
from tidemark.streaming.job import ROCKSDB_STATE_CONFIG, StreamJob


def publisher(responses: DataFrame, topic: Topic) -> StreamJob:
    """Build a job that appends each cycle's messages to the topic exactly once.

    The first batch of a run may be a retry, so it is deduplicated against the topic. A file-backed
    topic supports lookups by cycle, so it is checked on every batch.
    """
    batch_counter = count()

    def publish_batch(messages: DataFrame, commit_id: str) -> None:
        needs_dedup = next(batch_counter) == 0 or isinstance(topic, FolderTopic)
        if messages.count():
            topic.write(
                unpublished(messages, topic, messages) if needs_dedup else messages
            )

    return StreamJob(
        _get_newly_completed_messages(responses),
        publish_batch,
        topic.read,
        "update",
        ROCKSDB_STATE_CONFIG,
    )


def publish_responses(
    path: str, topic: Topic, checkpoint: str, follow: bool = False
) -> DataFrame:
    """Publish the responses landed at ``path``, running until stopped if ``follow`` is set."""
    responses = stream_parquet(topic.spark, path, SCHEMAS["poll_responses"])
    return publisher(responses, topic).run(checkpoint, follow)


def _get_newly_completed_messages(responses: DataFrame) -> DataFrame:
    def first_arrival_times(endpoint: str) -> Column:
        conditions = [
            (col("endpoint") == endpoint) & (col("attempt") == attempt)
            for attempt in range(1, MAX_ATTEMPTS + 1)
        ]
        return array(
            *(F.min(when(condition, col("batch_time"))) for condition in conditions)
        )

    cycles = aggregate_by_cycle(
        responses.withColumn("batch_time", current_timestamp()),
        *(
            first_arrival_times(endpoint).alias(f"{endpoint}_arrivals")
            for endpoint in ENDPOINTS
        ),
        F.max("batch_time").alias("now"),
    )
    should_publish = {}
    all_succeeded = lit(True)
    has_new_attempt = lit(False)
    for endpoint in ENDPOINTS:
        arrivals = F.slice(f"{endpoint}_arrivals", 1, col(f"{endpoint}.attempt"))
        all_succeeded &= (col(f"{endpoint}.status") == STATUS_OK) & forall(
            arrivals, isnotnull
        )
        has_new_attempt |= array_max(arrivals) == col("now")
        should_publish[endpoint] = all_succeeded & has_new_attempt
    return build_completed_messages(cycles, should_publish)


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed responses into a new file-backed topic, buffering incomplete cycles."""
    topic = FolderTopic(spark, scratch.new_scratch_path(spark, "topic"))
    checkpoint = scratch.new_scratch_path(spark, "checkpoint")
    records = publish_responses(
        dataset_path(data_dir, "poll_responses"), topic, checkpoint
    )
    return records.select("cycle_id", "msg_key", "msg_value")
