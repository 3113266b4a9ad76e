"""Deduplicate resent messages so that each is stored only once."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    current_timestamp,
    lit,
    sha2,
    timestamp_micros,
    unhex,
)

from tidemark.feeds import FEEDS, Feed, get_feed_columns
from tidemark.functions import clock
from tidemark.ingest.messages import routed
from tidemark.sources.warehouse import Warehouse, append_all_idempotent
from tidemark.streaming.job import ROCKSDB_STATE_CONFIG, StreamJob
from tidemark.streaming.rehearsal import replay_dataset

_DEDUP_KEY = ["source", "event_time", "payload_digest"]


def first_copies(
    records: DataFrame,
    warehouse: Warehouse,
    feeds: Sequence[Feed] = FEEDS,
    forget_after: timedelta | None = None,
) -> StreamJob:
    """Build a job that deduplicates routed messages and appends them to their feed tables.

    Duplicates share a tag, timestamp and payload text. By default the state never expires, which
    costs one entry per message. Setting ``forget_after`` bounds the state, but a duplicate that
    the broker appended more than that long after the original may be stored again.
    """
    tables = warehouse.set_up(feeds)
    digest = unhex(sha2(coalesce("data", lit("")), 256))
    messages = routed(records, feeds).withColumn("payload_digest", digest)
    if forget_after is None:
        deduplicated = _deduplicate_unbounded(messages, get_feed_columns(feeds))
    else:
        deduplicated = _deduplicate_within_watermark(messages, forget_after)

    def write_batch(batch_df: DataFrame, commit_id: str) -> None:
        (tags,) = batch_df.agg(collect_set("source")).first()
        append_all_idempotent(tables.route(batch_df, tags), commit_id)

    feed_rows = deduplicated.select(get_feed_columns(feeds))
    return StreamJob(
        feed_rows, write_batch, tables.read, "update", ROCKSDB_STATE_CONFIG
    )


def _deduplicate_unbounded(messages: DataFrame, columns: list[str]) -> DataFrame:
    """Deduplicate without a watermark, emitting each message in the first batch that contains it.

    ``dropDuplicates`` would shuffle every duplicate of a message to one task. Partial aggregation
    combines them before the shuffle, at the cost of keeping the output ``columns`` in state.
    """
    return (
        messages.withColumn("batch_time", current_timestamp())
        .groupBy(*columns, "payload_digest")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )


def _deduplicate_within_watermark(messages: DataFrame, memory: timedelta) -> DataFrame:
    """Deduplicate with a watermark on broker append time, so messages sent late are not dropped.

    Records must be read in log order, to within the watermark delay ``memory``.
    """
    return (
        messages.withColumn("taken", timestamp_micros(clock.to_micros("append_time")))
        .withWatermark("taken", f"{memory // clock.SECOND} seconds")
        .dropDuplicatesWithinWatermark(_DEDUP_KEY)
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return the deduplicated rows of the feed tables."""
    return replay_dataset(first_copies, spark, data_dir)
