"""Fail-fast ingestion: each partition is loaded only up to its first bad message.

A progress table tracks the offset range of the latest load for each partition. The range is
recorded first, and its rows are then appended with a commit ID derived from the progress table's
version. A rerun therefore completes the previous load and then resumes from its end offset, for
example after an operator has fixed the message that blocked a partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    struct,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.feeds import FEEDS, Feed, get_feed_columns
from tidemark.ingest.messages import BAD, ROUTED, UNROUTED, classify_messages
from tidemark.sources.datasets import load_topic
from tidemark.sources.scratch import materialize
from tidemark.sources.tables import Table
from tidemark.sources.warehouse import FeedTables, Warehouse, append_all_idempotent

PROGRESS_SCHEMA = StructType(
    [
        StructField("partition_id", LongType(), nullable=False),
        StructField("from_offset", LongType()),
        StructField("next_offset", LongType(), nullable=False),
    ]
)


class BadMessageError(Exception):
    """Raised when a load stops at bad messages. ``report`` has one row per partition involved."""

    def __init__(self, failures: Sequence[tuple], report: DataFrame):
        details = (
            f"partition {p} at offset {offset} ({reason})"
            for p, offset, reason in failures
        )
        super().__init__("bad message in " + ", ".join(details))
        self.report = report


def load_strictly(
    records: DataFrame, warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Load the rows before each partition's first bad message and return a per-partition report.

    Raises :class:`BadMessageError` with the same report if any partition has a bad message.
    """
    tables = warehouse.set_up(feeds)
    progress = warehouse.table("strict_load_progress", PROGRESS_SCHEMA)
    messages = materialize(
        classify_messages(records, feeds).select(
            "partition_id", "log_offset", "verdict", "reason", *get_feed_columns(feeds)
        )
    )
    stop_offsets = materialize(_find_stop_offsets(messages))

    if progress.versions.latest_number:
        _append_latest_range(messages, progress, tables)
    from_offsets = progress.read().select(
        "partition_id", col("next_offset").alias("from_offset")
    )
    progress.replace(
        from_offsets.join(stop_offsets, "partition_id", "full").withColumn(
            "next_offset", greatest("from_offset", "stop_offset")
        )
    )
    _append_latest_range(messages, progress, tables)

    report = _build_partition_report(messages, stop_offsets)
    _raise_on_failed_partitions(stop_offsets, report)
    return report


def fail_on_bad_messages(messages: DataFrame) -> None:
    """Raise :class:`BadMessageError` if any of the classified messages is bad."""
    stop_offsets = _find_stop_offsets(messages.filter(col("verdict") == BAD))
    _raise_on_failed_partitions(stop_offsets, stop_offsets)


def _raise_on_failed_partitions(stop_offsets: DataFrame, report: DataFrame) -> None:
    failures = stop_offsets.filter(isnotnull("reason")).select(
        "partition_id", "bad_offset", "reason"
    )
    if failure_rows := failures.orderBy("partition_id").collect():
        raise BadMessageError(failure_rows, report)


def _find_stop_offsets(messages: DataFrame) -> DataFrame:
    """Find each partition's first bad message, if any, and its exclusive stop offset."""
    first_bad = F.min(when(col("verdict") == BAD, struct("log_offset", "reason")))
    return messages.groupBy("partition_id").agg(
        first_bad["log_offset"].alias("bad_offset"),
        first_bad["reason"].alias("reason"),
        coalesce(first_bad["log_offset"], F.max("log_offset") + 1).alias("stop_offset"),
    )


def _append_latest_range(
    messages: DataFrame, progress: Table, tables: FeedTables
) -> None:
    offset = col("log_offset")
    in_range = (offset < col("next_offset")) & (
        offset >= coalesce("from_offset", offset)
    )
    df = messages.filter(col("verdict") == ROUTED).join(progress.read(), "partition_id")
    append_all_idempotent(
        tables.route(df.filter(in_range)), f"strict-{progress.versions.latest_number}"
    )


def _build_partition_report(messages: DataFrame, stop_offsets: DataFrame) -> DataFrame:
    is_processed = col("log_offset") < col("stop_offset")
    return (
        messages.drop("reason")
        .join(stop_offsets, "partition_id")
        .groupBy(
            "partition_id", isnotnull("reason").alias("failed"), "bad_offset", "reason"
        )
        .agg(
            count_if(is_processed & (col("verdict") == ROUTED)).alias("rows_stored"),
            count_if(is_processed & (col("verdict") == UNROUTED)).alias("unrouted"),
            count_if(~is_processed).alias("waiting"),
        )
    )


def ingest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each partition up to its first bad message and return the report instead of raising."""
    try:
        return load_strictly(load_topic(spark, data_dir), Warehouse.for_trial(spark))
    except BadMessageError as error:
        return error.report
