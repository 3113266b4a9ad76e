"""Batch backfills from a landed copy of the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tidemark.feeds import BACKLOG, BLOCKTIP, FEES, PRICE, Feed
from tidemark.ingest.messages import BAD, classify_messages, parse_typed_rows
from tidemark.sources.datasets import load_topic
from tidemark.sources.scratch import materialize
from tidemark.sources.tables import Table
from tidemark.sources.warehouse import Warehouse

QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("partition_id", LongType()),
        StructField("log_offset", LongType()),
        StructField("reason", StringType(), nullable=False),
        StructField("msg_value", StringType()),
        StructField("append_time", TimestampNTZType()),
    ]
)


def backfill(records: DataFrame, feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Append one feed's typed rows to its table, creating the table if it does not exist.

    Returns a load manifest: the appended rows, each with its source ``record_id``.
    """
    manifest = materialize(parse_typed_rows(records, [feed], keep=["record_id"]))
    warehouse.feed_table(feed).append(manifest)
    return manifest


def open_quarantine_table(warehouse: Warehouse, name: str = QUARANTINE) -> Table:
    """Open the table of bad messages, with failure reason, offset, append time and raw text."""
    return warehouse.table(name, QUARANTINE_SCHEMA)


def quarantine(records: DataFrame, warehouse: Warehouse) -> Table:
    """Append the bad messages in ``records`` to the quarantine table."""
    table = open_quarantine_table(warehouse)
    table.append(classify_messages(records).filter(col("verdict") == BAD))
    return table


def backfill_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill prices and return the appended rows with their source record IDs."""
    return backfill(load_topic(spark, data_dir), PRICE, Warehouse.for_trial(spark))


def backfill_blocktips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill chain tips and return the appended rows with their source record IDs."""
    return backfill(load_topic(spark, data_dir), BLOCKTIP, Warehouse.for_trial(spark))


def fee_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill fees and return the appended rows with their source record IDs."""
    return backfill(load_topic(spark, data_dir), FEES, Warehouse.for_trial(spark))


def ingest_backlog_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backlog feed, deriving its parsing and table entirely from the feed definition."""
    return backfill(load_topic(spark, data_dir), BACKLOG, Warehouse.for_trial(spark))


def parse_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's tag, verdict and payload, to trace why it was or was not ingested."""
    messages = classify_messages(load_topic(spark, data_dir))
    return messages.select(
        "record_id", "source", "verdict", "reason", "timestamp_ms", "data"
    )


def ingest_missing_as_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse typed rows, using null for missing or invalid values to distinguish them from 0."""
    return parse_typed_rows(
        load_topic(spark, data_dir), keep=["record_id"], missing="null"
    )


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bad records so that they can be inspected and replayed."""
    table = quarantine(load_topic(spark, data_dir), Warehouse.for_trial(spark))
    return table.read().drop("append_time")
