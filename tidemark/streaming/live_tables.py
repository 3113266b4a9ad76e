"""Serving tables that hold one current row per key of a streaming aggregate.

Each job aggregates before the shuffle, keeps one state row per key, and upserts the keys that a
batch changed. A late message simply updates the row for its key.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, window

from tidemark.feeds import BLOCKTIP, FEES, PRICE
from tidemark.functions import clock
from tidemark.functions.samples import (
    ohlc_aggregates,
    closing_value,
    is_block_hash,
    is_usable,
    opening,
)
from tidemark.ingest.messages import parse_typed_rows
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming.job import ROCKSDB_STATE_CONFIG, StreamJob, build_upsert_job
from tidemark.streaming.rehearsal import replay_dataset


def hourly_lateness(
    records: DataFrame,
    warehouse: Warehouse,
    late_after: timedelta = timedelta(minutes=10),
) -> StreamJob:
    """Track the message count, late message count and maximum delay per feed and event hour."""
    messages = parse_typed_rows(records, keep=["append_time"])
    delay = clock.seconds_between("event_time", "append_time")
    stats = messages.groupBy("source", "event_hour").agg(
        count("*").alias("messages"),
        count_if(delay > late_after.total_seconds()).alias("late_messages"),
        F.max(delay).alias("max_delay_seconds"),
    )
    key_cols = ["source", "event_hour"]
    return build_upsert_job(
        stats, warehouse.keyed_table("hourly_lateness", stats.schema, key_cols)
    )


def price_candles(
    records: DataFrame, warehouse: Warehouse, width: str = "15 minutes"
) -> StreamJob:
    """Compute OHLC price candles over clock-aligned, tumbling event-time windows."""
    prices = parse_typed_rows(records, [PRICE]).filter(is_usable("usd_price"))
    candles = prices.groupBy(window("event_time", width)).agg(*ohlc_aggregates())
    return _build_window_upsert_job(candles, warehouse, "price_candles")


def sliding_fees(
    fees: DataFrame,
    warehouse: Warehouse,
    width: str = "60 minutes",
    step: str = "10 minutes",
) -> StreamJob:
    """Compute count, mean, min and max of the fee table's fastest fee over sliding windows."""
    fee_stats = (
        fees.filter(is_usable("fastest_fee"))
        .groupBy(window("event_time", width, step))
        .agg(
            count("*").alias("samples"),
            avg("fastest_fee").alias("avg_fee"),
            F.min("fastest_fee").alias("min_fee"),
            F.max("fastest_fee").alias("max_fee"),
        )
    )
    return _build_window_upsert_job(fee_stats, warehouse, "sliding_fees")


def sliding_fees_of_topic(records: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Apply :func:`sliding_fees` directly to the topic, so table maintenance cannot affect it."""
    return sliding_fees(parse_typed_rows(records, [FEES]), warehouse)


def block_sightings(records: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Track the first and last observation of each block height and flag conflicting hashes."""
    blocks = (
        parse_typed_rows(records, [BLOCKTIP])
        .filter(is_usable("block_height") & is_block_hash("block_hash"))
        .groupBy("block_height")
        .agg(
            F.min("event_time").alias("first_seen"),
            opening("block_hash").alias("first_hash"),
            F.max("event_time").alias("last_seen"),
            closing_value("block_hash").alias("last_hash"),
            count("*").alias("sightings"),
            (F.min("block_hash") != F.max("block_hash")).alias("contested"),
        )
    )
    table = warehouse.keyed_table("block_sightings", blocks.schema, ["block_height"])
    return build_upsert_job(blocks, table)


def latest_values(records: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Keep the latest typed row per poller and feed, ordered by event time and then record ID."""
    typed_df = parse_typed_rows(records, keep=["poller_id", "record_id"])
    key_cols = ["poller_id", "source"]
    order_cols = ["event_time", "record_id"]
    value_cols = [
        name for name in typed_df.columns if name not in key_cols + order_cols
    ]
    latest_df = (
        typed_df.groupBy(*key_cols)
        .agg(F.max(struct(*order_cols, *value_cols)).alias("latest"))
        .select(*key_cols, "latest.*")
        .select(typed_df.columns)
    )
    table = warehouse.keyed_table("latest_values", latest_df.schema, key_cols)
    return build_upsert_job(latest_df, table, ROCKSDB_STATE_CONFIG)


def _build_window_upsert_job(
    windowed_df: DataFrame, warehouse: Warehouse, name: str
) -> StreamJob:
    df = windowed_df.select(col("window.start").alias("window_start"), "*").drop(
        "window"
    )
    return build_upsert_job(
        df, warehouse.keyed_table(name, df.schema, ["window_start"])
    )


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts and late-arrival metrics per feed and hour."""
    return replay_dataset(hourly_lateness, spark, data_dir)


def stream_price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 15-minute candles for a live chart, updated whenever a late price arrives."""
    return replay_dataset(price_candles, spark, data_dir)


def stream_fee_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fee statistics over one-hour windows that slide every ten minutes."""
    return replay_dataset(sliding_fees, spark, data_dir, dataset="fee_samples")


def stream_new_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each block as soon as it is observed, flagging it if pollers disagree on its hash."""
    return replay_dataset(block_sightings, spark, data_dir)


def stream_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest values per poller and feed for dashboard lookups."""
    return replay_dataset(latest_values, spark, data_dir)
