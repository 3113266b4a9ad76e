"""Topic monitoring: message profiles, producer health, consumer lag and table reconciliation."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    desc_nulls_first,
    explode,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    octet_length,
    shiftright,
    when,
    zeroifnull,
)

from tidemark.feeds import FEEDS, Feed
from tidemark.functions import clock
from tidemark.ingest.messages import classify_messages, routed, parse_typed_rows
from tidemark.operators.copies import count_occurrences
from tidemark.operators.folds import max_fold
from tidemark.operators.histograms import nearest_rank_quantile, with_cumulative_counts
from tidemark.operators.layout import skew_aware_join, build_key_filter, union_by_name
from tidemark.operators.running import with_running_aggregates
from tidemark.sources.datasets import load, load_samples, load_topic
from tidemark.sources.scratch import materialize

# Two-level prefix scan per partition: chunks of 2**16 offsets, then 2**20 chunk summaries at a time.
OFFSET_CHUNK_BITS = (36, 16)


def profile_by_tag(records: DataFrame) -> DataFrame:
    """Summarize message counts, sizes, key/tag mismatches and time range per tag and verdict."""
    value_size = zeroifnull(octet_length("msg_value"))
    return (
        classify_messages(records)
        .groupBy(col("source").alias("tag"), "verdict")
        .agg(
            F.count("*").alias("messages"),
            F.sum(value_size).alias("value_bytes"),
            F.max(value_size).cast("bigint").alias("max_bytes"),
            count_if(~col("msg_key").eqNullSafe(col("source"))).alias("key_mismatches"),
            F.min("append_time").alias("first_append"),
            F.max("append_time").alias("last_append"),
        )
    )


def consumer_group_lag(records: DataFrame, group_offsets: DataFrame) -> DataFrame:
    """Compute the lag in records and bytes per consumer group and partition.

    Offsets have gaps, so lag is computed by counting records. The committed offsets split each
    partition into ranges, and each record is counted once in its range rather than once per
    group. A group's lag is the sum over all ranges at or after its committed offset.
    """
    range_starts = array_compact(array(lit(-(2**63)), "next_offset"))
    range_window = Window.partitionBy("partition_id").orderBy("start")
    offset_ranges = (
        group_offsets.select("partition_id", explode(range_starts).alias("start"))
        .distinct()
        .withColumn("end", lead("start").over(range_window))
    )
    offset = col("log_offset")
    value_size = zeroifnull(octet_length("msg_value")).alias("size")
    record_sizes = records.select(
        "partition_id", "log_offset", "append_time", value_size
    )
    range_totals = (
        skew_aware_join(record_sizes, offset_ranges, ["partition_id"])
        .filter((offset >= col("start")) & (isnull("end") | (offset < col("end"))))
        .groupBy("partition_id", "start")
        .agg(
            F.count("*").alias("records"),
            F.sum("size").alias("bytes"),
            F.min("append_time").alias("oldest"),
            F.max(offset).alias("last_offset"),
        )
    )

    # Sort nulls first so that a group without a committed offset has zero lag.
    lag_window = Window.partitionBy("partition_id").orderBy(desc_nulls_first("start"))
    full_window = lag_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    group_starts = group_offsets.withColumnRenamed("next_offset", "start")
    lags = union_by_name([group_starts, range_totals]).select(
        "group_name",
        "partition_id",
        (F.max("last_offset").over(full_window) + 1).alias("end_offset"),
        zeroifnull(F.sum("records").over(lag_window)).alias("pending_records"),
        zeroifnull(F.sum("bytes").over(lag_window)).alias("pending_bytes"),
        F.min("oldest").over(lag_window).alias("oldest_pending"),
    )
    return lags.filter(isnotnull("group_name"))


def slot_completeness(records: DataFrame) -> DataFrame:
    """Count each feed's messages per poller and five-minute event-time slot; flag completeness."""
    slot_start = clock.period_start(clock.period("event_time", clock.SLOT), clock.SLOT)
    feed_counts = {
        f"{feed.tag}_count": count_if(col("source") == feed.tag) for feed in FEEDS
    }
    return (
        routed(records)
        .groupBy("poller_id", slot_start.alias("slot_start"))
        .agg(*(count.alias(name) for name, count in feed_counts.items()))
        .withColumn(
            "is_complete", reduce(and_, (col(name) > 0 for name in feed_counts))
        )
    )


def find_late_messages(
    records: DataFrame, max_delay: timedelta = 10 * clock.MINUTE
) -> DataFrame:
    """Find messages more than ``max_delay`` behind their partition's running maximum event time."""
    with_high_mark = with_running_aggregates(
        materialize(routed(records).select("partition_id", "log_offset", "event_time")),
        keys=["partition_id"],
        chunks=[shiftright("log_offset", bits) for bits in OFFSET_CHUNK_BITS],
        order=["log_offset", "event_time"],
        before={"high_mark": max_fold("event_time")},
    )
    late_df = with_high_mark.filter(col("event_time") + max_delay < col("high_mark"))
    return late_df.withColumn(
        "behind_seconds", clock.seconds_between("event_time", "high_mark")
    )


def estimate_clock_skew(
    records: DataFrame, tolerance: timedelta = clock.MINUTE
) -> DataFrame:
    """Estimate how many whole seconds each poller's clock is ahead of the broker's, per day.

    Rows are stored by producer timestamp, so clock skew assigns them to the wrong period. The
    median is used because late delivery affects only some messages, while skew shifts them all.
    """
    keys = ["poller_id", "append_day"]
    clock_offsets = routed(records).select(
        "poller_id",
        clock.day("append_time").alias("append_day"),
        clock.seconds_between("append_time", "event_time")
        .cast("bigint")
        .alias("offset"),
    )
    offset = col("offset")
    max_seconds = tolerance // clock.SECOND
    median_offset = nearest_rank_quantile("offset", 0.5)
    return (
        with_cumulative_counts(
            count_occurrences(clock_offsets, *keys, "offset"), keys, "offset"
        )
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("messages"),
            F.sum(when(offset > max_seconds, col("copies")).otherwise(0)).alias(
                "ahead"
            ),
            F.sum(when(offset < -max_seconds, col("copies")).otherwise(0)).alias(
                "behind"
            ),
            median_offset.alias("median_offset_seconds"),
            (F.abs(median_offset) > max_seconds).alias("clock_is_off"),
        )
    )


def reconcile(records: DataFrame, samples: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count topic messages that are landed, missing or duplicated in the tables, by feed and hour.

    Both sides are counted per distinct row in one aggregation, which avoids join fan-out on
    duplicates. Table scans are limited to the hours present in the topic.
    """
    topic_df = materialize(parse_typed_rows(records, list(samples)))
    filter_to_topic_hours = build_key_filter(topic_df, "event_hour")
    stored_df = union_by_name(
        filter_to_topic_hours(df.filter(col("source") == feed.tag))
        for feed, df in samples.items()
    )
    combined_df = union_by_name([topic_df.withColumn("is_sent", lit(True)), stored_df])
    message_count = col("messages")
    row_count = col("rows")
    landed_count = least(message_count, row_count)
    return (
        combined_df.groupBy(topic_df.columns)
        .agg(
            F.count("is_sent").alias("messages"),
            count_if(isnull("is_sent")).alias("rows"),
        )
        .filter(message_count > 0)
        .groupBy("source", "event_hour")
        .agg(
            F.sum(message_count).alias("messages"),
            F.sum(landed_count).alias("landed"),
            F.sum(message_count - landed_count).alias("missing"),
            F.sum(row_count - landed_count).alias("surplus"),
        )
    )


def topic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the topic's message volume, including messages that never reach a table."""
    return profile_by_tag(load_topic(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag and the append time of its oldest unread record."""
    records = load(spark, data_dir, "topic_records")
    return consumer_group_lag(records, load(spark, data_dir, "group_offsets"))


def cycle_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each poller delivered all three feeds in each polling interval."""
    return slot_completeness(load_topic(spark, data_dir))


def out_of_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report messages that a ten-minute watermark would treat as late."""
    return find_late_messages(load_topic(spark, data_dir))


def poller_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily clock skew between each poller and the broker."""
    return estimate_clock_skew(load_topic(spark, data_dir))


def topic_table_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the tables to detect records lost or duplicated by ingestion."""
    return reconcile(load_topic(spark, data_dir), load_samples(spark, data_dir))
