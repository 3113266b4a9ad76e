"""Sessionize each poller's records to infer its uptime."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from tidemark.functions import clock
from tidemark.operators.layout import build_key_filter
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming.job import StreamJob, earliest
from tidemark.streaming.rehearsal import replay_dataset

SESSION_COLUMNS = """
    poller_id bigint not null, session_start timestamp_ntz not null,
    session_end timestamp_ntz not null, record_count bigint not null"""


def poller_sessions(
    records: DataFrame,
    warehouse: Warehouse,
    max_pause: timedelta = timedelta(minutes=15),
) -> StreamJob:
    """Maintain a table of poller sessions separated by inactivity gaps longer than ``max_pause``.

    Each batch is pre-aggregated to one interval per poller and ``max_pause``-wide time bucket, so
    high-volume pollers do not skew the merge. Only sessions that the batch could affect are
    merged, and only those that change are written.
    """
    schema = StructType.fromDDL(SESSION_COLUMNS)
    table = warehouse.keyed_table(
        "poller_sessions", schema, ["poller_id", "session_start"]
    )

    def write_batch(batch_df: DataFrame, commit_id: str) -> None:
        if (min_append_time := earliest(batch_df, "append_time")) is None:
            return
        intervals = batch_df.groupBy(
            "poller_id", clock.period("append_time", max_pause)
        ).agg(
            F.min("append_time").alias("session_start"),
            F.max("append_time").alias("session_end"),
            count("*").alias("record_count"),
        )
        filter_by_poller = build_key_filter(batch_df, "poller_id")
        is_recent = col("session_end") >= min_append_time - max_pause
        existing = table.before(
            commit_id, lambda df: filter_by_poller(df.filter(is_recent))
        )
        sessions = merge_spans(
            existing.unionByName(intervals.select(existing.columns)), max_pause
        )
        table.revise(existing, sessions, commit_id)

    poller_activity = records.select("poller_id", "append_time")
    return StreamJob(poller_activity, write_batch, table.read)


def merge_spans(intervals: DataFrame, max_pause: timedelta) -> DataFrame:
    """Merge each poller's intervals that overlap or are at most ``max_pause`` apart."""
    window_spec = Window.partitionBy("poller_id").orderBy("session_start")
    max_prev_end = F.max("session_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "is_break", col("session_start") > max_prev_end + max_pause
        )
        .withColumn("session", count_if("is_break").over(window_spec))
        .groupBy("poller_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("record_count").alias("record_count"),
        )
        .drop("session")
    )


def stream_poller_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poller's uptime sessions, treating gaps of more than 15 minutes as downtime."""
    return replay_dataset(poller_sessions, spark, data_dir)
