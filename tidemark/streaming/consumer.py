"""Consume the topic as a consumer group, exposing its offsets for monitoring and handover.

Spark tracks a stream's offsets only in its checkpoint. Here, each micro-batch also commits them to
a group offsets table after its records have been written.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull
from pyspark.sql.types import StructType

from tidemark.ingest.messages import BAD, ROUTED, UNROUTED
from tidemark.operators.layout import union_by_name
from tidemark.sources import scratch
from tidemark.sources.datasets import SCHEMAS, dataset_path, load
from tidemark.sources.keyed import KeyedTable
from tidemark.sources.topics import open_topic
from tidemark.sources.versions import generate_commit_name
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming.fanout import fanout
from tidemark.streaming.takeover import StartPolicy, starting_offsets

OUTCOME_METRICS = {"rows_stored": ROUTED, "unrouted": UNROUTED, "quarantined": BAD}
OUTCOME_COUNT_COLUMNS = f"checkpoint string, partition_id bigint, {' bigint, '.join(OUTCOME_METRICS)} bigint"

_OFFSET_KEY = ["group_name", "partition_id"]


def offsets_table(warehouse: Warehouse) -> KeyedTable:
    """Open the table of committed offsets, keyed by consumer group and partition."""
    schema = StructType.fromDDL(SCHEMAS["group_offsets"])
    return warehouse.keyed_table("group_offsets", schema, _OFFSET_KEY)


def commit_offsets(table: KeyedTable, offsets_df: DataFrame) -> None:
    """Upsert offsets into the table. A committed offset never decreases."""
    existing_df = table.read()
    max_offsets_df = (
        union_by_name([existing_df, offsets_df]).groupBy(_OFFSET_KEY).max("next_offset")
    )
    table.revise(
        existing_df,
        max_offsets_df.toDF(*existing_df.columns),
        generate_commit_name("offsets"),
    )


def consume(
    source: str,
    warehouse: Warehouse,
    checkpoint: str,
    group: str,
    *,
    start: StartPolicy = "latest",
    client_options: Mapping[str, str] | None = None,
    follow: bool = False,
) -> DataFrame:
    """Stream the topic at ``source`` into the feed tables, from the group's committed offsets.

    Returns one row per partition with this checkpoint's starting offset, the current committed
    offset, and the counts of stored, unrouted and quarantined records between them.
    """
    topic = open_topic(
        warehouse.spark, source, {"kafka.group.id": group, **(client_options or {})}
    )
    group_offsets_table = offsets_table(warehouse)
    group_col = lit(group).alias("group_name")
    metrics_table = warehouse.table(
        "consumed_records", StructType.fromDDL(OUTCOME_COUNT_COLUMNS)
    )
    start_offsets_df = starting_offsets(
        topic, group_offsets_table.read(), group, checkpoint, start
    )
    commit_offsets(group_offsets_table, start_offsets_df.select(group_col, "*"))
    job = fanout(topic.stream(start_offsets_df), warehouse)

    def write_batch_and_commit(batch_df: DataFrame, commit: str) -> None:
        job.store(batch_df, commit)
        count_exprs = (
            count_if(col("verdict") == v).alias(name)
            for name, v in OUTCOME_METRICS.items()
        )
        progress_df = batch_df.groupBy(group_col, "partition_id").agg(
            *count_exprs, (F.max("log_offset") + 1).alias("next_offset")
        )
        metrics_table.append_once(
            progress_df.withColumn("checkpoint", lit(str(checkpoint))), commit
        )
        commit_offsets(group_offsets_table, progress_df)

    replace(job, store=write_batch_and_commit).run(checkpoint, follow)
    summary_dfs = [
        start_offsets_df.withColumnRenamed("next_offset", "start_offset"),
        group_offsets_table.read().filter(col("group_name") == group),
        metrics_table.read().filter(col("checkpoint") == str(checkpoint)),
    ]
    return (
        union_by_name(summary_dfs)
        .groupBy("partition_id")
        .agg(
            F.max("start_offset").alias("start_offset"),
            F.max("next_offset").alias("committed_offset"),
            *(zeroifnull(F.sum(name)).alias(name) for name in OUTCOME_METRICS),
        )
    )


def stream_commit_offsets(
    spark: SparkSession, data_dir: str, *, group: str = "audit_export"
) -> DataFrame:
    """Consume all available records as a consumer group and report its offset progress."""
    warehouse = Warehouse.for_trial(spark)
    checkpoint = scratch.new_scratch_path(spark, "checkpoint")
    commit_offsets(offsets_table(warehouse), load(spark, data_dir, "group_offsets"))
    source = dataset_path(data_dir, "topic_records")
    return consume(source, warehouse, checkpoint, group, start="earliest")
