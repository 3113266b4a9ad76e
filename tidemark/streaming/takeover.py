"""Resume a topic from an existing consumer group's offsets without data loss or duplicates."""

from dataclasses import replace
from typing import Literal

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when
from pyspark.sql.types import LongType, StructField

from tidemark.operators.layout import union_by_name
from tidemark.sources import scratch
from tidemark.sources.datasets import dataset_path, load
from tidemark.sources.files import Folder
from tidemark.sources.topics import FolderTopic, Topic
from tidemark.sources.versions import VersionStore
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming.fanout import fanout
from tidemark.streaming.job import StreamJob
from tidemark.streaming.rehearsal import compute_bytes_per_batch

LOG_POSITION_FIELDS = (
    StructField("partition_id", LongType()),
    StructField("log_offset", LongType()),
)

# Where to start reading a partition for which the group has no committed offset.
StartPolicy = Literal["earliest", "latest"]


def starting_offsets(
    topic: Topic,
    group_offsets: DataFrame,
    group: str,
    checkpoint: str,
    start: StartPolicy = "latest",
) -> DataFrame:
    """Return the starting ``next_offset`` of each partition for the given checkpoint.

    The offsets are resolved on the first run and saved in the checkpoint directory. Restarts reuse
    them regardless of later changes to the group or topic. A file-backed topic only reports
    non-empty partitions, so partitions listed by any consumer group are included as well.
    """
    if start not in ("earliest", "latest"):
        raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
    offset_store = VersionStore(Folder(topic.spark, checkpoint) / "starting_offsets")
    if not offset_store.latest_number:
        committed_offset = F.max(when(col("group_name") == group, col("next_offset")))
        offsets = (
            union_by_name([topic.offset_ranges(), group_offsets])
            .groupBy("partition_id")
            .agg(
                coalesce(committed_offset, F.max(start), lit(0)).alias("next_offset"),
                (isnotnull(F.max(start)) | isinstance(topic, FolderTopic)).alias(
                    "exists"
                ),
            )
        )
        with offset_store.adding("takeover") as folder:
            offsets.filter(col("exists")).write.parquet(folder.path)
    return offset_store.read("partition_id bigint, next_offset bigint")


def take_over(
    topic: Topic, group_offsets: DataFrame, group: str, checkpoint: str
) -> DataFrame:
    """Stream each partition from the group's committed offset, defaulting to the latest offset."""
    return topic.stream(starting_offsets(topic, group_offsets, group, checkpoint))


def interrupt_first_batch(job: StreamJob, checkpoint: str) -> None:
    """Simulate a failure after the first batch is written but before it is checkpointed."""
    written_commit_ids = []

    def write_then_fail(batch_df: DataFrame, commit_id: str) -> None:
        job.store(batch_df, commit_id)
        written_commit_ids.append(commit_id)
        raise RuntimeError("stopped on purpose, as a restart drill")

    try:
        replace(job, store=write_then_fail).catch_up(checkpoint)
    except StreamingQueryException:
        if not written_commit_ids:
            raise


def stream_resume(
    spark: SparkSession, data_dir: str, *, group: str = "table_writer"
) -> DataFrame:
    """Resume from a group's offsets, fail mid-stream, and restart twice from the checkpoint.

    The first restart retries the interrupted batch and reads the remaining records. The second
    finds no new data and must not add any rows.
    """
    path = dataset_path(data_dir, "topic_records")
    topic = FolderTopic(
        spark, path, max_bytes_per_batch=compute_bytes_per_batch(spark, path)
    )
    group_offsets = load(spark, data_dir, "group_offsets")
    warehouse = Warehouse.for_trial(spark)
    checkpoint = scratch.new_scratch_path(spark, "checkpoint")

    def build_job() -> StreamJob:
        records = take_over(topic, group_offsets, group, checkpoint)
        return fanout(records, warehouse, lineage=LOG_POSITION_FIELDS)

    interrupt_first_batch(build_job(), checkpoint)
    build_job().run(checkpoint)
    return build_job().run(checkpoint)
