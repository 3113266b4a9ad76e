"""Single-sink streams that write to a topic archive or to one feed's table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.feeds import BLOCKTIP, FEES, PRICE, Feed
from tidemark.sources import scratch
from tidemark.sources.datasets import dataset_path, load
from tidemark.sources.files import Folder
from tidemark.sources.topics import FolderTopic
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming.fanout import fanout
from tidemark.streaming.job import StreamJob, build_stream_writer, await_termination


def archive_topic(
    records: DataFrame, data_dir: str, checkpoint: str, *, interval: str | None = None
) -> StreamingQuery:
    """Archive the records to a data directory to keep them beyond the topic's retention period.

    Audits and batch loads read this archive. Without an ``interval``, the query stops after
    processing the available data. Spark's file sink hides files from other writers, so a new
    checkpoint is rejected if the archive already contains data files.
    """
    archive = Folder(records.sparkSession, dataset_path(data_dir, "topic_records"))
    if (
        archive.count("[^._]*")
        and not (Folder(archive.spark, checkpoint) / "offsets").exists()
    ):
        raise ValueError(f"{archive.path} holds records that {checkpoint} did not land")
    return (
        build_stream_writer(records, checkpoint, interval)
        .format("parquet")
        .start(archive.path)
    )


def append_feed(
    records: DataFrame, feed: Feed, warehouse: Warehouse, **options
) -> StreamJob:
    """Append one feed's messages to its table, so feeds can be started and stopped independently.

    Each such job reads the whole topic, so it has its own quarantine table. ``options`` are
    passed to :func:`fanout`.
    """
    quarantine = f"{feed.table}_quarantine"
    return fanout(records, warehouse, feeds=[feed], quarantine=quarantine, **options)


def _stream_archived_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return FolderTopic(spark, dataset_path(data_dir, "topic_records")).stream()


def _load_feed_table(feed: Feed, spark: SparkSession, data_dir: str) -> DataFrame:
    job = append_feed(
        _stream_archived_topic(spark, data_dir), feed, Warehouse.for_trial(spark)
    )
    return job.run(scratch.new_scratch_path(spark, "checkpoint"))


def source_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic to a new data directory and return the archived records."""
    archive_dir = scratch.new_scratch_path(spark, "landing")
    checkpoint = scratch.new_scratch_path(spark, "checkpoint")
    await_termination(
        archive_topic(_stream_archived_topic(spark, data_dir), archive_dir, checkpoint)
    )
    return load(spark, archive_dir, "topic_records")


def sink_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream only the price feed into its table and return the rows."""
    return _load_feed_table(PRICE, spark, data_dir)


def sink_blocktip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream only the chain tip feed into its table and return the rows."""
    return _load_feed_table(BLOCKTIP, spark, data_dir)


def sink_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream only the fee feed into its table and return the rows."""
    return _load_feed_table(FEES, spark, data_dir)
