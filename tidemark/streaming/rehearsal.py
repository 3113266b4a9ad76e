"""Replay a stored dataset through a streaming job, reading in place and writing isolated tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources import scratch
from tidemark.sources.datasets import SCHEMAS, dataset_path
from tidemark.sources.files import Folder
from tidemark.sources.topics import MAX_BYTES_PER_BATCH, stream_parquet
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming.job import StreamJob

MIN_BATCHES = 3


def compute_bytes_per_batch(spark: SparkSession, path: str) -> int:
    """Return a batch size in bytes that targets at least ``MIN_BATCHES`` batches.

    Spark never splits a file across batches.
    """
    return min(Folder(spark, path).usage().size // MIN_BATCHES + 1, MAX_BYTES_PER_BATCH)


def stream_dataset(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    path = dataset_path(data_dir, dataset)
    return stream_parquet(
        spark, path, SCHEMAS[dataset], compute_bytes_per_batch(spark, path)
    )


def replay_dataset(
    build_job: Callable[[DataFrame, Warehouse], StreamJob],
    spark: SparkSession,
    data_dir: str,
    dataset: str = "topic_records",
) -> DataFrame:
    """Stream the whole dataset through the job and return the job's result."""
    job = build_job(
        stream_dataset(spark, data_dir, dataset), Warehouse.for_trial(spark)
    )
    return job.run(scratch.new_scratch_path(spark, "checkpoint"))
