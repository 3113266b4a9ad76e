"""Main streaming job: read the topic once and fan out to the feed and quarantine tables."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, collect_set, count_if, when
from pyspark.sql.types import StructField

from tidemark.feeds import FEEDS, Feed, get_feed_columns
from tidemark.ingest.backfill import (
    QUARANTINE,
    QUARANTINE_SCHEMA,
    open_quarantine_table,
)
from tidemark.ingest.messages import (
    BAD,
    ROUTED,
    UNROUTED,
    MissingValuePolicy,
    classify_messages,
)
from tidemark.ingest.strict import fail_on_bad_messages
from tidemark.sources import scratch
from tidemark.sources.datasets import dataset_path
from tidemark.sources.topics import open_topic
from tidemark.sources.warehouse import NAMESPACE, Warehouse, append_all_idempotent
from tidemark.streaming.job import StreamJob

BadRecordPolicy = Literal["quarantine", "fail"]


def fanout(
    records: DataFrame,
    warehouse: Warehouse,
    *,
    feeds: Sequence[Feed] = FEEDS,
    missing: MissingValuePolicy = "zero",
    on_bad: BadRecordPolicy = "quarantine",
    lineage: Sequence[StructField] = (),
    quarantine: str = QUARANTINE,
) -> StreamJob:
    """Build a job that parses messages of any format once and appends routed ones to feed tables.

    Depending on ``on_bad``, bad messages are quarantined or fail the job before their batch is
    written. Each progress report includes the batch's routed, unrouted and bad record counts in
    the ``verdicts`` observed metrics. ``lineage`` lists record columns to keep in the feed tables.
    """
    if on_bad not in ("quarantine", "fail"):
        raise ValueError(f"on_bad must be 'quarantine' or 'fail', not {on_bad!r}")
    tables = warehouse.set_up(feeds, lineage)
    quarantine_table = open_quarantine_table(warehouse, quarantine)
    verdict = col("verdict")
    verdict_counts = [
        count_if(verdict == name).alias(name) for name in (ROUTED, UNROUTED, BAD)
    ]
    retained_columns = {
        *QUARANTINE_SCHEMA.fieldNames(),
        *(field.name for field in lineage),
    }
    messages = (
        classify_messages(records, feeds, missing)
        .withColumn("msg_value", when(verdict == BAD, col("msg_value")))
        .withColumn("source", when(verdict == ROUTED, col("source")))
        .select(*sorted(retained_columns), "verdict", *get_feed_columns(feeds))
        .observe("verdicts", *verdict_counts)
    )

    def write_batch(batch_df: DataFrame, commit_id: str) -> None:
        tags, has_bad = batch_df.agg(
            collect_set("source"), bool_or(verdict == BAD)
        ).first()
        bad_df = batch_df.filter(verdict == BAD)
        if has_bad and on_bad == "fail":
            fail_on_bad_messages(bad_df)
        append_all_idempotent(
            tables.route(batch_df, tags)
            + ([(quarantine_table, bad_df)] if has_bad else []),
            commit_id,
        )

    return StreamJob(messages, write_batch, tables.read)


def run_fanout(
    source: str,
    warehouse: Warehouse,
    checkpoint: str,
    *,
    follow: bool = False,
    **options,
) -> DataFrame:
    """Stream the topic at ``source`` into the warehouse and return the rows of the feed tables.

    The job stops after processing the available data, or runs until stopped if ``follow`` is set.
    ``options`` are passed to :func:`fanout`.
    """
    job = fanout(open_topic(warehouse.spark, source).stream(), warehouse, **options)
    return job.run(checkpoint, follow)


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived topic into empty feed tables and return their rows."""
    source = dataset_path(data_dir, "topic_records")
    warehouse = Warehouse.for_trial(spark, NAMESPACE)
    return run_fanout(source, warehouse, scratch.new_scratch_path(spark, "checkpoint"))
