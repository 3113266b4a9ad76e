"""Migrate populated feed tables to another table format and continue the main streaming job there."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidemark.feeds import Feed
from tidemark.operators.layout import union_by_name
from tidemark.session import run_concurrently
from tidemark.sources import scratch
from tidemark.sources.datasets import dataset_path, load_samples
from tidemark.sources.tables import RowCountMismatchError
from tidemark.sources.versions import Layout
from tidemark.sources.warehouse import FeedTables, Warehouse
from tidemark.streaming.fanout import run_fanout


def migrate(samples: Mapping[Feed, DataFrame], target: Warehouse) -> FeedTables:
    """Copy each feed's rows into the empty feed tables of ``target`` and validate the row counts.

    The inputs are not modified. Validated tables are marked as migrated and skipped on later runs,
    so the job is idempotent even after a stream has appended to them.
    """
    tables = target.set_up(list(samples))

    def migrate_feed(feed: Feed) -> None:
        if (target.folder / f"{feed.table}.migrated").exists():
            return
        tables[feed].append_once(samples[feed], "migration")
        expected_count = samples[feed].count()
        actual_count = tables[feed].read().count()
        if actual_count != expected_count:
            raise RowCountMismatchError(
                f"{tables[feed].name} holds {actual_count} rows, not {expected_count}"
            )
        target.folder.mark(f"{feed.table}.migrated")

    run_concurrently(target.spark, migrate_feed, samples)
    return tables


def migrate_table_format(
    spark: SparkSession, data_dir: str, *, table_format: str = "orc"
) -> DataFrame:
    """Migrate stored rows to ``table_format``, then append the topic with the main streaming job."""
    target = Warehouse.for_trial(spark, f"mempool_{table_format}", Layout(table_format))
    migrate(load_samples(spark, data_dir), target)
    checkpoint = scratch.new_scratch_path(spark, "checkpoint")
    run_fanout(dataset_path(data_dir, "topic_records"), target, checkpoint)
    return union_by_name(
        table.read().select(lit(table.layout.table_format).alias("table_format"), "*")
        for table in target.set_up().values()
    )
