"""Compact a feed table's small files into a copy partitioned by day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tidemark.feeds import Feed
from tidemark.operators.layout import union_by_name
from tidemark.session import run_concurrently
from tidemark.sources.datasets import load_samples
from tidemark.sources.tables import DAY_COLUMN, Table
from tidemark.sources.warehouse import Warehouse


def compact(df: DataFrame, feed: Feed, warehouse: Warehouse) -> Table:
    """Overwrite the feed's ``_by_day`` table with ``df``, writing a few size-limited files per day.

    The row count of the new files is validated first. If rows are missing, the old copy is kept.
    """
    target_table = warehouse.table(f"{feed.table}_by_day", df.schema, DAY_COLUMN)
    target_table.replace(df, expected_rows=df.count())
    return target_table


def compact_in_place(table: Table) -> Table:
    """Compact an already partitioned table, with the same row count check as :func:`compact`."""
    snapshot, df = table.snapshot(), table.read()
    table.replace(df, "compaction", expected_rows=df.count(), unchanged_since=snapshot)
    return table


def daily_partition_stats(df: DataFrame) -> DataFrame:
    """Return the row count, distinct row count and event time range for each ``event_day``."""
    return (
        df.groupBy(df.columns)
        .count()
        .groupBy("event_day")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("distinct_rows"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )


def rewrite_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a day-partitioned copy of each feed to allow pruning, and return partition statistics."""
    warehouse = Warehouse.for_trial(spark)
    samples = load_samples(spark, data_dir)

    def rewrite_feed(feed: Feed) -> DataFrame:
        compacted_table = compact(samples[feed], feed, warehouse)
        return daily_partition_stats(compacted_table.read()).select(
            lit(feed.tag).alias("feed"), "*"
        )

    return union_by_name(run_concurrently(spark, rewrite_feed, samples))
