"""End-to-end pipeline: publish landed responses, stream them into feed tables and query those."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.feeds import FEEDS, get_feed_columns
from tidemark.ingest.publish import publish
from tidemark.sources import scratch
from tidemark.sources.catalog import quote_name
from tidemark.sources.datasets import load
from tidemark.sources.topics import open_topic
from tidemark.sources.warehouse import NAMESPACE, Warehouse
from tidemark.streaming.fanout import run_fanout


def ingest_responses(
    responses: DataFrame, topic: str, warehouse: Warehouse, checkpoint: str
) -> DataFrame:
    """Ingest the responses into the feed tables and return all rows of those tables.

    Reruns are idempotent: publishing skips messages already in the topic, and the checkpoint
    skips records already stored.
    """
    publish(responses, open_topic(warehouse.spark, topic))
    run_fanout(topic, warehouse, checkpoint)
    return warehouse.spark.sql(_build_union_sql(warehouse))


def _build_union_sql(warehouse: Warehouse) -> str:
    columns = get_feed_columns(FEEDS)
    selects = []
    for feed in FEEDS:
        table, _ = warehouse.address(feed.table)
        select_exprs = (
            name if name in feed.columns else f"NULL AS {name}" for name in columns
        )
        selects.append(f"SELECT {', '.join(select_exprs)} FROM {quote_name(table)}")
    return " UNION ALL ".join(selects)


def responses_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed responses through a new topic into empty feed tables."""
    return ingest_responses(
        load(spark, data_dir, "poll_responses"),
        scratch.new_scratch_path(spark, "topic"),
        Warehouse.for_trial(spark, NAMESPACE),
        scratch.new_scratch_path(spark, "checkpoint"),
    )
