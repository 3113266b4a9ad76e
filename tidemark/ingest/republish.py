"""Convert stored rows back into messages to seed a new topic with historical data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from tidemark.feeds import Feed
from tidemark.functions import clock
from tidemark.ingest.messages import build_envelope
from tidemark.operators.layout import union_by_name
from tidemark.sources import scratch
from tidemark.sources.datasets import load_samples
from tidemark.sources.topics import FolderTopic, Topic


def to_messages(df: DataFrame, feed: Feed) -> DataFrame:
    """Serialize rows as keyed messages that round-trip through ingestion, omitting null fields."""
    payload = to_json(
        _build_nested_struct({field.path: field.column for field in feed.fields})
    )
    tag = lit(feed.tag)
    millis = clock.period("event_time", clock.MILLISECOND)
    return df.select(
        tag.alias("msg_key"), build_envelope(tag, millis, payload).alias("msg_value")
    )


def republish(samples: Mapping[Feed, DataFrame], topic: Topic) -> None:
    topic.write(union_by_name(to_messages(df, feed) for feed, df in samples.items()))


def _build_nested_struct(columns_by_path: Mapping[str, str]) -> Column:
    """Build a nested struct with each column at its dotted path."""
    members: dict[str, dict[str, str]] = {}
    for path, column in columns_by_path.items():
        name, _, subpath = path.partition(".")
        members.setdefault(name, {})[subpath] = column
    if "" in members:
        return col(members[""][""])
    return struct(
        *(_build_nested_struct(child).alias(name) for name, child in members.items())
    )


def republish_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every stored row to a new file-backed topic and read the messages back."""
    topic = FolderTopic(spark, scratch.new_scratch_path(spark, "topic"))
    republish(load_samples(spark, data_dir), topic)
    return topic.read().select("msg_key", "msg_value")
