"""The topic shared by all feeds, backed by Kafka or a directory of Parquet files.

Both backends expose the same record schema, so jobs work with either.
"""

import json
import posixpath
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    struct,
    try_element_at,
    unix_millis,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tidemark.functions import clock
from tidemark.operators.layout import union_by_name, ensure_min_parallelism
from tidemark.sources.datasets import SCHEMAS
from tidemark.sources.files import Folder, isolated_append

# The topic to which all pollers publish.
TOPIC_NAME = "mempool"

MAX_BYTES_PER_BATCH = 64 * 2**30

# Records written by the publishing job also include their polling cycle ID.
# poller_id is 0 when the producer is unknown.
RECORD_SCHEMA = f"{SCHEMAS['topic_records']}, cycle_id bigint"

# A partition's offset range: earliest is inclusive and latest is exclusive.
RANGE_SCHEMA = "partition_id bigint, earliest bigint, latest bigint"


@dataclass
class FolderTopic:
    """A topic backed by Parquet files. Columns missing from a file are read as null.

    ``options`` are passed through to Spark's file source.
    """

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 6
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
    _free_offset: int = field(default=0, init=False, compare=False)

    def read(self) -> DataFrame:
        if not Folder(self.spark, self.path).exists():
            return self.spark.createDataFrame([], RECORD_SCHEMA).limit(0)
        return self.spark.read.schema(RECORD_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def offset_ranges(self) -> DataFrame:
        """Return the offset range of each non-empty partition, using ``RANGE_SCHEMA``."""
        bounds = F.min("log_offset").alias("earliest"), (F.max("log_offset") + 1).alias(
            "latest"
        )
        return self.read().groupBy("partition_id").agg(*bounds)

    def stream(self, start_offsets_df: DataFrame | None = None) -> DataFrame:
        """Stream records from the directory, skipping those before ``start_offsets_df``."""
        records_df = stream_parquet(
            self.spark, self.path, RECORD_SCHEMA, self.max_bytes_per_batch, self.options
        )
        return (
            records_df
            if start_offsets_df is None
            else filter_from_offsets(records_df, start_offsets_df)
        )

    def write(self, messages_df: DataFrame) -> None:
        """Append keyed messages after all existing records. Offsets may have gaps.

        The next-offset lookup uses Parquet statistics to skip files that predate this instance's
        previous write.
        """
        existing_df = self.read()
        cached_offset = self._free_offset
        recent_df = existing_df.filter(
            (col("record_id") >= cached_offset) | (col("log_offset") >= cached_offset)
        )
        next_offset = recent_df.agg(
            F.max(greatest("record_id", "log_offset")) + 1
        ).first()[0]
        self._free_offset = next_offset or cached_offset
        now = clock.from_millis(unix_millis(current_timestamp()))
        records_df = union_by_name([existing_df.limit(0), messages_df]).withColumns(
            {
                "partition_id": pmod(xxhash64("msg_key"), lit(self.partitions)),
                "log_offset": monotonically_increasing_id() + self._free_offset,
                "append_time": coalesce("append_time", now),
                "poller_id": zeroifnull("poller_id"),
            }
        )
        writer = records_df.withColumn("record_id", col("log_offset")).write.mode(
            "append"
        )
        with isolated_append(Folder(self.spark, self.path)) as options:
            writer.options(**options).parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic backed by Kafka. Requires the ``spark-sql-kafka`` package on the classpath.

    ``options`` are passed through to the connector and override the defaults set here.
    """

    spark: SparkSession
    servers: str
    name: str = TOPIC_NAME
    options: Mapping[str, str] = field(default_factory=dict)
    max_records_per_batch: int = 500_000_000

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self.read_options()).load()
        )

    def offset_ranges(self) -> DataFrame:
        """Fetch broker offsets for all partitions, even empty ones, without reading records."""
        with closing(self._consumer()) as consumer:
            topic_partition_cls = getattr(
                self.spark._jvm, "org.apache.kafka.common.TopicPartition"
            )
            partition_ids = [
                info.partition() for info in consumer.partitionsFor(self.name)
            ]
            topic_partitions = [
                topic_partition_cls(self.name, p) for p in partition_ids
            ]
            earliest = consumer.beginningOffsets(topic_partitions)
            latest = consumer.endOffsets(topic_partitions)
            ranges = [
                (p, earliest[tp], latest[tp])
                for p, tp in zip(partition_ids, topic_partitions)
            ]
        return self.spark.createDataFrame(ranges, RANGE_SCHEMA)

    def stream(self, start_offsets_df: DataFrame | None = None) -> DataFrame:
        """Stream the topic from ``start_offsets_df``, or from the earliest offsets by default.

        If given, ``start_offsets_df`` must list every partition.
        """
        reader = self.spark.readStream.format("kafka").options(
            **self.stream_options(start_offsets_df)
        )
        return from_kafka(reader.load())

    def write(self, messages_df: DataFrame) -> None:
        to_kafka(messages_df).write.format("kafka").options(
            **self.write_options()
        ).save()

    def read_options(self) -> dict[str, str]:
        # Messages are keyed by tag, which skews nearly all of them into three partitions.
        # minPartitions splits their offset ranges into one task per cluster core.
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "includeHeaders": "true",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def stream_options(
        self, start_offsets_df: DataFrame | None = None
    ) -> dict[str, str]:
        offsets = "earliest"
        if start_offsets_df is not None:
            partition_offsets = {
                str(row.partition_id): row.next_offset
                for row in start_offsets_df.collect()
            }
            offsets = json.dumps({self.name: partition_offsets})
        return {
            "startingOffsets": offsets,
            "maxOffsetsPerTrigger": str(self.max_records_per_batch),
            **self.read_options(),
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **self.options,
        }

    def _consumer(self):
        """Create a JVM ``KafkaConsumer`` using the connector's client library and settings."""
        options = self.read_options().items()
        config = {
            key[len("kafka.") :]: value
            for key, value in options
            if key.startswith("kafka.")
        }
        deserializer = "org.apache.kafka.common.serialization.ByteArrayDeserializer"
        config |= {"key.deserializer": deserializer, "value.deserializer": deserializer}
        return getattr(
            self.spark._jvm, "org.apache.kafka.clients.consumer.KafkaConsumer"
        )(config)


Topic = FolderTopic | KafkaTopic


def open_topic(
    spark: SparkSession, uri: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Open the topic at ``kafka://HOST:PORT[,HOST:PORT...][/NAME]`` or at a directory path."""
    parsed = urlsplit(str(uri))
    if parsed.scheme == "kafka":
        return KafkaTopic(
            spark, parsed.netloc, parsed.path.strip("/") or TOPIC_NAME, options or {}
        )
    return FolderTopic(spark, str(uri), options or {})


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    bytes_per_batch: int = MAX_BYTES_PER_BATCH,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or the existing and new Parquet files in a directory."""
    pattern = path
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent, name = posixpath.split(path)
        pattern = posixpath.join(parent, "{" + name + "}")
    # By default, the source silently skips files over a week older than the newest one seen.
    reader_options = {
        "maxFileAge": "36500d",
        "recursiveFileLookup": True,
        **(options or {}),
    }
    if "maxFilesPerTrigger" not in reader_options:
        reader_options.setdefault("maxBytesPerTrigger", bytes_per_batch)
    stream_df = (
        spark.readStream.schema(schema).options(**reader_options).parquet(pattern)
    )
    backlog_df = spark.read.schema(schema).parquet(path, recursiveFileLookup=True)
    return ensure_min_parallelism(stream_df, scan=backlog_df)


def filter_from_offsets(
    records_df: DataFrame, start_offsets_df: DataFrame
) -> DataFrame:
    """Keep records at or after their partition's ``next_offset``.

    Partitions missing from ``start_offsets_df`` are not filtered.
    """
    joined_df = records_df.join(
        start_offsets_df.select("partition_id", "next_offset"), "partition_id", "left"
    )
    is_in_range = isnull("next_offset") | (col("log_offset") >= col("next_offset"))
    return joined_df.filter(is_in_range).select(records_df.columns)


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the topic record schema."""

    def parse_header(name: str) -> Column:
        matches = F.filter("headers", lambda header: header["key"] == name)
        return (
            try_element_at(matches, lit(-1))["value"].cast("string").try_cast("bigint")
        )

    return kafka_df.select(
        (shiftleft("offset", 16) + col("partition")).alias("record_id"),
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("log_offset"),
        clock.from_millis(unix_millis("timestamp")).alias("append_time"),
        zeroifnull(parse_header("poller_id")).alias("poller_id"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        parse_header("cycle_id").alias("cycle_id"),
    )


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Spark's Kafka sink schema, with poller and cycle IDs as headers."""
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in ("poller_id", "cycle_id")
        if name in messages_df.columns
    ]
    return messages_df.select(
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        *([array(*headers).alias("headers")] if headers else []),
    )
