"""Hourly OHLC price candles, updated incrementally from new and late-arriving samples only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, struct, zeroifnull
from pyspark.sql.types import StructType

from tidemark.feeds import PRICE
from tidemark.functions import clock
from tidemark.functions.samples import ohlc_aggregates, is_usable, month_of_hour
from tidemark.ingest.messages import parse_typed_rows
from tidemark.session import cached
from tidemark.sources.datasets import load, load_topic
from tidemark.sources.warehouse import Warehouse

# Open and close timestamps are stored so that two candles for the same hour can be merged.
CANDLE_COLUMNS = """
    event_hour int not null, open_usd int, high_usd int, low_usd int, close_usd int,
    samples bigint, open_time timestamp_ntz, close_time timestamp_ntz, event_month int not null"""


class CandleTable:
    """Hourly candles, partitioned by month so that an update rewrites only affected partitions."""

    def __init__(self, warehouse: Warehouse):
        schema = StructType.fromDDL(CANDLE_COLUMNS)
        self.table = warehouse.table("price_candles_hourly", schema, "event_month")

    def rebuild(self, prices: DataFrame) -> None:
        self.table.replace(_aggregate_candles(prices))

    def absorb(self, prices: DataFrame, batch_id: str) -> None:
        """Merge a batch of samples idempotently, skipping a ``batch_id`` that was already applied."""
        with cached(_aggregate_candles(prices)) as candles:
            self.table.merge(candles, _merge_candles, f"increment-{batch_id}")

    def read(self) -> DataFrame:
        return self.table.read().drop("open_time", "close_time", "event_month")


def _aggregate_candles(prices: DataFrame) -> DataFrame:
    return (
        prices.filter(is_usable("usd_price"))
        .groupBy("event_hour")
        .agg(
            *ohlc_aggregates(),
            F.min("event_time").alias("open_time"),
            F.max("event_time").alias("close_time"),
        )
        .withColumn("event_month", month_of_hour("event_hour"))
    )


def _merge_candles(stored: DataFrame, new: DataFrame) -> DataFrame:
    return (
        stored.unionByName(new)
        .groupBy("event_month", "event_hour")
        .agg(
            F.min(struct("open_time", "open_usd")).alias("open"),
            F.max(struct("close_time", "close_usd")).alias("close"),
            F.max("high_usd").alias("high_usd"),
            F.min("low_usd").alias("low_usd"),
            F.sum("samples").alias("samples"),
        )
        .select("*", "open.*", "close.*")
    )


def hourly_candle_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candles from stored prices, then merge the topic's prices in two incremental batches."""
    candles = CandleTable(Warehouse.for_trial(spark))
    candles.rebuild(load(spark, data_dir, "price_samples"))
    median = zeroifnull(percentile_approx(clock.to_micros("append_time"), 0.5, 100))
    (median_micros,) = load(spark, data_dir, "topic_records").agg(median).first()
    cutoff_time = clock.period_start(lit(median_micros), clock.MICROSECOND)
    prices = parse_typed_rows(
        load_topic(spark, data_dir), [PRICE], keep=["append_time"]
    )
    candles.absorb(prices.filter(col("append_time") <= cutoff_time), "first-half")
    candles.absorb(prices.filter(col("append_time") > cutoff_time), "second-half")
    return candles.read()
