"""As-of join each fee message to the most recent price from the same poller."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence
from pyspark.sql.types import StructType

from tidemark.feeds import FEES, PRICE
from tidemark.functions import clock
from tidemark.functions.samples import is_usable
from tidemark.ingest.messages import routed
from tidemark.operators.asof import asof_join
from tidemark.operators.layout import skew_aware_join, build_key_filter, union_by_name
from tidemark.session import cached
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming.job import StreamJob
from tidemark.streaming.rehearsal import replay_dataset

PRICE_COLUMNS = "poller_id bigint, event_time timestamp_ntz, usd_price int, hour bigint"
PAIR_COLUMNS = """
    record_id bigint, poller_id bigint, event_time timestamp_ntz, fastest_fee int,
    price_time timestamp_ntz, usd_price int, hour bigint"""


def priced_fees(
    records: DataFrame, warehouse: Warehouse, tolerance: timedelta = 2 * clock.MINUTE
) -> StreamJob:
    """Maintain one row per fee record with its poller's latest price at most ``tolerance`` earlier.

    A price may arrive arbitrarily late, which rules out a watermarked stream-stream join. Both
    sides are persisted in tables instead. Each batch appends its prices, looks up prices for its
    own fees and any stored fees the new prices could affect, and upserts new or changed rows.
    """
    price_table = warehouse.table("poller_prices", StructType.fromDDL(PRICE_COLUMNS))
    joined_table = warehouse.keyed_table(
        "priced_fees", StructType.fromDDL(PAIR_COLUMNS), ["record_id"]
    )
    messages = routed(records, [PRICE, FEES]).select(
        *("record_id", "poller_id", "source", "event_time", "usd_price", "fastest_fee"),
        clock.period("event_time", clock.HOUR).alias("hour"),
    )

    def write_batch(batch_df: DataFrame, commit_id: str) -> None:
        new_prices = batch_df.filter(is_usable("usd_price"))
        if new_prices.count():
            price_table.append_once(new_prices, commit_id)
        with cached(
            joined_table.before(
                commit_id, _build_time_range_filter(new_prices, tolerance)
            )
        ) as existing_fees:
            fees = union_by_name(
                [existing_fees, batch_df.filter(col("source") == FEES.tag)]
            )
            prices = _build_time_range_filter(fees, -tolerance)(
                price_table.read()
            ).drop("hour")
            joined_table.revise(
                existing_fees, _reprice(fees, prices, tolerance), commit_id
            )

    return StreamJob(messages, write_batch, lambda: joined_table.read().drop("hour"))


def _build_time_range_filter(
    events: DataFrame, reach: timedelta
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter for rows within the signed offset ``reach`` of an event from the same poller.

    The filter matches on time buckets, so it may keep extra rows. Tables are written in arrival
    order, so filtering on the hour alone prunes most files.
    """

    def explode_buckets(width: timedelta, bucket_col: str) -> DataFrame:
        bounds = (
            clock.period(ts, width) for ts in ("event_time", col("event_time") + reach)
        )
        return events.select("poller_id", explode(sequence(*bounds)).alias(bucket_col))

    bucket_width = max(abs(reach), clock.SECOND)
    filter_by_hour = build_key_filter(explode_buckets(clock.HOUR, "hour"), "hour")

    def apply_filter(df: DataFrame) -> DataFrame:
        bucketed = filter_by_hour(df).withColumn(
            "slot", clock.period("event_time", bucket_width)
        )
        buckets = explode_buckets(bucket_width, "slot").distinct()
        return skew_aware_join(
            bucketed, buckets, ["poller_id", "slot"], "left_semi"
        ).drop("slot")

    return apply_filter


def _reprice(fees: DataFrame, prices: DataFrame, tolerance: timedelta) -> DataFrame:
    """Recompute each fee's price with an as-of join.

    Resent messages are separate records with the same poller and event time, so prices are looked
    up once per distinct key and joined back to the records.
    """
    join_keys = ["poller_id", "event_time"]
    matched_prices = asof_join(
        fees.select(join_keys).distinct(),
        prices,
        keys=["poller_id"],
        value="usd_price",
        quoted_at="price_time",
        tolerance=tolerance,
    )
    return skew_aware_join(
        fees.drop("price_time", "usd_price"), matched_prices, join_keys, "left"
    )


def stream_fee_price_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fee message with the price from its polling cycle, for conversion to USD."""
    return replay_dataset(priced_fees, spark, data_dir)
