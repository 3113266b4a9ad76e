"""Reports that combine the feeds.

Each message has its own send time, so the feeds are never equi-joined on ``event_time``. They are
aligned on common time buckets or with an as-of join.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from tidemark.feeds import FEE_TIERS
from tidemark.functions import clock
from tidemark.functions.numbers import correlation, floor_div
from tidemark.functions.samples import all_valid, is_usable
from tidemark.operators.asof import asof_join
from tidemark.operators.copies import count_occurrences, expand_by_count
from tidemark.operators.layout import skew_aware_join, union_by_name, choose_time_grain
from tidemark.operators.streaks import label_streaks
from tidemark.plans.blocks import hourly_height_coverage
from tidemark.plans.fee_levels import unpivot_tiers
from tidemark.sources.datasets import load, load_samples
from tidemark.sources.scratch import materialize

# Fees are quoted in hundred-millionths of a coin per virtual byte.
FEE_UNITS_PER_COIN = 100_000_000
TYPICAL_VIRTUAL_BYTES = 140


def market_by_hour(prices: DataFrame, tips: DataFrame, fees: DataFrame) -> DataFrame:
    """Return price, fee and chain metrics for hours in which all three feeds have valid samples."""
    hourly_prices = (
        prices.filter(is_usable("usd_price"))
        .groupBy("event_hour")
        .agg(
            count("*").alias("price_count"),
            avg("usd_price").alias("avg_usd"),
            F.min("usd_price").alias("low_usd"),
            F.max("usd_price").alias("high_usd"),
        )
    )
    hourly_fees = (
        fees.filter(is_usable("fastest_fee"))
        .groupBy("event_hour")
        .agg(
            count("*").alias("fee_count"),
            avg("fastest_fee").alias("avg_fastest_fee"),
            F.max("fastest_fee").alias("max_fastest_fee"),
        )
    )
    hourly_tips = hourly_height_coverage(tips).select(
        "event_hour", col("heights").alias("heights_seen"), "top_height"
    )
    return hourly_prices.join(hourly_fees, "event_hour").join(hourly_tips, "event_hour")


def with_latest_price(
    df: DataFrame, prices: DataFrame, tolerance: timedelta = 10 * clock.MINUTE
) -> DataFrame:
    """Add ``price_time`` and ``usd_price`` as of each row's event time, within ``tolerance``."""
    return expand_by_count(
        _asof_join_prices(count_occurrences(df, *df.columns), prices, tolerance)
    )


def transaction_costs(
    fees: DataFrame,
    prices: DataFrame,
    virtual_bytes: int = TYPICAL_VIRTUAL_BYTES,
    tolerance: timedelta = 10 * clock.MINUTE,
) -> DataFrame:
    """Summarize the USD cost of a transaction of the given size by day and tier.

    The as-of join runs on distinct timestamps, so its cost does not grow with the number of fee
    curves per timestamp.
    """
    curve_counts = count_occurrences(fees, "event_time", *FEE_TIERS)
    price_lookup = _asof_join_prices(
        fees.select("event_time").distinct(), prices, tolerance
    )
    priced_curves = skew_aware_join(curve_counts, price_lookup, ["event_time"])
    tiers = unpivot_tiers(
        priced_curves, keep=("event_time", "usd_price", "copies")
    ).filter(all_valid(["fee", "usd_price"]))
    cents = _cost_in_cents(col("fee").cast("bigint") * col("usd_price"), virtual_bytes)

    def to_dollars(amount_cents: Column) -> Column:
        return (amount_cents.cast("decimal(18,0)") / 100).cast("decimal(18,2)")

    return tiers.groupBy(clock.day("event_time").alias("event_day"), "tier").agg(
        F.sum("copies").alias("samples"),
        to_dollars(F.min(cents)).alias("min_cost_usd"),
        to_dollars(F.max(cents)).alias("max_cost_usd"),
        (F.sum(cents / 100 * col("copies")) / F.sum("copies")).alias("avg_cost_usd"),
    )


def on_common_grid(
    prices: DataFrame,
    tips: DataFrame,
    fees: DataFrame,
    step: timedelta = clock.SLOT,
    max_age: timedelta = clock.HOUR,
) -> DataFrame:
    """Resample each feed at multiples of ``step``, forward-filling values for up to ``max_age``.

    Only the last sample at or before each grid time affects the result, so the others are dropped
    before forward-filling.
    """
    feeds = {"usd_price": prices, "block_height": tips, "fastest_fee": fees}
    next_tick = clock.period(col("event_time") - clock.MICROSECOND, step) + 1
    latest_samples = union_by_name(
        df.filter(is_usable(name))
        .withColumn("value", col(name).cast("bigint"))
        .groupBy(next_tick.alias("first_tick"))
        .agg(F.max(struct("event_time", "value")).alias("sample"))
        .withColumn("series", lit(name))
        for name, df in feeds.items()
    )
    last_tick = clock.period(col("sample.event_time") + max_age, step)
    forward_filled = latest_samples.filter(last_tick >= col("first_tick")).select(
        "series",
        "first_tick",
        "sample.value",
        explode(sequence("first_tick", last_tick)).alias("tick"),
    )

    def get_latest_value(name: str) -> Column:
        recency = when(col("series") == name, col("first_tick"))
        return (
            max_by("value", recency).cast(feeds[name].schema[name].dataType).alias(name)
        )

    grid = forward_filled.groupBy("tick").agg(*map(get_latest_value, feeds))
    return grid.select(clock.period_start("tick", step).alias("grid_time"), *feeds)


def price_swing_fee_correlation(
    prices: DataFrame, fees: DataFrame, max_lag: int = 24
) -> DataFrame:
    """Correlate each hour's relative price range with the mean fee ``lag_hours`` later, per lag."""
    hour = clock.period("event_time", clock.HOUR).alias("hour")
    relative_range = (F.max("usd_price") - F.min("usd_price")) / avg("usd_price")
    ranges = (
        prices.filter(is_usable("usd_price"))
        .groupBy(hour)
        .agg(relative_range.alias("swing"))
    )
    avg_fee = avg("fastest_fee")
    hourly_fees = (
        fees.filter(is_usable("fastest_fee")).groupBy(hour).agg(avg_fee.alias("fee"))
    )
    lag = explode(sequence(lit(-max_lag), lit(max_lag))).alias("lag_hours")
    correlations = (
        ranges.select("*", lag)
        .withColumn("hour", col("hour") + col("lag_hours"))
        .join(hourly_fees, "hour")
        .groupBy("lag_hours")
        .agg(
            count("*").alias("pairs"),
            correlation(col("swing"), col("fee")).alias("correlation"),
        )
    )
    all_lags = prices.sparkSession.range(1, numPartitions=1).select(lag)
    return all_lags.join(correlations, "lag_hours", "left").fillna(0, "pairs")


def congested_periods(
    fees: DataFrame, tips: DataFrame, min_fee: int = 50, min_slots: int = 3
) -> DataFrame:
    """Find runs of at least ``min_slots`` consecutive slots with a mean fee of ``min_fee`` or more.

    Each run includes the number of distinct block heights observed during it.
    """
    slot = clock.period("event_time", clock.SLOT).alias("slot")
    congested_slots = (
        fees.filter(is_usable("fastest_fee"))
        .groupBy(slot)
        .agg(
            count("*").alias("samples"),
            F.sum("fastest_fee").alias("total"),
            F.max("fastest_fee").alias("peak"),
        )
        .filter(col("total") >= col("samples") * min_fee)
    )
    labeled_slots = materialize(label_streaks(congested_slots, "slot"))
    episodes = (
        labeled_slots.groupBy("streak")
        .agg(
            count("*").alias("slots"),
            clock.period_start(F.min("slot"), clock.SLOT).alias("episode_start"),
            clock.period_start(F.max("slot") + 1, clock.SLOT).alias("episode_end"),
            F.sum("samples").alias("samples"),
            (F.sum("total") / F.sum("samples")).alias("avg_fee"),
            F.max("peak").alias("peak_fee"),
        )
        .filter(col("slots") >= min_slots)
    )
    height_counts = (
        tips.filter(is_usable("block_height"))
        .select(slot, "block_height")
        .distinct()
        .join(labeled_slots, "slot")
        .groupBy("streak")
        .agg(count_distinct("block_height").alias("heights_seen"))
    )
    enriched_episodes = episodes.join(height_counts, "streak", "left").fillna(
        0, "heights_seen"
    )
    return enriched_episodes.drop("streak", "slots")


def _asof_join_prices(
    df: DataFrame, prices: DataFrame, tolerance: timedelta
) -> DataFrame:
    return asof_join(
        df,
        prices.filter(is_usable("usd_price")),
        value="usd_price",
        quoted_at="price_time",
        tolerance=tolerance,
        grain=choose_time_grain(df),
    )


def _cost_in_cents(fee_times_price: Column, virtual_bytes: int) -> Column:
    """Return the cost in cents, rounded half up. The product is split to avoid 64-bit overflow."""
    per_cent = FEE_UNITS_PER_COIN // 100
    whole_cents = floor_div(fee_times_price, per_cent) * virtual_bytes
    return whole_cents + floor_div(
        fee_times_price % per_cent * virtual_bytes + per_cent // 2, per_cent
    )


def hourly_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the main hourly overview of coin prices, transaction fees and chain growth."""
    return market_by_hour(*load_samples(spark, data_dir).values())


def fee_asof_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fee with the latest price as of its event time, at most ten minutes old."""
    fees = load(spark, data_dir, "fee_samples").select("event_time", "fastest_fee")
    return with_latest_price(fees, load(spark, data_dir, "price_samples"))


def fee_cost_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the USD cost of a typical 140-vbyte transaction by day and fee tier."""
    fees = load(spark, data_dir, "fee_samples")
    return transaction_costs(fees, load(spark, data_dir, "price_samples"))


def market_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all three feeds to a regular time grid for charts and models."""
    return on_common_grid(*load_samples(spark, data_dir).values())


def price_fee_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lead-lag correlation of price ranges and fees at lags of -24 to 24 hours."""
    prices = load(spark, data_dir, "price_samples")
    return price_swing_fee_correlation(prices, load(spark, data_dir, "fee_samples"))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report congestion episodes of at least 15 minutes and the number of blocks seen in each."""
    fees = load(spark, data_dir, "fee_samples")
    return congested_periods(fees, load(spark, data_dir, "tip_samples"))
