"""Block reports derived from periodic samples of the chain tip."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tidemark.functions import clock
from tidemark.functions.numbers import floor_div
from tidemark.functions.samples import is_block_hash, is_usable
from tidemark.operators.folds import max_fold
from tidemark.operators.layout import union_by_name
from tidemark.operators.running import with_running_aggregates
from tidemark.operators.stretches import with_prefix_sums, aggregate_between_boundaries
from tidemark.sources.datasets import load, load_samples
from tidemark.sources.scratch import materialize
from tidemark.sources.warehouse import Warehouse

HEIGHTS_PER_CHUNK = 4_096

# The chain adjusts its difficulty once per epoch to maintain the target block interval.
BLOCKS_PER_EPOCH = 2_016
TARGET_INTERVAL = 10 * clock.MINUTE


def first_seen_by_height(tips: DataFrame) -> DataFrame:
    """Return the ``first_seen`` timestamp and sample count (``sightings``) per block height."""
    return (
        tips.filter(is_usable("block_height"))
        .groupBy("block_height")
        .agg(F.min("event_time").alias("first_seen"), count("*").alias("sightings"))
    )


def hourly_height_coverage(tips: DataFrame) -> DataFrame:
    """Return the height range and counts of observed and missing heights per ``event_hour``."""
    height_count = count("*")
    min_height = F.min("block_height")
    max_height = F.max("block_height")
    return (
        tips.filter(is_usable("block_height"))
        .groupBy("event_hour", "block_height")
        .count()
        .groupBy("event_hour")
        .agg(
            height_count.alias("heights"),
            min_height.alias("low_height"),
            max_height.alias("top_height"),
            (max_height - min_height + 1 - height_count).alias("unseen_heights"),
            F.sum("count").alias("samples"),
        )
    )


def intervals_between_blocks(tips: DataFrame) -> DataFrame:
    """Compute the interval between each block and the nearest lower observed height.

    A lagging node can produce negative intervals.
    """
    blocks_df = first_seen_by_height(tips)
    with_previous_df = with_running_aggregates(
        blocks_df,
        chunks=[floor_div("block_height", HEIGHTS_PER_CHUNK)],
        order=["block_height"],
        before={"previous": max_fold(struct(*blocks_df.columns))},
    )
    return with_previous_df.select(
        *blocks_df.columns,
        col("previous.block_height").alias("prev_height"),
        (col("block_height") - col("previous.block_height") - 1).alias("skipped"),
        clock.seconds_between("previous.first_seen", "first_seen").alias(
            "interval_seconds"
        ),
    )


def mean_block_time_per_epoch(
    tips: DataFrame, max_interval: timedelta = 3 * clock.HOUR
) -> DataFrame:
    """Compute the mean block time and the implied difficulty adjustment for each epoch.

    Each interval is spread over all heights it spans, including skipped ones. It is excluded as
    implausible if it skips a whole epoch or its absolute duration exceeds ``max_interval`` per
    height.
    """
    height_delta = col("skipped") + 1
    seconds = col("interval_seconds")
    is_within_limit = F.abs(seconds) <= height_delta * max_interval.total_seconds()
    is_plausible = is_within_limit & (height_delta <= BLOCKS_PER_EPOCH)
    mean_seconds = F.sum(when(is_plausible, seconds)) / F.sum(
        when(is_plausible, height_delta)
    )
    adjustment = when(
        mean_seconds > 0, TARGET_INTERVAL.total_seconds() / mean_seconds - 1
    )
    return (
        intervals_between_blocks(tips)
        .groupBy(floor_div("block_height", BLOCKS_PER_EPOCH).alias("epoch"))
        .agg(
            count("*").alias("blocks_seen"),
            count_if(~is_plausible).alias("implausible_intervals"),
            mean_seconds.alias("seconds_per_block"),
            adjustment.alias("implied_adjustment"),
        )
    )


def fees_around_blocks(
    tips: DataFrame, fees: DataFrame, reach: timedelta = 10 * clock.MINUTE
) -> DataFrame:
    """Compute the fee count and mean within ``reach`` before and after each block's ``first_seen``.

    Fees at exactly ``first_seen`` count as after. To avoid a range join, both periods are derived
    from the differences between fee prefix sums at three timestamps per block.
    """
    first_seen = col("first_seen")
    bounds = {
        "start": first_seen - reach,
        "seen": first_seen,
        "end": first_seen + (reach + clock.MICROSECOND),
    }
    blocks_df = materialize(first_seen_by_height(tips).drop("sightings"))
    boundaries_df = blocks_df.withColumns(bounds).unpivot(
        blocks_df.columns, list(bounds), "cut", "event_time"
    )
    aggregates = {"count": count("*"), "sum": F.sum("fastest_fee")}
    prefix_sums_df = with_prefix_sums(
        boundaries_df, fees.filter(is_usable("fastest_fee")), aggregates
    )

    def build_period_metrics(prefix: str, start: str, end: str) -> list[Column]:
        sign = when(col("cut") == end, 1).when(col("cut") == start, -1)
        fee_count = F.sum(sign * col("count"))
        fee_sum = F.sum(sign * col("sum"))
        return [
            fee_count.alias(f"{prefix}_count"),
            try_divide(fee_sum, fee_count).alias(f"{prefix}_avg_fee"),
        ]

    metrics = [
        *build_period_metrics("before", "start", "seen"),
        *build_period_metrics("after", "seen", "end"),
    ]
    return prefix_sums_df.groupBy(blocks_df.columns).agg(*metrics)


def build_block_facts(prices: DataFrame, tips: DataFrame, fees: DataFrame) -> DataFrame:
    """Return each block's most frequent hash and its price and fee metrics while it was the tip.

    A block is the tip from its ``first_seen`` time until the next block is first seen. If several
    blocks share that timestamp, only the highest is treated as the tip.
    """
    blocks_df = materialize(_resolve_block_hashes(tips))
    boundaries_df = blocks_df.select(
        "block_height", col("first_seen").alias("event_time")
    )
    samples_df = union_by_name(
        [prices.filter(is_usable("usd_price")), fees.filter(is_usable("fastest_fee"))]
    )
    aggregates = {
        "price_count": count("usd_price"),
        "price_sum": F.sum("usd_price"),
        "fee_count": count("fastest_fee"),
        "fee_sum": F.sum("fastest_fee"),
    }
    totals_df = aggregate_between_boundaries(
        boundaries_df, "block_height", samples_df, aggregates
    )
    return blocks_df.join(totals_df, "block_height", "left").select(
        *blocks_df.columns,
        zeroifnull("price_count").alias("price_count"),
        try_divide("price_sum", "price_count").alias("avg_usd"),
        zeroifnull("fee_count").alias("fee_count"),
        try_divide("fee_sum", "fee_count").alias("avg_fastest_fee"),
    )


def _resolve_block_hashes(tips: DataFrame) -> DataFrame:
    """Return ``first_seen`` and the most frequent valid hash per height (smallest hash on ties)."""
    hash_counts_df = (
        tips.filter(is_usable("block_height"))
        .groupBy("block_height", "block_hash")
        .agg(F.min("event_time").alias("first_seen"), count("*").alias("votes"))
    )
    candidate = when(is_block_hash("block_hash"), struct(-col("votes"), "block_hash"))
    return hash_counts_df.groupBy("block_height").agg(
        F.min("first_seen").alias("first_seen"),
        F.min(candidate)["block_hash"].alias("block_hash"),
    )


def blocks_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blocks observed and missed by polling for each hour in which the tip changed."""
    return hourly_height_coverage(load(spark, data_dir, "tip_samples")).filter(
        col("heights") >= 2
    )


def block_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time between consecutive blocks from polled tip samples."""
    return intervals_between_blocks(load(spark, data_dir, "tip_samples"))


def difficulty_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean block time per difficulty epoch. Fees tend to rise in slow epochs."""
    return mean_block_time_per_epoch(load(spark, data_dir, "tip_samples"))


def fees_near_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fees just before and after each new block to show whether it lowers them."""
    tips = load(spark, data_dir, "tip_samples")
    return fees_around_blocks(tips, load(spark, data_dir, "fee_samples"))


def block_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the block fact table, which lets reports join blocks without reading raw samples."""
    facts_df = build_block_facts(*load_samples(spark, data_dir).values())
    return Warehouse.for_trial(spark).save("block_facts", facts_df).read()
