"""Approximate aggregations using mergeable sketches with bounded memory usage."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    struct,
    substring,
    trunc,
    when,
    xxhash64,
)

from tidemark.feeds import FEE_TIERS
from tidemark.functions import clock
from tidemark.functions.samples import is_usable
from tidemark.operators.layout import union_by_name
from tidemark.plans.fee_levels import QUANTILES
from tidemark.sources.datasets import load
from tidemark.sources.warehouse import Warehouse

# HyperLogLog with 2**15 buckets: at most 32 KiB, and a standard error of 0.6 percent.
HLL_BUCKET_BITS = 15

# A KLL sketch of this size stays under 100 KiB, with a worst-case rank error of about 0.1 percent.
KLL_SIZE = 4_096

# With this many counters, the count error per sender is below 0.1 percent of all records.
MAX_TRACKED_SENDERS = 4_096


def daily_block_sketches(tips: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches of block heights and block hashes."""
    height = when(is_usable("block_height"), col("block_height"))
    # The sketch ignores empty strings, so add the digest of each block hash instead.
    digest = when(isnotnull("block_hash"), xxhash64("block_hash"))
    return tips.groupBy(clock.day("event_time").alias("event_day")).agg(
        hll_sketch_agg(height, HLL_BUCKET_BITS).alias("heights"),
        hll_sketch_agg(digest, HLL_BUCKET_BITS).alias("hashes"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct heights and hashes by day, month and overall."""
    day = col("event_day")
    estimates = [
        hll_sketch_estimate(hll_union_agg(c)).alias(c) for c in ("heights", "hashes")
    ]
    grouped_by_grain = {
        "day": sketches.groupBy(day.alias("period_start")),
        "month": sketches.groupBy(trunc(day, "month").alias("period_start")),
        "all": sketches.groupBy(),
    }
    return union_by_name(
        grouped.agg(*estimates).select(lit(grain).alias("grain"), "*")
        for grain, grouped in grouped_by_grain.items()
    )


def tier_quantiles(fees: DataFrame) -> DataFrame:
    """Estimate monthly and all-time quantiles for each fee tier from monthly KLL sketches."""

    def summarize_tier(tier: str) -> Column:
        fee = when(is_usable(tier), col(tier))
        sketch = kll_sketch_agg_bigint(fee, KLL_SIZE).alias("sketch")
        return struct(lit(tier).alias("tier"), count(fee).alias("samples"), sketch)

    def get_quantile(probability: float) -> Column:
        return kll_sketch_get_quantile_bigint("sketch", lit(probability)).cast("int")

    periods = array(substring(col("month").cast("string"), 1, 7), lit("all"))
    return (
        fees.groupBy(trunc(clock.day("event_time"), "month").alias("month"))
        .agg(array(*map(summarize_tier, FEE_TIERS)).alias("tiers"))
        .select("month", inline("tiers"))
        .filter(col("samples") > 0)
        .withColumn("period_name", explode(periods))
        .groupBy("tier", "period_name")
        .agg(
            F.sum("samples").alias("samples"),
            kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"),
        )
        .withColumns(
            {name: get_quantile(probability) for name, probability in QUANTILES.items()}
        )
        .drop("sketch")
    )


def find_heavy_hitters(records: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return pollers whose estimated share of a day's records is at least ``min_share``."""
    top_k = call_function(
        "approx_top_k",
        col("poller_id"),
        lit(ceil(2 / min_share)),
        lit(MAX_TRACKED_SENDERS),
    )
    return (
        records.groupBy(clock.day("append_time").alias("append_day"))
        .agg(count("*").alias("day_records"), top_k.alias("top"))
        .select("append_day", "day_records", inline("top"))
        .filter(col("count") >= col("day_records") * min_share)
        .select(
            "append_day",
            col("item").alias("poller_id"),
            "day_records",
            col("count").alias("estimated_records"),
        )
    )


def approx_distinct_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct heights and hashes per period from saved sketches, without a rescan."""
    sketches = daily_block_sketches(load(spark, data_dir, "tip_samples"))
    return estimate_distinct_counts(
        Warehouse.for_trial(spark).save("block_sketches", sketches).read()
    )


def approx_fee_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and all-time fee quantiles per tier in a single pass."""
    return tier_quantiles(load(spark, data_dir, "fee_samples"))


def heavy_pollers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pollers that send a large share of a day's records, using approximate top-k counts."""
    return find_heavy_hitters(load(spark, data_dir, "topic_records"))
