"""Coverage and completeness reports for the feed tables. Rows count regardless of validity."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    desc,
    desc_nulls_last,
    grouping_id,
    isnotnull,
    least,
    lit,
    row_number,
    struct,
    when,
)

from tidemark.feeds import FEES, PRICE, Feed
from tidemark.functions import clock
from tidemark.functions.numbers import floor_div
from tidemark.functions.samples import is_usable
from tidemark.operators.copies import count_occurrences
from tidemark.operators.folds import max_fold
from tidemark.operators.layout import union_by_name
from tidemark.operators.running import with_running_aggregates
from tidemark.sources.datasets import load, load_samples

Samples = Mapping[Feed, DataFrame]

PERIODS_PER_CHUNK = 4_096


def rows_per_hour(samples: Samples) -> DataFrame:
    """Count rows per ``event_hour`` present in any feed, with one ``TAG_count`` column per feed."""
    counts = [
        count_if(col("feed") == feed.tag).alias(f"{feed.tag}_count") for feed in samples
    ]
    return (
        _union_with_feed_tag(samples, "event_hour").groupBy("event_hour").agg(*counts)
    )


def missing_feeds_per_hour(samples: Samples) -> DataFrame:
    """Return :func:`rows_per_hour` with a comma-separated list of the feeds that have no rows."""
    missing_tags = [when(col(f"{feed.tag}_count") == 0, feed.tag) for feed in samples]
    return rows_per_hour(samples).withColumn(
        "missing_feeds", concat_ws(",", *missing_tags)
    )


def compare_hourly_coverage(samples: Samples) -> DataFrame:
    """Compute set and multiset intersections and differences of the feeds' hours.

    All results derive from the hourly row counts, so one aggregation replaces six set operations.
    """
    feed_counts = {feed.tag: col(f"{feed.tag}_count") for feed in samples}
    total_count = sum(feed_counts.values(), lit(0))
    multiplicities = {
        "all_feeds": reduce(and_, (count > 0 for count in feed_counts.values())).cast(
            "bigint"
        ),
        **{
            f"only_{tag}": (count == total_count).cast("bigint")
            for tag, count in feed_counts.items()
        },
        "price_matched": least(feed_counts[PRICE.tag], feed_counts[FEES.tag]),
        "price_unmatched": feed_counts[PRICE.tag] - feed_counts[FEES.tag],
    }
    return (
        rows_per_hour(samples)
        .withColumns(multiplicities)
        .unpivot("event_hour", list(multiplicities), "set_name", "copies")
        .filter(col("copies") > 0)
        .select("set_name", "event_hour", "copies")
    )


def prices_by_fee_presence(prices: DataFrame, fees: DataFrame) -> DataFrame:
    """Count price samples per day, split by whether their hour has a usable fee."""
    price_hours_df = prices.groupBy(
        clock.day("event_time").alias("event_day"), "event_hour"
    ).count()
    fee_hours_df = fees.filter(is_usable("fastest_fee")).select("event_hour").distinct()
    return (
        price_hours_df.join(
            fee_hours_df.withColumn("found", lit(True)), "event_hour", "left"
        )
        .groupBy("event_day", isnotnull("found").alias("has_fees"))
        .agg(F.sum("count").alias("price_count"), F.count("*").alias("hour_count"))
    )


def find_sample_gaps(
    samples: Samples, gap_threshold: timedelta = 2 * clock.SLOT
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between consecutive samples of each feed.

    Samples are bucketed into periods of that length. No such gap fits inside one period, so only
    the first and last timestamp of each period need to be sorted.
    """
    periods_df = (
        _union_with_feed_tag(samples, "event_time")
        .groupBy("feed", clock.period("event_time", gap_threshold).alias("period"))
        .agg(
            F.min("event_time").alias("gap_end"), F.max("event_time").alias("last_time")
        )
    )
    with_previous_df = with_running_aggregates(
        periods_df,
        keys=["feed"],
        chunks=[floor_div("period", PERIODS_PER_CHUNK)],
        order=["period"],
        before={"previous": max_fold(struct("gap_end", "last_time"))},
    ).withColumn("gap_start", col("previous.last_time"))
    gap_seconds = clock.seconds_between("gap_start", "gap_end").alias("gap_seconds")
    gaps_df = with_previous_df.filter(col("gap_end") > col("gap_start") + gap_threshold)
    return gaps_df.select("feed", "gap_start", "gap_end", gap_seconds)


def volume_cube(samples: Samples) -> DataFrame:
    """Count rows by feed, day and hour of day, with all subtotals identified by ``total_mask``."""
    hour = clock.period("event_time", clock.HOUR).alias("hour")
    hour_start = clock.period_start("hour", clock.HOUR)
    dimensions = ["feed", "event_day", "hour_of_day"]
    return (
        _union_with_feed_tag(samples, "event_time")
        .groupBy("feed", hour)
        .count()
        .withColumns(
            {"event_day": clock.day(hour_start), "hour_of_day": F.hour(hour_start)}
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("total_mask"),
            F.sum("count").alias("row_count"),
        )
        .select("total_mask", *dimensions, "row_count")
    )


def build_timeline(samples: Samples) -> DataFrame:
    """Union all feeds into one schema and deduplicate, counting occurrences in ``copies``."""
    combined_df = union_by_name(samples.values())
    return count_occurrences(combined_df, *combined_df.columns)


def get_latest_rows(df: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest ``count`` distinct rows of a feed, with their row number in ``place``.

    These rows fall within the latest ``count`` non-empty minutes. Finding those minutes reads only
    one column, and the resulting lower bound lets the full-width scan skip older data.
    """
    minutes_df = df.select(
        clock.period("event_time", clock.MINUTE).alias("minute")
    ).distinct()
    latest_minutes_df = minutes_df.orderBy(desc("minute")).limit(count)
    cutoff = latest_minutes_df.agg(
        clock.period_start(F.min("minute"), clock.MINUTE)
    ).scalar()
    order = [desc("event_time"), *map(desc_nulls_last, df.drop("event_time").columns)]
    latest_df = (
        df.filter(col("event_time") >= cutoff).distinct().orderBy(*order).limit(count)
    )
    # An unpartitioned window is safe here because the limit bounds its input.
    return latest_df.select(
        row_number().over(Window.orderBy(*order)).alias("place"), "*"
    )


def _union_with_feed_tag(samples: Samples, *columns: str) -> DataFrame:
    return union_by_name(
        df.select(lit(feed.tag).alias("feed"), *columns) for feed, df in samples.items()
    )


def hourly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly row counts and list the feeds missing from hours in which others have data."""
    return missing_feeds_per_hour(load_samples(spark, data_dir))


def hour_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly coverage across feeds to help identify partial outages."""
    return compare_hourly_coverage(load_samples(spark, data_dir))


def hours_semi_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's price samples with and without a usable fee in the same hour."""
    prices = load(spark, data_dir, "price_samples")
    return prices_by_fee_presence(prices, load(spark, data_dir, "fee_samples"))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages in which a feed stored no samples for more than ten minutes."""
    return find_sample_gaps(load_samples(spark, data_dir))


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts for every combination of feed, date and hour of day."""
    return volume_cube(load_samples(spark, data_dir))


def unified_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated samples from all feeds in one schema, with occurrence counts."""
    return build_timeline(load_samples(spark, data_dir))


def latest_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ten distinct samples per feed as a quick ingestion health check."""
    samples = load_samples(spark, data_dir)
    return _union_with_feed_tag(
        {feed: get_latest_rows(df) for feed, df in samples.items()}, "*"
    )
