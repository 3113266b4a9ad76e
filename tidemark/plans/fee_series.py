"""Fee time series reports: rankings, spikes, trailing means and potential savings from waiting."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    call_function,
    col,
    desc,
    greatest,
    hour,
    inline,
    least,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tidemark.functions import clock
from tidemark.functions.samples import is_usable
from tidemark.operators.copies import (
    count_occurrences,
    expand_by_count,
    expand_with_row_numbers,
)
from tidemark.operators.folds import lowest, total
from tidemark.operators.histograms import with_cumulative_counts
from tidemark.operators.layout import choose_time_grain
from tidemark.operators.running import with_running_aggregates
from tidemark.operators.sliding import with_sliding_aggregates
from tidemark.plans.fee_levels import daily_fee_counts
from tidemark.sources.datasets import load


def rank_within_day(fees: DataFrame) -> DataFrame:
    """Rank samples within each day by descending fee, using six ranking measures.

    All measures except the row number and quartile depend only on the fee and are derived from
    the daily fee counts. The row number breaks ties by event time.
    """
    fee_keys = ["event_day", "fastest_fee"]
    sample_counts = _count_sample_occurrences(fees).withColumn(
        "event_day", clock.day("event_time")
    )
    fee_counts = daily_fee_counts(_select_valid_samples(fees))
    rank_window = Window.partitionBy("event_day").orderBy(desc("fastest_fee"))
    group_size = col("group_size")
    higher_count = col("higher")
    fee_ranks = with_cumulative_counts(fee_counts, ["event_day"], "fastest_fee").select(
        *fee_keys,
        "group_size",
        (group_size - col("through")).alias("higher"),
        col("copies").alias("equal"),
        row_number().over(rank_window).cast("bigint").alias("fee_dense_rank"),
    )
    tie_offsets = with_running_aggregates(
        sample_counts,
        keys=fee_keys,
        chunks=[clock.period("event_time", choose_time_grain(fees))],
        order=["event_time"],
        before={"earlier": total("copies")},
    )
    ranked = tie_offsets.join(fee_ranks, fee_keys, "left").withColumn(
        "rows_before", higher_count + zeroifnull("earlier")
    )
    return expand_with_row_numbers(ranked, ["event_day"]).select(
        "event_day",
        "row_no",
        "event_time",
        "fastest_fee",
        _ntile(col("row_no"), group_size, 4).alias("quartile"),
        (higher_count + 1).alias("fee_rank"),
        "fee_dense_rank",
        (higher_count / greatest(group_size - 1, lit(1))).alias("pct_rank"),
        ((higher_count + col("equal")) / group_size).alias("cum_share"),
    )


def highest_fees(fees: DataFrame, skip: int = 20, count: int = 100) -> DataFrame:
    """Return a page of distinct samples, ordered by descending fee and then by event time.

    The top ``n`` samples fall within the top ``n`` (fee, hour) buckets, which are cheap to find.
    Only samples in those buckets are deduplicated, and only the requested page is numbered.
    """
    samples = _select_valid_samples(fees).withColumn(
        "hour", clock.period("event_time", clock.HOUR)
    )
    bucket_keys = ["fastest_fee", "hour"]
    sorted_buckets = (
        samples.select(bucket_keys).distinct().orderBy(desc("fastest_fee"), "hour")
    )
    candidates = samples.join(
        sorted_buckets.limit(skip + count), bucket_keys, "left_semi"
    )
    sort_order = [desc("fastest_fee"), asc("event_time")]
    return (
        _count_sample_occurrences(candidates)
        .orderBy(*sort_order)
        .offset(skip)
        .limit(count)
        .select(
            (row_number().over(Window.orderBy(*sort_order)) + skip).alias("place"),
            "event_time",
            "fastest_fee",
            col("copies").alias("samples"),
        )
    )


def trailing_means(fees: DataFrame, lookback: timedelta = clock.HOUR) -> DataFrame:
    """Return each sample with the count and mean fee over its trailing ``lookback`` window."""
    windows = {
        "trailing_count": (total(lit(1)), lookback),
        "sum": (total("fastest_fee"), lookback),
    }
    means = with_sliding_aggregates(_select_valid_samples(fees), windows).withColumn(
        "trailing_avg_fee", col("sum") / col("trailing_count")
    )
    return expand_by_count(means.drop("sum"))


def savings_by_waiting(
    fees: DataFrame, wait_hours: Sequence[int] = (1, 6, 24)
) -> DataFrame:
    """Aggregate potential savings by wait duration and hour of day.

    A sample's saving is its fee minus the minimum fee in the look-ahead window.
    """
    windows = {
        f"best_{hours}": (lowest("fastest_fee"), hours * clock.HOUR)
        for hours in wait_hours
    }
    scenarios = [
        struct(
            lit(hours).alias("wait_hours"),
            (col("fastest_fee") - col(f"best_{hours}")).alias("saving"),
        )
        for hours in wait_hours
    ]
    saving = col("saving")
    sample_count = col("copies")
    return (
        with_sliding_aggregates(_select_valid_samples(fees), windows, ahead=True)
        .select(
            hour("event_time").alias("hour_of_day"), "copies", inline(array(*scenarios))
        )
        .groupBy("wait_hours", "hour_of_day")
        .agg(
            F.sum(sample_count).alias("samples"),
            F.sum(when(saving > 0, sample_count).otherwise(0)).alias("improved"),
            (F.sum(saving.cast("double") * sample_count) / F.sum(sample_count)).alias(
                "avg_saving"
            ),
            F.max(saving).alias("max_saving"),
        )
    )


def _select_valid_samples(fees: DataFrame) -> DataFrame:
    return fees.filter(is_usable("fastest_fee")).select("event_time", "fastest_fee")


def _count_sample_occurrences(fees: DataFrame) -> DataFrame:
    return count_occurrences(_select_valid_samples(fees), "event_time", "fastest_fee")


def _ntile(row_no: Column, row_count: Column, n: int) -> Column:
    """Compute SQL ``ntile`` from a row number. The first ``row_count % n`` tiles get an extra row."""
    tile_size = call_function("div", row_count, lit(n))
    remainder = row_count % n
    tile_ends = (tile_size * tile + least(remainder, lit(tile)) for tile in range(1, n))
    return sum(((row_no > end).cast("int") for end in tile_ends), lit(1))


def fee_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fee's row number, rank and quartile within its day."""
    return rank_within_day(load(spark, data_dir, "fee_samples"))


def top_fee_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the second page (rows 21 to 120) of the all-time highest fees."""
    return highest_fees(load(spark, data_dir, "fee_samples"))


def fee_trailing_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fee with its one-hour trailing mean to distinguish spikes from sustained rises."""
    return trailing_means(load(spark, data_dir, "fee_samples"))


def fee_wait_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report potential savings from delaying a transaction by up to 1, 6 or 24 hours."""
    return savings_by_waiting(load(spark, data_dir, "fee_samples"))
