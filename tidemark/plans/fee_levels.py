"""Fee level reports: distributions, band shares, seasonality and five-tier fee curves."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    hour,
    inline,
    isnotnull,
    lit,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    to_json,
    weekday,
    when,
)

from tidemark.feeds import FEE_TIERS
from tidemark.functions import clock
from tidemark.functions.numbers import correlation
from tidemark.functions.samples import is_usable
from tidemark.operators.clipping import sigma_clipped_ranges
from tidemark.operators.copies import count_occurrences
from tidemark.operators.histograms import interpolated_quantile, with_cumulative_counts
from tidemark.operators.layout import skew_aware_join, union_by_name
from tidemark.sources.datasets import load
from tidemark.sources.scratch import materialize
from tidemark.sources.warehouse import Warehouse

QUANTILES = {"p50_fee": 0.5, "p90_fee": 0.9, "p99_fee": 0.99}


def daily_fee_counts(fees: DataFrame) -> DataFrame:
    """Count the occurrences of each ``fastest_fee`` per ``event_day``, as ``copies``."""
    return count_occurrences(
        fees, clock.day("event_time").alias("event_day"), "fastest_fee"
    )


def daily_distribution(fees: DataFrame) -> DataFrame:
    """Compute daily summary statistics for the fastest fee.

    Includes exact quantiles, mean, standard deviation and correlation with the economy fee.
    """
    valid_fees = fees.filter(is_usable("fastest_fee"))
    quantiles = (
        with_cumulative_counts(
            daily_fee_counts(valid_fees), ["event_day"], "fastest_fee"
        )
        .groupBy("event_day")
        .agg(
            F.sum("copies").alias("samples"),
            *(
                interpolated_quantile("fastest_fee", p).alias(name)
                for name, p in QUANTILES.items()
            ),
        )
    )
    economy_fee = when(is_usable("economy_fee"), col("economy_fee"))
    moments = valid_fees.groupBy(clock.day("event_time").alias("event_day")).agg(
        avg("fastest_fee").alias("avg_fee"),
        stddev_samp("fastest_fee").alias("stddev_fee"),
        correlation(col("fastest_fee"), economy_fee).alias("corr_economy"),
    )
    return quantiles.join(moments, "event_day")


def sigma_clipped_fee_ranges(fees: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Summarize each day's fees after removing outliers by iterative sigma clipping."""
    counts = materialize(daily_fee_counts(fees.filter(is_usable("fastest_fee"))))
    ranges = sigma_clipped_ranges(counts, "event_day", "fastest_fee", num_stddevs)
    is_inlier = col("fastest_fee").between(col("low"), col("high"))
    inlier_count = when(is_inlier, col("copies")).otherwise(0)

    # Shift by the lowest retained fee to avoid catastrophic cancellation in the variance.
    shifted_fee = (col("fastest_fee") - col("low")).cast("double")
    mean = F.sum(inlier_count * shifted_fee) / F.sum(inlier_count)
    variance = (
        F.sum(inlier_count * shifted_fee * shifted_fee) / F.sum(inlier_count)
        - mean * mean
    )
    return (
        skew_aware_join(counts, ranges, ["event_day"])
        .groupBy("event_day")
        .agg(
            F.max("passes").cast("int").alias("rounds"),
            F.sum(inlier_count).alias("kept"),
            F.sum(col("copies") - inlier_count).alias("removed"),
            F.max("low").cast("int").alias("low_fee"),
            F.max("high").cast("int").alias("high_fee"),
            (F.max("low") + mean).alias("avg_fee"),
            sqrt(variance).alias("stddev_fee"),
        )
    )


def band_shares(fees: DataFrame, bands: DataFrame) -> DataFrame:
    """Return the daily count and share of samples in each ``[low_fee, high_fee)`` band.

    Bands may overlap, so samples are not joined to them. Instead, band boundaries are sorted with
    the daily fee counts, and each band's count is the difference between the cumulative counts
    below its two boundaries.
    """
    counts = materialize(daily_fee_counts(fees.filter(isnotnull("fastest_fee"))))
    # The array has only one element per day, so it is safe to explode for any number of bands.
    days = counts.agg(collect_set("event_day")).scalar()

    def build_boundary(fee_col: str, default: int, sign: int) -> Column:
        boundary_fee = coalesce(col(fee_col).cast("bigint"), lit(default))
        return struct(boundary_fee.alias("fastest_fee"), lit(sign).alias("sign"))

    boundaries = bands.select(
        "band_id",
        "band_name",
        inline(
            array(
                build_boundary("low_fee", -(2**31), -1),
                build_boundary("high_fee", 2**31, 1),
            )
        ),
    ).withColumn("event_day", explode(days))

    fee_window = Window.partitionBy("event_day").orderBy("fastest_fee")
    start = Window.unboundedPreceding
    count_below = F.sum("copies").over(fee_window.rangeBetween(start, -1))
    day_total = F.sum("copies").over(
        fee_window.rowsBetween(start, Window.unboundedFollowing)
    )
    sample_count = greatest(F.sum(col("sign") * col("below")), lit(0))
    return (
        union_by_name([counts, boundaries])
        .withColumns({"below": count_below, "day_total": day_total})
        .filter(isnotnull("sign"))
        .groupBy("event_day", "band_id", "band_name")
        .agg(
            sample_count.alias("samples"),
            (sample_count / F.max("day_total")).alias("day_share"),
        )
    )


def weekly_pattern(fees: DataFrame) -> DataFrame:
    """Average fees by weekday and hour, both over all samples and weighting each date equally."""
    hourly_totals = (
        fees.filter(is_usable("fastest_fee"))
        .groupBy(clock.period("event_time", clock.HOUR).alias("hour"))
        .agg(count("*").alias("samples"), F.sum("fastest_fee").alias("total"))
    )
    hour_start = clock.period_start("hour", clock.HOUR)
    return hourly_totals.groupBy(
        (weekday(hour_start) + 1).alias("iso_weekday"),
        hour(hour_start).alias("hour_of_day"),
    ).agg(
        F.sum("samples").alias("samples"),
        count("*").alias("day_count"),
        (F.sum("total") / F.sum("samples")).alias("avg_fee"),
        avg(col("total") / col("samples")).alias("avg_daily_fee"),
    )


def distinct_curves(fees: DataFrame) -> DataFrame:
    """Count each distinct curve of five non-null tiers and flag whether it is non-increasing."""
    pairs = zip(FEE_TIERS, FEE_TIERS[1:])
    diffs = array(
        *(col(faster).cast("bigint") - col(slower) for faster, slower in pairs)
    )
    return (
        fees.dropna(subset=FEE_TIERS)
        .groupBy(*FEE_TIERS)
        .agg(count("*").alias("samples"))
        .select(
            to_json(struct(*FEE_TIERS)).alias("curve_json"),
            array(*FEE_TIERS).alias("curve"),
            diffs.alias("drops"),
            (array_min(diffs) >= 0).alias("is_ordered"),
            sort_array(array(*FEE_TIERS), asc=False).alias("sorted_curve"),
            "samples",
        )
    )


def unpivot_tiers(
    fees: DataFrame, keep: tuple[str, ...] = ("event_time", "event_hour")
) -> DataFrame:
    """Unpivot the tier columns into rows of ``tier`` and ``fee``, dropping null fees."""
    return fees.unpivot(list(keep), list(FEE_TIERS), "tier", "fee").filter(
        isnotnull("fee")
    )


def pivot_tiers_by_hour(unpivoted: DataFrame) -> DataFrame:
    """Pivot the output of :func:`unpivot_tiers` to one column of hourly maximum fees per tier."""
    aggs = [
        F.max(when(col("tier") == tier, col("fee"))).alias(tier) for tier in FEE_TIERS
    ]
    return unpivoted.groupBy("event_hour").agg(*aggs)


def fee_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact quantiles and summary statistics for each day's fees."""
    return daily_distribution(load(spark, data_dir, "fee_samples"))


def fee_sigma_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily fee statistics after removing outliers by sigma clipping."""
    return sigma_clipped_fee_ranges(load(spark, data_dir, "fee_samples"))


def fee_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily share of samples in each manually maintained congestion band."""
    bands = load(spark, data_dir, "fee_band_ranges")
    return band_shares(load(spark, data_dir, "fee_samples"), bands)


def fee_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly fee seasonality to identify cheap times to send a transaction."""
    return weekly_pattern(load(spark, data_dir, "fee_samples"))


def fee_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distinct five-tier fee curves, flagging those where a slower tier costs more."""
    return distinct_curves(load(spark, data_dir, "fee_samples"))


def fee_tiers_reshape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fee tiers in long format and save their hourly maximums as a separate wide table."""
    unpivoted = unpivot_tiers(load(spark, data_dir, "fee_samples"))
    Warehouse.for_trial(spark).save("fee_tier_peaks", pivot_tiers_by_hour(unpivoted))
    return unpivoted
