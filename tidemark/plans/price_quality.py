"""Data quality checks for the price feed: stale prices and outliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tidemark.functions import clock
from tidemark.functions.samples import is_usable
from tidemark.operators.copies import count_occurrences
from tidemark.operators.histograms import group_median, with_cumulative_counts
from tidemark.operators.streaks import label_streaks
from tidemark.plans.prices import slot_closes
from tidemark.sources.datasets import load
from tidemark.sources.scratch import materialize


def find_stale_price_periods(prices: DataFrame, min_slots: int = 6) -> DataFrame:
    """Find runs of at least ``min_slots`` consecutive slots with the same closing price."""
    return (
        label_streaks(slot_closes(prices), "slot", same=["close_usd"])
        .groupBy("close_usd", "streak")
        .agg(F.min("slot").alias("first"), count("*").alias("slots"))
        .filter(col("slots") >= min_slots)
        .select(
            clock.period_start("first", clock.SLOT).alias("run_start"),
            clock.period_start(col("first") + col("slots"), clock.SLOT).alias(
                "run_end"
            ),
            col("close_usd").alias("usd_price"),
            "slots",
        )
    )


def find_price_outliers(
    prices: DataFrame, num_mads: int = 6, min_percent: int = 1
) -> DataFrame:
    """Find outliers within each hour using the median absolute deviation (MAD).

    An outlier differs from the median by more than both ``num_mads`` MADs and ``min_percent``
    percent. The percentage threshold avoids flagging small moves when prices are nearly constant.
    Outliers are detected among each hour's distinct prices and then joined back to the samples,
    using a broadcast join when the outlier set is small.
    """
    hour_window = Window.partitionBy("event_hour")
    samples = prices.filter(is_usable("usd_price")).select(
        "event_hour", "event_time", "usd_price"
    )
    counts = count_occurrences(samples, "event_hour", "usd_price")
    abs_deviations = (
        with_cumulative_counts(counts, ["event_hour"], "usd_price")
        .withColumn("median_usd", group_median("usd_price", hour_window))
        .withColumn("distance", F.abs(col("usd_price") - col("median_usd")))
    )
    outlier_prices = (
        with_cumulative_counts(abs_deviations, ["event_hour"], "distance")
        .withColumn("mad_usd", group_median("distance", hour_window))
        .filter(col("distance") > col("mad_usd") * num_mads)
        .filter(col("distance") * 100 > col("median_usd") * min_percent)
        .select("event_hour", "usd_price", "median_usd", "mad_usd")
    )
    outlier_samples = samples.join(
        materialize(outlier_prices), ["event_hour", "usd_price"]
    )
    return outlier_samples.select(*samples.columns, "median_usd", "mad_usd")


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prices unchanged for at least 30 minutes, which suggests a stale upstream cache."""
    return find_stale_price_periods(load(spark, data_dir, "price_samples"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prices that are outliers relative to their hourly median."""
    return find_price_outliers(load(spark, data_dir, "price_samples"))
