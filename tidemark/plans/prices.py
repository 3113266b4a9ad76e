"""Price history: candles, returns, averages and risk. Only positive prices are valid samples."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    log,
    max_by,
    sequence,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tidemark.functions import clock
from tidemark.functions.numbers import floor_div
from tidemark.functions.samples import (
    ohlc_aggregates,
    closing_value,
    is_usable,
    month_of_hour,
)
from tidemark.operators.copies import count_occurrences, expand_with_row_numbers
from tidemark.operators.folds import max_fold, lowest, total
from tidemark.operators.layout import choose_time_grain
from tidemark.operators.running import with_running_aggregates
from tidemark.operators.smoothing import with_exponential_moving_averages
from tidemark.sources.datasets import load

SLOTS_PER_CHUNK = 4_096


def slot_closes(prices: DataFrame) -> DataFrame:
    """Return the closing price per five-minute ``slot``, so sample bursts get no extra weight."""
    return (
        prices.filter(is_usable("usd_price"))
        .groupBy(clock.period("event_time", clock.SLOT).alias("slot"))
        .agg(closing_value("usd_price").alias("close_usd"))
    )


def hourly_candles(prices: DataFrame) -> DataFrame:
    """Compute open, high, low and close prices per ``event_hour``."""
    return (
        prices.filter(is_usable("usd_price"))
        .groupBy("event_hour")
        .agg(*ohlc_aggregates())
    )


def hourly_returns(prices: DataFrame) -> DataFrame:
    """Compute hourly returns and growth since the first close.

    Previous and next closes come from the nearest hours that have data.
    """
    closes = hourly_candles(prices).select("event_hour", "close_usd")
    close = struct("event_hour", "close_usd")
    enriched_closes = with_running_aggregates(
        closes,
        chunks=[month_of_hour("event_hour")],
        order=["event_hour"],
        before={"previous": max_fold(close), "first": lowest(close)},
        after={"next": lowest(close)},
    )
    previous_close = col("previous.close_usd")
    return enriched_closes.select(
        "event_hour",
        "close_usd",
        col("previous.event_hour").alias("prev_hour"),
        previous_close.alias("prev_close_usd"),
        col("next.close_usd").alias("next_close_usd"),
        ((col("close_usd") - previous_close) / previous_close).alias("simple_return"),
        (col("close_usd") / coalesce("first.close_usd", "close_usd")).alias("growth"),
    )


def intraday_running_stats(prices: DataFrame, window_size: int = 12) -> DataFrame:
    """Compute each sample's row number, running maximum and moving average within its day."""
    valid_prices = prices.filter(is_usable("usd_price"))
    sample_counts = count_occurrences(valid_prices, "event_time", "usd_price")
    running_stats = with_running_aggregates(
        sample_counts.withColumn("event_day", clock.day("event_time")),
        keys=["event_day"],
        chunks=[clock.period("event_time", choose_time_grain(prices))],
        order=["event_time", "usd_price"],
        before={"rows_before": total("copies"), "earlier_peak": max_fold("usd_price")},
    )
    mean_col = f"mean_{window_size}"
    numbered_samples = expand_with_row_numbers(
        running_stats,
        ["event_day"],
        look_back=window_size - 1,
        moving=lambda frame: {mean_col: avg("usd_price").over(frame)},
    )
    peak = greatest("earlier_peak", "usd_price").alias("running_peak")
    return numbered_samples.select(
        "event_day", "row_no", "event_time", "usd_price", peak, mean_col
    )


def time_weighted_prices(
    prices: DataFrame, max_hold: timedelta = 10 * clock.MINUTE
) -> DataFrame:
    """Compute the time-weighted average price (TWAP) for each clock hour.

    Each price applies until the next sample, for at most ``max_hold``. Durations are computed
    within short time chunks, except for each chunk's last price. Only those last prices go through
    the per-hour window, replicated into any later hours they can overlap.
    """
    max_hold_us = max_hold // clock.MICROSECOND
    chunk_us = choose_time_grain(prices) // clock.MICROSECOND
    hour_us = clock.HOUR // clock.MICROSECOND
    deduplicated_prices = (
        prices.filter(is_usable("usd_price"))
        .groupBy(clock.to_micros("event_time").alias("at"))
        .agg(F.max("usd_price").alias("usd"))
        .withColumn("chunk", floor_div("at", chunk_us))
    )
    gap_us = lead("at").over(Window.partitionBy("chunk").orderBy("at")) - col("at")
    chunk_stats = (
        deduplicated_prices.withColumn(
            "held", least(zeroifnull(gap_us), lit(max_hold_us))
        )
        .groupBy("chunk")
        .agg(
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            max_by("usd", "at").alias("last_usd"),
            F.sum("held").alias("held"),
            F.sum(col("held") * col("usd")).alias("weighted"),
        )
    )

    chunk_hour = floor_div("last_at", hour_us)
    expiry = col("last_at") + max_hold_us
    next_sample_at = lead("first_at").over(Window.partitionBy("hour").orderBy("chunk"))
    start = greatest("last_at", col("hour") * hour_us)
    end = least(next_sample_at, expiry, (col("hour") + 1) * hour_us)
    is_chunk_hour = (col("hour") == chunk_hour).cast("int")
    return (
        chunk_stats.withColumn(
            "hour", explode(sequence(chunk_hour, floor_div(expiry, hour_us)))
        )
        .withColumn("last_held", greatest(end - start, lit(0)))
        .groupBy("hour")
        .agg(
            F.sum(is_chunk_hour * col("held") + col("last_held")).alias("held"),
            F.sum(
                is_chunk_hour * col("weighted") + col("last_held") * col("last_usd")
            ).alias("sum"),
        )
        .filter(col("held") > 0)
        .select(
            clock.period_start("hour", clock.HOUR).alias("hour_start"),
            (col("held") / (clock.SECOND // clock.MICROSECOND)).alias(
                "covered_seconds"
            ),
            (col("sum") / col("held")).alias("twap_usd"),
        )
    )


def daily_risk(prices: DataFrame) -> DataFrame:
    """Compute daily realised volatility of slot closes and max drawdown from the all-time high."""
    enriched_closes = with_running_aggregates(
        slot_closes(prices),
        chunks=[floor_div("slot", SLOTS_PER_CHUNK)],
        order=["slot"],
        before={
            "previous": max_fold(struct("slot", "close_usd")),
            "high": max_fold("close_usd"),
        },
    )
    close = col("close_usd")
    is_adjacent = col("previous.slot") == col("slot") - 1
    log_return = when(is_adjacent, log(close / col("previous.close_usd")))
    peak = greatest("high", close)
    event_day = clock.day(clock.period_start("slot", clock.SLOT)).alias("event_day")
    return enriched_closes.groupBy(event_day).agg(
        count(log_return).alias("return_count"),
        sqrt(F.sum(log_return * log_return)).alias("realised_vol"),
        F.max(peak).alias("peak_usd"),
        F.max((peak - close) / peak).alias("max_drawdown"),
    )


def smoothed_closes(
    prices: DataFrame, fast_slots: int = 12, slow_slots: int = 288
) -> DataFrame:
    """Return slot closes with two exponential moving averages (default spans: 1 hour and 1 day)."""
    alphas = {"ema_fast": 2 / (fast_slots + 1), "ema_slow": 2 / (slow_slots + 1)}
    smoothed = with_exponential_moving_averages(
        slot_closes(prices), "slot", "close_usd", alphas
    )
    slot_start = clock.period_start("slot", clock.SLOT).alias("slot_start")
    return smoothed.select(slot_start, "close_usd", *alphas)


def price_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly OHLC price candles."""
    return hourly_candles(load(spark, data_dir, "price_samples"))


def price_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hour-over-hour returns and growth since the first recorded hour."""
    return hourly_returns(load(spark, data_dir, "price_samples"))


def price_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each price with its intraday running maximum and 12-sample moving average."""
    return intraday_running_stats(load(spark, data_dir, "price_samples"))


def price_twap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly time-weighted average prices."""
    return time_weighted_prices(load(spark, data_dir, "price_samples"))


def price_daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily realised volatility and maximum drawdown."""
    return daily_risk(load(spark, data_dir, "price_samples"))


def price_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report one-hour and one-day exponential moving averages of five-minute closes."""
    return smoothed_closes(load(spark, data_dir, "price_samples"))
