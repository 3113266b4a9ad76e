"""One-hour-ahead forecasts, backtested on the most recent data.

Samples are first aggregated by hour or slot. To prevent data leakage, all features are
backward-looking and the training period ends before the test period begins.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    isnotnull,
    lit,
    log,
    percentile,
    stddev_samp,
    struct,
)

from tidemark.functions import clock
from tidemark.functions.samples import closing_value, is_usable
from tidemark.models.training import (
    REGULARISATION,
    calendar_features,
    clamp,
    feature_array,
    fit_and_reload,
    chronological_split,
    fit_predict_regression,
    with_feature_vectors,
)
from tidemark.operators.neighbours import with_bounded_window
from tidemark.sources import scratch
from tidemark.sources.datasets import load

SLOTS_PER_HOUR = clock.HOUR // clock.SLOT

# A log closing fee further than this from the hour's mean log fee is likely an outlier.
MAX_CLOSING_MOVE = 0.5


def forecast_fee(fees: DataFrame, model_path: str) -> DataFrame:
    """Predict each test hour's mean fee from the level and trend of the preceding hours.

    The label is the log-scale change from the previous hour's level.
    """
    hourly = (
        fees.filter(is_usable("fastest_fee"))
        .groupBy(clock.period("event_time", clock.HOUR).alias("hour"))
        .agg(
            avg("fastest_fee").alias("fee"),
            avg(log("fastest_fee")).alias("level"),
            log(closing_value("fastest_fee")).alias("close"),
            log(F.min("fastest_fee")).alias("low"),
        )
    )

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        metrics = struct("fee", "level", "close", "low")
        return {
            "previous": F.max(metrics).over(window.rangeBetween(-1, -1)),
            **{
                f"mean_{n}": avg("level").over(window.rangeBetween(-n, -1))
                for n in (2, 3, 24)
            },
        }

    start = clock.period_start("hour", clock.HOUR)
    prev_level = col("previous.level")
    features = [
        prev_level,
        clamp(col("previous.close") - prev_level, -MAX_CLOSING_MOVE, MAX_CLOSING_MOVE),
        *(
            col(name) - prev_level
            for name in ("previous.low", "mean_2", "mean_3", "mean_24")
        ),
        *calendar_features(start),
    ]
    examples = with_bounded_window(hourly, "hour", build_lag_columns, back=24).filter(
        isnotnull("previous")
    )
    labelled = examples.select(
        "*", feature_array(features), (log("fee") - prev_level).alias("label")
    )
    return _backtest(labelled, model_path).select(
        start.alias("hour_start"),
        col("fee").alias("actual_fee"),
        col("previous.fee").alias("previous_fee"),
        coalesce(exp(prev_level + col("prediction")), "previous.fee").alias(
            "predicted_fee"
        ),
    )


def forecast_volatility(prices: DataFrame, model_path: str) -> DataFrame:
    """Predict each test hour's price volatility, measured as the coefficient of variation.

    A single outlier can greatly inflate an hour's volatility, so the features use rolling medians.
    """
    lookbacks = (1, 3, 6, 24)
    hourly = (
        prices.filter(is_usable("usd_price"))
        .groupBy(clock.period("event_time", clock.HOUR).alias("hour"))
        .agg(
            (stddev_samp("usd_price") / avg("usd_price")).alias("vol"),
            count("*").alias("samples"),
            (F.min("usd_price") < F.max("usd_price")).alias("varies"),
        )
        .filter("varies")
    )

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        median = percentile(log("vol"), 0.5)
        return {
            "previous": F.max(struct("vol", "samples")).over(
                window.rangeBetween(-1, -1)
            ),
            **{
                f"median_{n}": median.over(window.rangeBetween(-n, -1))
                for n in lookbacks
            },
        }

    start = clock.period_start("hour", clock.HOUR)
    medians = [col(f"median_{n}") for n in lookbacks]
    features = [*medians, log("previous.samples"), *calendar_features(start)]
    examples = with_bounded_window(hourly, "hour", build_lag_columns, back=24).filter(
        isnotnull("previous")
    )
    labelled = examples.select("*", feature_array(features), log("vol").alias("label"))
    return _backtest(labelled, model_path).select(
        start.alias("hour_start"),
        col("vol").alias("actual_vol"),
        col("previous.vol").alias("previous_vol"),
        coalesce(exp("prediction"), "previous.vol").alias("predicted_vol"),
    )


def predict_fee_drops(fees: DataFrame, model_path: str) -> DataFrame:
    """Predict the probability that the fee is at least 10% lower an hour after each test slot."""
    lookbacks = (3, SLOTS_PER_HOUR, 6 * SLOTS_PER_HOUR)
    slots = (
        fees.filter(is_usable("fastest_fee"))
        .groupBy(clock.period("event_time", clock.SLOT).alias("slot"))
        .agg(F.min("fastest_fee").alias("slot_fee"))
        .withColumn("level", log("slot_fee"))
    )

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        hour_ahead = window.rangeBetween(SLOTS_PER_HOUR, SLOTS_PER_HOUR)
        return {
            "later_fee": F.max("slot_fee").over(hour_ahead).cast("bigint"),
            **{
                f"mean_{n}": avg("level").over(window.rangeBetween(-n, 0))
                for n in lookbacks
            },
        }

    start = clock.period_start("slot", clock.SLOT)
    level = col("level")
    features = [
        level,
        *(level - col(f"mean_{n}") for n in lookbacks),
        *calendar_features(start),
    ]
    is_fee_drop = col("later_fee") * 10 <= col("slot_fee").cast("bigint") * 9
    examples = chronological_split(
        with_bounded_window(
            slots,
            "slot",
            build_window_columns,
            back=max(lookbacks),
            ahead=SLOTS_PER_HOUR,
        )
        .filter(isnotnull("later_fee"))
        .select(
            "slot", "slot_fee", is_fee_drop.alias("dropped"), feature_array(features)
        ),
        "slot",
    )

    # Labels look one hour ahead, so leave a gap before the test period to avoid leakage.
    test = examples.filter("is_test")
    first_test_slot = test.agg(F.min("slot")).first()[0]
    training = examples.filter(col("slot") + SLOTS_PER_HOUR < lit(first_test_slot))
    if training.select("dropped").distinct().count() < 2:
        scored = test.withColumn("drop_probability", lit(0.5))
    else:
        labelled = training.withColumn("label", col("dropped").cast("double"))
        model = fit_and_reload(
            LogisticRegression(regParam=REGULARISATION), labelled, model_path
        )
        probability = vector_to_array("probability")[1]
        scored = model.transform(with_feature_vectors(test)).withColumn(
            "drop_probability", probability
        )
    return scored.select(
        start.alias("slot_start"), "slot_fee", "dropped", "drop_probability"
    )


def _backtest(examples: DataFrame, model_path: str) -> DataFrame:
    split = chronological_split(examples, "hour")
    return fit_predict_regression(
        split.filter(~col("is_test")), split.filter("is_test"), model_path
    )


def fee_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual next-hour fees for the most recent 20% of hours."""
    return forecast_fee(
        load(spark, data_dir, "fee_samples"), scratch.new_scratch_path(spark, "model")
    )


def price_volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual next-hour price volatility for the most recent hours."""
    prices = load(spark, data_dir, "price_samples")
    return forecast_volatility(prices, scratch.new_scratch_path(spark, "model"))


def fee_drop_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the most recent slots, predict the probability of a fee at least 10% lower an hour later."""
    return predict_fee_drops(
        load(spark, data_dir, "fee_samples"), scratch.new_scratch_path(spark, "model")
    )
