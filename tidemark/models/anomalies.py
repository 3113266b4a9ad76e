"""Multivariate anomaly detection on hourly prices, fees and block arrivals.

Normal behaviour is modelled as a multivariate Gaussian over five hourly features, and the score is
the squared Mahalanobis distance. An unusual combination can therefore be flagged even if no single
feature is extreme. Features use hourly quantiles to be robust to outlier samples. The model is
refitted with anomalous hours removed until none remain, so that anomalies do not inflate the
covariance and mask themselves. An hour with no data from a feed is scored on its observed features,
and their count is reported.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    bit_count,
    col,
    count,
    element_at,
    expr,
    lit,
    log,
    struct,
    when,
    zeroifnull,
)

from tidemark.functions import clock
from tidemark.functions.samples import is_usable
from tidemark.operators.copies import count_occurrences
from tidemark.operators.histograms import interpolated_quantile, with_cumulative_counts
from tidemark.operators.layout import union_by_name
from tidemark.operators.neighbours import with_bounded_window
from tidemark.plans.blocks import first_seen_by_height
from tidemark.sources.datasets import load_samples
from tidemark.sources.scratch import materialize
from tidemark.sources.warehouse import Warehouse

FEATURES = ("price_change", "price_swing", "fee_level", "fee_change", "new_blocks")

# With fewer samples than this, a single outlier could distort an hour's quartiles.
MIN_SAMPLES = 5

# The 0.999 quantiles of the chi-squared distribution, indexed by observed feature count (0 to 5).
ANOMALY_THRESHOLDS = (0.0, 10.828, 13.816, 16.266, 18.467, 20.515)

# Added to every variance, so that any deviation from a constant feature gets a finite score.
MIN_VARIANCE = 1e-12


@dataclass(frozen=True)
class Gaussian:
    """A multivariate Gaussian defined by the means and covariances of ``FEATURES``."""

    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def fit(cls, hourly: DataFrame) -> "Gaussian":
        """Fit the model, estimating each feature's mean and variance from its non-null values."""
        aggs = [zeroifnull(avg(name)) for name in FEATURES], list(map(count, FEATURES))
        means, counts = map(
            np.array, hourly.agg(*(array(*exprs) for exprs in aggs)).first()
        )
        centered = hourly.select(_center_features(means).alias("x"))
        pairs = product(range(len(FEATURES)), repeat=2)
        moments = centered.selectExpr(
            *(f"zeroifnull(sum(x[{i}] * x[{j}]))" for i, j in pairs)
        )
        scale = np.sqrt(np.maximum(counts, 1))
        return cls(
            means,
            np.reshape(moments.first(), (len(FEATURES), -1)) / np.outer(scale, scale),
        )

    @classmethod
    def from_rows(cls, df: DataFrame) -> "Gaussian":
        by_feature = {row.feature: row for row in df.collect()}
        ordered = [by_feature[name] for name in FEATURES]
        return cls(
            np.array([r.mean for r in ordered]),
            np.array([r.covariances for r in ordered]),
        )

    def to_rows(self, spark: SparkSession) -> DataFrame:
        entries = [
            struct(lit(name), lit(float(mean)), lit(covariances.tolist()))
            for name, mean, covariances in zip(FEATURES, self.means, self.covariances)
        ]
        return spark.tvf.inline(array(*entries)).toDF("feature", "mean", "covariances")

    def score(self, hourly: DataFrame) -> DataFrame:
        """Add ``observed_features``, ``anomaly_score``, ``main_factor`` and ``is_anomaly``."""
        dim = len(FEATURES)
        bitmask_sql = " + ".join(
            f"nvl2({name}, {2**bit}, 0)" for bit, name in enumerate(FEATURES)
        )
        inputs = {
            "pattern": expr(bitmask_sql),
            "x": _center_features(self.means),
            "precisions": lit(
                np.ravel([self._precision(bitmask) for bitmask in range(2**dim)])
            ),
        }
        contributions_sql = f"""transform(x, (own, i) -> own * aggregate(sequence(0, {dim - 1}), 0d,
            (total, j) -> total + x[j] * precisions[(pattern * {dim} + i) * {dim} + j]))"""
        num_observed = bit_count("pattern")
        score = expr("aggregate(shares, 0d, (a, b) -> a + b)")
        top_position = array_position("shares", array_max("shares")).cast("int")
        contributions = hourly.withColumns(inputs).withColumn(
            "shares", expr(contributions_sql)
        )
        return contributions.select(
            *hourly.columns,
            num_observed.alias("observed_features"),
            score.alias("anomaly_score"),
            when(score > 0, element_at(lit(list(FEATURES)), top_position)).alias(
                "main_factor"
            ),
            (score > lit(list(ANOMALY_THRESHOLDS))[num_observed]).alias("is_anomaly"),
        )

    def _precision(self, bitmask: int) -> np.ndarray:
        """Return the precision matrix of the features in ``bitmask``, with zeros for the others."""
        observed = bitmask >> np.arange(len(FEATURES)) & 1
        pair_mask = np.outer(observed, observed)
        padding = np.diag(np.where(observed, MIN_VARIANCE, 1))
        return pair_mask * np.linalg.pinv(
            pair_mask * self.covariances + padding, hermitian=True
        )


def build_hourly_features(
    prices: DataFrame, tips: DataFrame, fees: DataFrame
) -> DataFrame:
    """Compute ``FEATURES`` for each hour with a valid sample; null where a feed has no data.

    Levels are log medians, and changes are their differences from the previous hour. The swing is
    the log ratio of the interquartile range to the median price. These require ``MIN_SAMPLES``.
    New blocks are the block heights first seen in that hour.
    """
    hour = clock.period("event_time", clock.HOUR).alias("hour")

    def compute_quartiles(samples: DataFrame, column: str) -> DataFrame:
        counts = count_occurrences(samples.filter(is_usable(column)), hour, column)
        cumulative = with_cumulative_counts(counts, ["hour"], column)
        has_min_samples = F.sum("copies") >= MIN_SAMPLES
        probs = {"low": 0.25, "median": 0.5, "high": 0.75}
        return cumulative.groupBy("hour").agg(
            *(
                when(has_min_samples, interpolated_quantile(column, p)).alias(n)
                for n, p in probs.items()
            )
        )

    swing = log((col("high") - col("low") + 1) / col("median")).alias("price_swing")
    block_arrivals = first_seen_by_height(tips).withColumnRenamed(
        "first_seen", "event_time"
    )
    feed_metrics = [
        compute_quartiles(prices, "usd_price").select(
            "hour", log("median").alias("price_level"), swing
        ),
        compute_quartiles(fees, "fastest_fee").select(
            "hour", log("median").alias("fee_level")
        ),
        tips.filter(is_usable("block_height")).select(hour, lit(0).alias("new_blocks")),
        block_arrivals.select(hour, lit(1).alias("new_blocks")),
    ]
    metric_cols = ("price_level", "price_swing", "fee_level", "new_blocks")
    hourly = (
        union_by_name(feed_metrics)
        .groupBy("hour")
        .agg(*(F.sum(c).alias(c) for c in metric_cols))
    )

    def build_change_columns(window: WindowSpec) -> dict[str, Column]:
        previous_hour = window.rangeBetween(-1, -1)
        return {
            f"{feed}_change": col(f"{feed}_level")
            - F.max(f"{feed}_level").over(previous_hour)
            for feed in ("price", "fee")
        }

    hour_start = clock.period_start("hour", clock.HOUR).alias("hour_start")
    return with_bounded_window(hourly, "hour", build_change_columns, back=1).select(
        hour_start, *FEATURES
    )


def score_hourly_anomalies(
    prices: DataFrame, tips: DataFrame, fees: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Fit on inlier hours, save to ``market_model``, and score all hours with the saved model."""
    hourly = materialize(build_hourly_features(prices, tips, fees))
    inliers = hourly
    while True:
        model = Gaussian.fit(inliers)
        scored = materialize(model.score(inliers))
        if scored.filter("is_anomaly").isEmpty():
            break
        inliers = scored.filter(~col("is_anomaly")).select(hourly.columns)
    model_table = warehouse.save("market_model", model.to_rows(warehouse.spark))
    return Gaussian.from_rows(model_table.read()).score(hourly)


def _center_features(means: np.ndarray) -> Column:
    return array(
        *(zeroifnull(col(name) - float(m)) for name, m in zip(FEATURES, means))
    )


def market_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's anomaly score and the feature that contributes most to it."""
    return score_hourly_anomalies(
        *load_samples(spark, data_dir).values(), Warehouse.for_trial(spark)
    )
