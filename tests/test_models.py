"""Tests that models outperform naive baselines on holdout data and have no look-ahead bias."""

from math import ceil

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, median, shiftright, when

from tests.builders import at, make_fee_sample, make_dataframe, to_hour_key, sample
from tests.comparison import assert_same_rows, connect_duckdb, collect_rows
from tidemark.feeds import FEE_TIERS
from tidemark.functions import clock
from tidemark.models import anomalies, forecasts, imputation, regimes
from tidemark.sources.datasets import load, load_samples

PARAMETRIZE_DATA_DIRS = pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])

HOURLY_FEES_SQL = """
    SELECT date_trunc('hour', event_time), avg(fastest_fee)
    FROM fee_samples WHERE fastest_fee > 0 GROUP BY 1"""
HOURLY_VOLATILITY_SQL = """
    SELECT date_trunc('hour', event_time), stddev_samp(usd_price) / avg(usd_price)
    FROM price_samples WHERE usd_price > 0 GROUP BY 1 HAVING count(DISTINCT usd_price) > 1"""
SLOT_FEES_SQL = """
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time), min(fastest_fee)
    FROM fee_samples WHERE fastest_fee > 0 GROUP BY 1"""


def get_holdout_examples(data_dir: str, sql: str, offset) -> list[tuple]:
    """Return the latest 20% of examples as ``(time, value, value at time + offset)``."""
    series = dict(connect_duckdb(data_dir).execute(sql).fetchall())
    times = sorted(time for time in series if time + offset in series)
    examples = [(time, series[time], series[time + offset]) for time in times]
    return examples[-ceil(len(examples) / 5) :]


def mean_absolute_log_error(predicted, actual) -> float:
    return np.abs(np.log(predicted / actual)).mean()


@PARAMETRIZE_DATA_DIRS
@pytest.mark.parametrize(
    ("query", "sql", "bar"),
    [
        (forecasts.fee_forecast, HOURLY_FEES_SQL, 0.8),
        (forecasts.price_volatility_forecast, HOURLY_VOLATILITY_SQL, 0.85),
    ],
    ids=["fee", "volatility"],
)
def test_holdout_forecasts_outperform_persistence_baseline(
    spark, request, folder, query, sql, bar
):
    data_dir = request.getfixturevalue(folder)
    rows = collect_rows(query(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows], get_holdout_examples(data_dir, sql, -clock.HOUR)
    )
    actual, previous, predicted = np.array([row[1:] for row in rows]).T
    assert np.all(np.isfinite(predicted) & (predicted > 0))
    if folder == "sample_dir":
        assert mean_absolute_log_error(
            predicted, actual
        ) < bar * mean_absolute_log_error(previous, actual)


@PARAMETRIZE_DATA_DIRS
def test_fee_drop_classifier_ranks_positives_above_negatives(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = collect_rows(forecasts.fee_drop_classifier(spark, data_dir))
    examples = get_holdout_examples(data_dir, SLOT_FEES_SQL, clock.HOUR)
    assert_same_rows(
        [row[:3] for row in rows],
        [(ts, fee, 10 * future_fee <= 9 * fee) for ts, fee, future_fee in examples],
    )
    assert all(0 <= row[3] <= 1 for row in rows)
    if folder == "sample_dir":
        positive_scores, negative_scores = (
            np.array([r[3] for r in rows if r[2] is label]) for label in (True, False)
        )
        assert (positive_scores[:, None] > negative_scores).mean() > 0.72


@pytest.mark.parametrize(
    ("predict", "dataset", "value", "known_for"),
    [
        (forecasts.forecast_fee, "fee_samples", "fastest_fee", 0 * clock.SLOT),
        (forecasts.forecast_volatility, "price_samples", "usd_price", 0 * clock.SLOT),
        (forecasts.predict_fee_drops, "fee_samples", "fastest_fee", clock.SLOT),
    ],
)
def test_predictions_have_no_look_ahead_bias(
    spark, data_root, tmp_path, predict, dataset, value, known_for
):
    samples_df = load(spark, data_root / "sf0.001", dataset)
    original_row = min(collect_rows(predict(samples_df, str(tmp_path / "model"))))
    assert (tmp_path / "model" / "metadata").exists()

    is_future = col("event_time") >= clock.timestamp_ntz_literal(
        original_row[0] + known_for
    )
    perturbed_value = when(is_future & (col(value) > 0), col(value) + 500).otherwise(
        col(value)
    )
    perturbed_row = min(
        collect_rows(
            predict(
                samples_df.withColumn(value, perturbed_value), str(tmp_path / "other")
            )
        )
    )
    assert (perturbed_row[0], perturbed_row[-1]) == (
        original_row[0],
        pytest.approx(original_row[-1], rel=1e-6),
    )


def test_models_fall_back_to_baseline_without_training_data(spark, tmp_path):
    fees_df = make_dataframe(
        spark, "fee_samples", [make_fee_sample(at(0), 10), make_fee_sample(at(60), 5)]
    )
    model_path = str(tmp_path / "model")
    assert collect_rows(forecasts.forecast_fee(fees_df, model_path)) == [
        (at(60), 5.0, 10.0, 10.0)
    ]
    assert collect_rows(forecasts.predict_fee_drops(fees_df, model_path)) == [
        (at(0), 10, True, 0.5)
    ]
    imputed_df = imputation.impute_economy_fee(
        fees_df.where("fastest_fee = 10"), model_path
    )
    assert collect_rows(imputed_df) == [("held_out", at(0), 10, 4, 3, 2, 1, 1.0)]


@pytest.mark.parametrize("hours", [3, 30])
@pytest.mark.parametrize("fee", [1, 8])
def test_constant_fee_yields_constant_predictions(spark, tmp_path, hours, fee):
    rows = [sample("fees", at(60 * hour), *[fee] * 5) for hour in range(hours)]
    fees_df = make_dataframe(spark, "fee_samples", rows)
    for index, predict in enumerate(
        [forecasts.forecast_fee, imputation.impute_economy_fee]
    ):
        estimates = [
            row[-1]
            for row in collect_rows(predict(fees_df, str(tmp_path / str(index))))
        ]
        assert estimates and estimates == pytest.approx([fee] * len(estimates))


@PARAMETRIZE_DATA_DIRS
def test_economy_fees_are_imputed_from_training_rows_only(
    spark, request, tmp_path, folder
):
    fees_df = load(spark, request.getfixturevalue(folder), "fee_samples")
    valid_rows = [
        row
        for row in collect_rows(fees_df)
        if all((row[i] or 0) > 0 for i in (3, 4, 5, 7))
    ]
    labeled_rows = [row for row in valid_rows if (row[6] or 0) > 0]
    expected = [
        ("missing", row[1], *row[3:]) for row in valid_rows if (row[6] or 0) <= 0
    ]
    expected += [
        ("held_out", row[1], *row[3:]) for row in labeled_rows if row[2] % 4 == 0
    ]
    result_df = imputation.impute_economy_fee(fees_df, str(tmp_path / "model"))
    assert_same_rows(result_df.drop("estimated_fee"), expected)

    masked_label = expr("if(event_hour % 4 = 0 AND economy_fee > 0, 999, economy_fee)")
    masked_df = fees_df.withColumn("economy_fee", masked_label)
    masked_result_df = imputation.impute_economy_fee(masked_df, str(tmp_path / "other"))
    estimates = [
        sorted(row[-1] for row in collect_rows(df))
        for df in (result_df, masked_result_df)
    ]
    assert estimates[0] == pytest.approx(estimates[1], rel=1e-6) and estimates[0][0] > 0

    if folder == "sample_dir":
        holdout_pdf = result_df.where("row_role = 'held_out'").toPandas()
        baseline = np.exp(
            np.mean([np.log(row[6]) for row in labeled_rows if row[2] % 4])
        )
        actual = holdout_pdf.economy_fee
        assert mean_absolute_log_error(
            holdout_pdf.estimated_fee, actual
        ) < 0.3 * mean_absolute_log_error(baseline, actual)


@PARAMETRIZE_DATA_DIRS
def test_regimes_converge_and_are_ordered_and_persisted(
    spark, request, warehouse, folder
):
    fees_df = load(spark, request.getfixturevalue(folder), "fee_samples")
    curves_pdf = regimes.assign_regimes(fees_df, warehouse).toPandas()
    points = np.log(curves_pdf[list(FEE_TIERS)].to_numpy()).repeat(
        curves_pdf.samples, axis=0
    )
    labels = curves_pdf.regime.to_numpy().repeat(curves_pdf.samples) - 1
    centroids = np.array([points[labels == regime].mean(axis=0) for regime in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert len(points) == sum(
        all((fee or 0) > 0 for fee in row[3:]) for row in collect_rows(fees_df)
    )
    assert np.all(np.diff(centroids[:, 0]) > 0)
    assert (squared_distances.argmin(axis=1) == labels).mean() > 0.98
    if folder == "sample_dir":
        assert ((points - centroids[labels]) ** 2).sum() < 0.25 * (
            (points - points.mean(0)) ** 2
        ).sum()

    stored_df = spark.table(f"{warehouse.namespace}.fee_regimes").drop("cluster")
    cluster_sizes = np.bincount(labels).tolist()
    assert_same_rows(
        stored_df, [(n + 1, cluster_sizes[n], *centroids[n].tolist()) for n in range(4)]
    )


@pytest.mark.parametrize("curves", [1, 3, 4, 5])
def test_regime_count_matches_distinct_curves_up_to_limit(spark, warehouse, curves):
    rows = [make_fee_sample(at(0), 10**power) for power in range(curves)] + [
        make_fee_sample(at(0), 1)
    ] * 99
    assignments_df = regimes.assign_regimes(
        make_dataframe(spark, "fee_samples", rows), warehouse
    )
    regime_ids = [row.regime for row in assignments_df.orderBy("fastest_fee").collect()]
    assert regime_ids == sorted(regime_ids) and set(regime_ids) == set(
        range(1, min(curves, 4) + 1)
    )


def test_injected_price_shock_has_highest_anomaly_score(spark, warehouse, sample_dir):
    prices_df, tips_df, fees_df = load_samples(spark, sample_dir).values()
    shock_time = at(days=-2, hours=15)
    is_after_shock = col("event_time") >= clock.timestamp_ntz_literal(shock_time)
    shocked_price = when(is_after_shock, shiftright("usd_price", 4)).otherwise(
        col("usd_price")
    )
    scores_df = anomalies.score_hourly_anomalies(
        prices_df.withColumn("usd_price", shocked_price), tips_df, fees_df, warehouse
    )
    top_row = scores_df.orderBy(desc("anomaly_score")).first()
    assert (top_row.hour_start, top_row.main_factor, top_row.is_anomaly) == (
        shock_time,
        "price_change",
        True,
    )
    assert 3 < scores_df.agg(median("anomaly_score")).first()[0] < 6


def test_single_price_outlier_is_not_flagged_and_feed_gap_is_reported(
    spark, warehouse, sample_dir
):
    prices_df, tips_df, fees_df = load_samples(spark, sample_dir).values()
    baseline_df = anomalies.score_hourly_anomalies(
        prices_df, tips_df, fees_df, warehouse
    ).where("observed_features = 5")
    outlier_hour, gap_hour = (
        row.hour_start for row in baseline_df.orderBy("anomaly_score").take(2)
    )
    outlier_df = make_dataframe(
        spark, "price_samples", [sample("price", outlier_hour, 2**31 - 1)]
    )
    fees_with_gap_df = fees_df.where(col("event_hour") != to_hour_key(gap_hour))
    scores = anomalies.score_hourly_anomalies(
        prices_df.union(outlier_df), tips_df, fees_with_gap_df, warehouse
    ).collect()
    scores_by_hour = {row.hour_start: row for row in scores}
    assert not scores_by_hour[outlier_hour].is_anomaly
    assert (
        scores_by_hour[gap_hour].observed_features,
        scores_by_hour[gap_hour].fee_level,
    ) == (3, None)


@PARAMETRIZE_DATA_DIRS
def test_anomaly_scores_are_squared_mahalanobis_distances_from_trimmed_gaussian(
    spark, request, folder
):
    hourly_pdf = anomalies.market_anomaly_scores(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    features = hourly_pdf[list(anomalies.FEATURES)].to_numpy(dtype=float)
    is_observed = ~np.isnan(features)
    is_inlier = np.full(len(hourly_pdf), True)
    while True:
        deviations = np.nan_to_num(features - np.nanmean(features[is_inlier], axis=0))
        scaled = deviations[is_inlier] / np.sqrt(is_observed[is_inlier].sum(axis=0))
        covariance = scaled.T @ scaled + anomalies.MIN_VARIANCE * np.eye(5)
        scores = [
            x[mask] @ np.linalg.solve(covariance[mask][:, mask], x[mask])
            for x, mask in zip(deviations, is_observed)
        ]
        is_outlier = scores > np.take(
            anomalies.ANOMALY_THRESHOLDS, is_observed.sum(axis=1)
        )
        if not (is_inlier & is_outlier).any():
            break
        is_inlier &= ~is_outlier
    assert hourly_pdf.hour_start.is_unique and list(hourly_pdf.is_anomaly) == list(
        is_outlier
    )
    assert hourly_pdf.anomaly_score.to_numpy() == pytest.approx(scores, rel=1e-6)
