"""Impute economy fees that were ingested as zero or null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, exp, lit, log, when

from tidemark.feeds import FEE_TIERS
from tidemark.functions.samples import all_valid, is_usable
from tidemark.models.training import feature_array, fit_predict_regression
from tidemark.sources import scratch
from tidemark.sources.datasets import load

OTHER_TIERS = tuple(tier for tier in FEE_TIERS if tier != "economy_fee")

# Hold out whole hours to avoid leakage, because samples within an hour are near-duplicates.
HELD_OUT_HOUR_STEP = 4


def impute_economy_fee(fees: DataFrame, model_path: str) -> DataFrame:
    """Estimate the economy fee where it is missing, and on held-out rows for evaluation.

    The model is quadratic in the logs of the other four tiers. It is trained on the distinct fee
    curves weighted by frequency, which gives the same fit on far fewer rows.
    """
    role = (
        when(~coalesce(is_usable("economy_fee"), lit(False)), "missing")
        .when(col("event_hour") % HELD_OUT_HOUR_STEP == 0, "held_out")
        .otherwise("training")
    )
    samples = fees.filter(all_valid(OTHER_TIERS)).withColumn("row_role", role)
    is_training = col("row_role") == "training"
    features = feature_array(
        [log(tier) ** power for tier in OTHER_TIERS for power in (1, 2)]
    )

    curves = scratch.materialize(
        samples.filter(is_training).groupBy(*FEE_TIERS).count()
    )
    training = curves.select(features, log("economy_fee").alias("label"), "count")
    to_score = samples.filter(~is_training).select("*", features)
    predictions = fit_predict_regression(training, to_score, model_path, weight="count")
    estimated_fee = coalesce(exp("prediction"), "minimum_fee").alias("estimated_fee")
    return predictions.select("row_role", "event_time", *FEE_TIERS, estimated_fee)


def economy_fee_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputed economy fees, along with held-out predictions for evaluation."""
    fees = load(spark, data_dir, "fee_samples")
    return impute_economy_fee(fees, scratch.new_scratch_path(spark, "model"))
