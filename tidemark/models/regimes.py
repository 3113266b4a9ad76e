"""Identify fee regimes by k-means clustering on the logs of the five fee tiers."""

import warnings

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, row_number

from tidemark.feeds import FEE_TIERS
from tidemark.functions.samples import all_valid
from tidemark.models.training import feature_array, with_feature_vectors
from tidemark.session import run_concurrently
from tidemark.sources.datasets import load
from tidemark.sources.scratch import materialize
from tidemark.sources.warehouse import Warehouse

# Outliers can trap k-means in a local optimum, so try several initialisations and keep the best.
INIT_MODES = ("k-means||", "random", "random")
MAX_ITERATIONS = 300

# A fit has converged when no centroid moves further than this, equivalent to a 0.2% fee change.
TOLERANCE = 2e-3


def assign_regimes(
    fees: DataFrame, warehouse: Warehouse, num_regimes: int = 4
) -> DataFrame:
    """Assign each distinct fee curve to a regime, numbered from 1 by ascending fastest fee.

    Curves are weighted by sample count, which is equivalent to clustering the raw samples. Regime
    centroids and sizes are saved to the ``fee_regimes`` table.
    """
    curves = materialize(
        fees.filter(all_valid(FEE_TIERS))
        .groupBy(*FEE_TIERS)
        .agg(count("*").alias("samples"))
    )
    clustered = _cluster_curves(curves, num_regimes)
    weight = col("samples")
    log_means = {
        f"log_{tier}": F.sum(log(tier) * weight) / F.sum(weight) for tier in FEE_TIERS
    }
    centroids = (
        clustered.groupBy("cluster")
        .agg(
            F.sum("samples").alias("samples"),
            *(mean.alias(n) for n, mean in log_means.items()),
        )
        .select(row_number().over(Window.orderBy(*log_means)).alias("regime"), "*")
    )
    regime_lookup = (
        warehouse.save("fee_regimes", centroids).read().select("cluster", "regime")
    )
    return clustered.join(regime_lookup, "cluster").select(
        *FEE_TIERS, "samples", "regime"
    )


def _cluster_curves(curves: DataFrame, num_clusters: int) -> DataFrame:
    if curves.count() <= num_clusters:
        return curves.withColumn(
            "cluster", row_number().over(Window.orderBy(*FEE_TIERS))
        )
    points = with_feature_vectors(
        curves.select("*", feature_array([log(tier) for tier in FEE_TIERS]))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters,
            initMode=INIT_MODES[seed],
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
            weightCol="samples",
            predictionCol="cluster",
        ).fit(points)

    def score_model(model: KMeansModel) -> tuple[int, float]:
        return (
            sum(size > 0 for size in model.summary.clusterSizes),
            -model.summary.trainingCost,
        )

    best = max(
        run_concurrently(curves.sparkSession, fit, range(len(INIT_MODES))),
        key=score_model,
    )
    if best.summary.numIter >= MAX_ITERATIONS:
        warnings.warn(
            f"the regimes had not settled in {MAX_ITERATIONS} iterations", stacklevel=2
        )
    return best.transform(points)


def fee_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster fee curves into four market regimes, ordered from low to high congestion."""
    return assign_regimes(
        load(spark, data_dir, "fee_samples"), Warehouse.for_trial(spark)
    )
