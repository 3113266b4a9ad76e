"""Data quality checks for the chain tip feed.

Height and hash are fetched in separate requests from nodes that may lag or follow a fork, so a
stored pair can refer to two different blocks.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    length,
    regexp_extract,
    translate,
    trim,
    when,
)

from tidemark.functions import clock
from tidemark.functions.samples import is_block_hash, is_usable
from tidemark.operators.components import connected_components
from tidemark.operators.folds import max_fold
from tidemark.operators.layout import skew_aware_join
from tidemark.operators.sliding import with_sliding_aggregates
from tidemark.sources.datasets import load
from tidemark.sources.scratch import materialize


def find_hash_conflicts(tips: DataFrame) -> DataFrame:
    """Find heights reported with multiple hashes and hashes reported at multiple heights."""
    subject_columns = {
        "height": col("block_height").cast("string"),
        "hash": col("block_hash"),
    }
    return (
        _aggregate_height_hash_pairs(tips)
        .withColumns(subject_columns)
        .unpivot(
            ["samples", "first_seen", "last_seen"],
            list(subject_columns),
            "kind",
            "subject",
        )
        .groupBy("kind", "subject")
        .agg(
            count("*").alias("partners"),
            F.sum("samples").alias("samples"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .filter(col("partners") > 1)
    )


def find_conflict_clusters(tips: DataFrame) -> DataFrame:
    """Assign each height to a connected component of heights linked by shared hashes.

    Heights that share a hash are linked to the minimum height (the anchor) rather than pairwise.
    Each hash is counted only at its anchor, so it counts once per cluster.
    """
    pairs = _aggregate_height_hash_pairs(tips).select("block_height", "block_hash")
    anchors = pairs.groupBy("block_hash").agg(F.min("block_height").alias("anchor"))
    edges = materialize(
        skew_aware_join(pairs, anchors, ["block_hash"]).drop("block_hash")
    )
    components = connected_components(edges, "block_height", "anchor").toDF(
        "block_height", "least"
    )

    heights = (
        edges.groupBy("block_height")
        .agg(count_if(col("block_height") == col("anchor")).alias("anchored"))
        .join(components, "block_height", "left")
        .withColumn("cluster_height", coalesce("least", "block_height"))
    )
    cluster_sizes = heights.groupBy("cluster_height").agg(
        count("*").alias("cluster_heights"), F.sum("anchored").alias("cluster_hashes")
    )
    return skew_aware_join(
        heights.select("block_height", "cluster_height"),
        cluster_sizes,
        ["cluster_height"],
    )


def regressions(tips: DataFrame, memory: timedelta = clock.HOUR) -> DataFrame:
    """Return samples whose height is below the maximum within the lookback window ``memory``."""
    samples = tips.filter(is_usable("block_height")).select(
        "event_time", "block_height"
    )
    windows = {"recent_top": (max_fold("block_height"), memory)}
    depth = col("recent_top") - col("block_height")
    return (
        with_sliding_aggregates(samples, windows, include_own_time=False)
        .filter(depth > 0)
        .withColumnRenamed("copies", "samples")
        .select(
            "event_time", "block_height", "recent_top", depth.alias("depth"), "samples"
        )
    )


def profile_hash_formats(tips: DataFrame) -> DataFrame:
    """Profile hashes by format (missing, valid, repairable, invalid) and leading zero count."""
    raw_hash = col("block_hash")
    normalized = translate(trim(raw_hash), "ABCDEF", "abcdef")
    hash_format = (
        when(isnull(raw_hash) | raw_hash.isin("", "null"), "missing")
        .when(is_block_hash(raw_hash), "valid")
        .when(is_block_hash(normalized), "repairable")
        .otherwise("invalid")
    )
    zero_count = when(
        is_block_hash(normalized), length(regexp_extract(normalized, "^0*", 0))
    )
    return (
        tips.groupBy(raw_hash)
        .count()
        .groupBy(hash_format.alias("hash_form"), zero_count.alias("leading_zeros"))
        .agg(
            F.sum("count").alias("samples"),
            count(raw_hash).alias("hashes"),
            F.max(length(raw_hash)).alias("max_length"),
        )
    )


def _aggregate_height_hash_pairs(tips: DataFrame) -> DataFrame:
    return (
        tips.filter(is_usable("block_height"))
        .groupBy("block_height", "block_hash")
        .agg(
            count("*").alias("samples"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
        .filter(is_block_hash("block_hash"))
    )


def tip_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the one-to-one mapping between block heights and hashes."""
    return find_hash_conflicts(load(spark, data_dir, "tip_samples"))


def tip_conflict_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group heights that are connected by shared hashes and must be corrected together."""
    return find_conflict_clusters(load(spark, data_dir, "tip_samples"))


def tip_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report samples with a stale block height and how many blocks behind they were."""
    return regressions(load(spark, data_dir, "tip_samples"))


def hash_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored hashes by validity and by leading zeros, an indicator of proof of work."""
    return profile_hash_formats(load(spark, data_dir, "tip_samples"))
