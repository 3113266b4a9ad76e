"""Partitioning, pruning and join helpers that affect execution without changing results."""

from collections.abc import Callable, Iterable, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tidemark.functions import clock

MAX_PUSHED_VALUES = 2_000


def ensure_min_parallelism(
    rows: DataFrame, *, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition the input only if it has too few partitions to keep the cluster busy.

    A stream has no partition count, so pass a batch ``scan`` of the same files to measure instead.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = (rows if scan is None else scan).rdd.getNumPartitions()
    return (
        rows.repartition(parallelism) if 0 < 2 * num_partitions <= parallelism else rows
    )


def choose_time_grain(rows: DataFrame) -> timedelta:
    """Return the coarsest grain that splits an hour into at least one chunk per shuffle partition.

    Every candidate grain divides a minute evenly. The minimum is one second, which holds at most
    1,000 distinct message timestamps.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grains = (seconds * clock.SECOND for seconds in (60, 30, 15, 5, 2))
    return next(
        (grain for grain in grains if clock.HOUR // grain >= num_partitions),
        clock.SECOND,
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def build_key_filter(
    lookup_df: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps the rows whose ``key`` occurs in ``lookup_df``.

    A small key set is pushed down as a predicate, which prunes partitions and Parquet row groups
    before they are read. A large one is applied as a semi join.
    """
    keys_df = lookup_df.select(key).distinct()
    key_values = [row[key] for row in keys_df.take(MAX_PUSHED_VALUES + 1)]
    if len(key_values) > MAX_PUSHED_VALUES:
        return lambda rows: skew_aware_join(rows, keys_df, [key], "left_semi")
    predicate = col(key).isin(key_values)
    return lambda rows: rows.filter(predicate)


def skew_aware_join(
    rows: DataFrame, summary_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a per-key summary in a way that lets Spark split skewed partitions.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    A summary that was just grouped by the join key keeps its partitioning, which prevents this.
    Adding a hash of the key to the join keys forces the summary to be shuffled again.
    """
    key_hash = {"_key_hash": xxhash64(*on)}
    joined_df = rows.withColumns(key_hash).join(
        summary_df.withColumns(key_hash), [*on, *key_hash], how
    )
    added_cols = [
        name for name in joined_df.columns if name not in (*rows.columns, *key_hash)
    ]
    return joined_df.select(*rows.columns, *added_cols)
