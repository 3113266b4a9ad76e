"""Fee table retention: roll up expired samples into hourly summaries, then delete them."""

from datetime import datetime
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidemark.feeds import FEES
from tidemark.functions import clock
from tidemark.functions.samples import is_usable
from tidemark.operators.layout import union_by_name
from tidemark.sources.datasets import load
from tidemark.sources.tables import DAY_COLUMN, REBUILD, Table
from tidemark.sources.versions import generate_commit_name
from tidemark.sources.warehouse import DAILY_LAYOUT, Warehouse

SUMMARY_SCHEMA = StructType(
    [
        StructField("event_hour", IntegerType(), nullable=False),
        StructField("samples", LongType(), nullable=False),
        StructField("fee_count", LongType(), nullable=False),
        StructField("fee_sum", LongType()),
        StructField("fee_max", IntegerType()),
        StructField("deleted_by", StringType(), nullable=False),
    ]
)
_METRIC_COLUMNS = ["samples", "fee_count", "fee_sum", "fee_max"]


class FeeRetention:
    """Applies retention to a fee table and maintains hourly summaries of the deleted samples.

    Each summary references the commit that deletes its samples and is valid only while that commit
    is in the fee table's lineage. A run interrupted between the two writes therefore has no effect,
    and rebuilding the fee table from its source invalidates all earlier summaries.
    """

    def __init__(self, samples: Table, warehouse: Warehouse):
        self.samples = samples
        self._folds = warehouse.table(f"{samples.short_name}_hourly", SUMMARY_SCHEMA)

    def enforce(self, cutoff: datetime) -> None:
        """Summarise the samples before ``cutoff``, then delete them from the fee table.

        If the table is partitioned, only the partition containing the cutoff is rewritten.
        """
        snapshot = self.samples.snapshot()
        commit = generate_commit_name("retention")
        is_expired = col("event_time") < clock.timestamp_ntz_literal(cutoff)
        if self.samples.layout.partition == DAY_COLUMN:
            is_expired &= col(DAY_COLUMN) <= cutoff.date()
        hourly = _aggregate_by_hour(
            _to_metric_rows(self.samples.read().filter(is_expired))
        )
        self._folds.append(hourly.withColumn("deleted_by", lit(commit)))
        self.samples.delete(is_expired, commit, unchanged_since=snapshot)

    def summaries(self) -> DataFrame:
        """Return one row per hour, merging summaries that late samples split across runs."""
        commits = (
            version.commit for version in reversed(self.samples.versions.finished())
        )
        active_commits = list(takewhile(lambda commit: commit != REBUILD, commits))
        return _aggregate_by_hour(
            self._folds.read().filter(col("deleted_by").isin(active_commits))
        )

    def history(self) -> DataFrame:
        """Return the union of summaries (grain ``hour``) and retained samples (grain ``raw``)."""
        hourly = self.summaries().withColumn("grain", lit("hour"))
        raw = _to_metric_rows(self.samples.read()).withColumn("grain", lit("raw"))
        return union_by_name([hourly, raw]).select(
            "grain", "event_hour", "event_time", *_METRIC_COLUMNS
        )


def _to_metric_rows(samples: DataFrame) -> DataFrame:
    fee = when(is_usable("fastest_fee"), col("fastest_fee"))
    return samples.select(
        "event_hour",
        "event_time",
        lit(1).cast("bigint").alias("samples"),
        isnotnull(fee).cast("bigint").alias("fee_count"),
        fee.cast("bigint").alias("fee_sum"),
        fee.alias("fee_max"),
    )


def _aggregate_by_hour(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("event_hour").agg(
        F.sum("samples").alias("samples"),
        F.sum("fee_count").alias("fee_count"),
        F.sum("fee_sum").alias("fee_sum"),
        F.max("fee_max").alias("fee_max"),
    )


def retention_downsample(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = datetime(2024, 3, 9)
) -> DataFrame:
    """Downsample rows before ``cutoff`` to hourly summaries in a copy of the fee table."""
    warehouse = Warehouse.for_trial(spark, layout=DAILY_LAYOUT)
    fee_table = warehouse.feed_table(FEES)
    fee_table.append(load(spark, data_dir, "fee_samples"))
    retention = FeeRetention(fee_table, warehouse)
    retention.enforce(cutoff)
    return retention.history()
