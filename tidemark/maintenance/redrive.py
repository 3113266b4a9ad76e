"""Redrive quarantined messages with a missing or invalid timestamp using the broker append time.

Each retry is first recorded in a ledger with its outcome, parsed row and run number. The recovered
rows are then appended idempotently, keyed by that run number. A rerun completes the latest run
before starting the next, so no row is lost or duplicated. The quarantine table is never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when, zeroifnull
from pyspark.sql.types import StructField, StructType

from tidemark.feeds import FEEDS, get_feed_columns
from tidemark.functions import clock
from tidemark.ingest.backfill import open_quarantine_table
from tidemark.ingest.messages import ROUTED, classify_messages
from tidemark.sources import scratch
from tidemark.sources.datasets import dataset_path
from tidemark.sources.warehouse import Warehouse, append_all_idempotent
from tidemark.streaming.fanout import run_fanout

RETRYABLE_REASONS = ("missing_timestamp", "time_out_of_range")


class QuarantineRedrive:
    """Retries a warehouse's quarantined records and tracks the attempts in a ledger table."""

    def __init__(self, warehouse: Warehouse):
        self.tables = warehouse.set_up()
        self.quarantine = open_quarantine_table(warehouse)
        outcome_fields = StructType.fromDDL(
            "run bigint, record_id bigint, open_reason string"
        )
        feed_fields = [
            StructField(field.name, field.dataType)
            for field in self.tables.read().schema
        ]
        self.ledger = warehouse.table(
            "quarantine_retries", StructType([*outcome_fields, *feed_fields])
        )

    def retry(self) -> None:
        """Revalidate the quarantined records that have not been retried and append the valid ones."""
        last_run = self.ledger.read().agg(zeroifnull(F.max("run"))).first()[0]
        self._store_recovered(last_run)
        retryable = self._quarantined().filter(
            col("first_reason").isin(*RETRYABLE_REASONS)
        )
        pending = retryable.join(self.ledger.read(), "record_id", "left_anti")
        classified = classify_messages(
            pending, sent_ms=clock.period("append_time", clock.MILLISECOND)
        )
        is_routed = col("verdict") == ROUTED
        self.ledger.append(
            classified.select(
                lit(last_run + 1).alias("run"),
                "record_id",
                when(~is_routed, coalesce("reason", "first_reason")).alias(
                    "open_reason"
                ),
                *(
                    when(is_routed, col(name)).alias(name)
                    for name in get_feed_columns(FEEDS)
                ),
            )
        )
        self._store_recovered(last_run + 1)

    def report(self) -> DataFrame:
        """Return each quarantined record's original reason, unresolved reason and recovered row."""
        joined = self._quarantined().join(self.ledger.read(), "record_id", "left")
        open_reason = when(isnull("run"), col("first_reason")).otherwise(
            col("open_reason")
        )
        return joined.select(
            "record_id",
            "first_reason",
            open_reason.alias("open_reason"),
            *get_feed_columns(FEEDS),
        )

    def _quarantined(self) -> DataFrame:
        """Read the quarantine table, deduplicating records quarantined by multiple loads."""
        records = self.quarantine.read().dropDuplicates(["record_id", "reason"])
        return records.withColumnRenamed("reason", "first_reason")

    def _store_recovered(self, run: int) -> None:
        recovered = self.ledger.read().filter(
            (col("run") == run) & isnull("open_reason")
        )
        tags = {tag for (tag,) in recovered.select("source").distinct().collect()}
        append_all_idempotent(self.tables.route(recovered, tags), f"redrive-{run}")


def quarantine_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, retry quarantined records with broker timestamps, and report the results."""
    warehouse = Warehouse.for_trial(spark)
    checkpoint = scratch.new_scratch_path(spark, "checkpoint")
    run_fanout(dataset_path(data_dir, "topic_records"), warehouse, checkpoint)
    redrive = QuarantineRedrive(warehouse)
    redrive.retry()
    return redrive.report()
