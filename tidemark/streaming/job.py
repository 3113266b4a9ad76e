"""Shared streaming job utilities: checkpointed startup and exactly-once writes."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.functions import clock
from tidemark.session import cached, temporary_settings
from tidemark.sources.keyed import KeyedTable

# Trigger interval: how often a long-running job writes and checkpoints a micro-batch.
CHECKPOINT_INTERVAL = "10 seconds"

# For state that grows with the data: keep it on disk and checkpoint only what changed.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# A query copies the session config at startup, so jobs must not start concurrently.
_QUERY_START_LOCK = Lock()


def build_stream_writer(
    df: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    """Build a checkpointed writer triggered every ``interval``, or by ``availableNow`` if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return df.writeStream.option("checkpointLocation", str(checkpoint)).trigger(
        **trigger
    )


def await_termination(query: StreamingQuery) -> StreamingQuery:
    """Wait for the query to terminate, stopping it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query


@dataclass(frozen=True)
class StreamJob:
    """A stream (``rows``) with a micro-batch writer (``store``) and an output reader (``result``).

    Spark retries interrupted batches. ``store`` receives the cached batch and a commit ID that is
    stable across retries, and passes the ID to the tables to make the write idempotent. It must
    start by aggregating the whole batch, because state is only committed on full evaluation.
    """

    rows: DataFrame
    store: Callable[[DataFrame, str], None]
    result: Callable[[], DataFrame]
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(
        self, checkpoint: str, interval: str | None = CHECKPOINT_INTERVAL
    ) -> StreamingQuery:
        """Start or resume the job in the background; see :func:`build_stream_writer`.

        Uses one state partition per core unless the session sets ``spark.sql.shuffle.partitions``.
        """
        spark = self.rows.sparkSession
        num_partitions = spark.conf.get(
            _SHUFFLE_PARTITIONS_KEY, str(spark.sparkContext.defaultParallelism)
        )
        writer = build_stream_writer(self.rows, checkpoint, interval).outputMode(
            self.output_mode
        )
        settings = {_SHUFFLE_PARTITIONS_KEY: num_partitions, **self.settings}
        with _QUERY_START_LOCK, temporary_settings(spark, settings):
            return writer.foreachBatch(self._store_batch).start()

    def catch_up(self, checkpoint: str) -> StreamingQuery:
        """Process all data that has arrived since the checkpoint, then stop."""
        return await_termination(self.start(checkpoint, interval=None))

    def run(self, checkpoint: str, follow: bool = False) -> DataFrame:
        """Process available data, or run until stopped if ``follow`` is set; return the result."""
        await_termination(
            self.start(checkpoint, CHECKPOINT_INTERVAL if follow else None)
        )
        return self.result()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at 0 with a new checkpoint. Including the query ID, which is stored in
        # the checkpoint, keeps those batches from being mistaken for retries.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # This coalesce merges no partitions. It hides the batch's sort order, which Spark 4.1 fails
        # to propagate to the cache when the ordering references a source column.
        with cached(batch_df.coalesce(2**31 - 1)) as cached_df:
            self.store(cached_df, f"{query_id}-{batch_id}")


def earliest(batch_df: DataFrame, time_col: str) -> Column | None:
    """Return the minimum ``time_col`` as a literal for scan pruning, or None for an empty batch."""
    micros = batch_df.agg(clock.to_micros(F.min(time_col))).first()[0]
    return (
        None if micros is None else clock.period_start(lit(micros), clock.MICROSECOND)
    )


def build_upsert_job(
    aggregated_df: DataFrame,
    table: KeyedTable,
    settings: Mapping[str, str] | None = None,
) -> StreamJob:
    """Build a job that upserts only the rows of a streaming aggregate that each batch updates."""

    def upsert_batch(batch_df: DataFrame, commit_id: str) -> None:
        if batch_df.count():
            table.upsert(batch_df, commit_id)

    return StreamJob(aggregated_df, upsert_batch, table.read, "update", settings or {})
