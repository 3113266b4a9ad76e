"""Fee alerts with hysteresis: raised at one threshold and cleared only at a lower one."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from tidemark.feeds import FEES
from tidemark.functions import clock
from tidemark.functions.numbers import floor_div
from tidemark.functions.samples import is_usable
from tidemark.ingest.messages import routed
from tidemark.operators.folds import max_fold
from tidemark.operators.layout import build_key_filter
from tidemark.operators.running import with_running_aggregates
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming.job import StreamJob, earliest
from tidemark.streaming.rehearsal import replay_dataset

RAISED, CLEARED = "raised", "cleared"
RECORDS_PER_CHUNK = 16_384


def fee_alerts(
    records: DataFrame, warehouse: Warehouse, raise_at: int = 50, clear_at: int = 35
) -> StreamJob:
    """Build a job that appends a row whenever a poller's alert is raised or cleared, in log order.

    A fee between the thresholds has no effect; any other fee sets the state regardless of its
    previous value. A state change is therefore a signal that differs from the preceding one. This
    needs no sequential scan per poller, so a high-volume poller is spread across many tasks.

    A poller's state is its latest stored change. Signals are also persisted, so an out-of-order
    batch can recompute the changes from its earliest record onward.
    """
    if clear_at >= raise_at:
        raise ValueError("an alert must clear at a lower fee than it is raised at")
    fee = col("fastest_fee")
    signal = when(fee >= raise_at, RAISED).when(
        is_usable(fee) & (fee <= clear_at), CLEARED
    )
    record_cols = ["record_id", "poller_id", "append_time"]
    signals_df = routed(records, [FEES]).select(
        *record_cols, fee, signal.alias("alert")
    )
    signals_table = warehouse.table("fee_signals", signals_df.schema)
    alerts_table = warehouse.keyed_table("fee_alerts", signals_df.schema, ["record_id"])

    def write_batch(batch_df: DataFrame, commit: str) -> None:
        if (min_append_time := earliest(batch_df, "append_time")) is None:
            return
        signals_table.append_once(batch_df, commit)
        poller_filter = build_key_filter(batch_df, "poller_id")
        needs_recompute = col("append_time") >= min_append_time
        existing_df = alerts_table.before(commit, poller_filter)
        latest_state = F.max(_log_order_key())["alert"].alias("state")
        states_df = (
            existing_df.filter(~needs_recompute).groupBy("poller_id").agg(latest_state)
        )
        changes_df = _filter_state_changes(
            poller_filter(signals_table.read().filter(needs_recompute)), states_df
        )
        alerts_table.revise(existing_df.filter(needs_recompute), changes_df, commit)

    return StreamJob(
        signals_df.filter(isnotnull("alert")), write_batch, alerts_table.read
    )


def _filter_state_changes(signals_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Keep signals that differ from the previous one or, if there is none, the stored state."""
    # Bucket by record ID range so that even a burst with a single append time is split up.
    record_bucket = struct("append_time", floor_div("record_id", RECORDS_PER_CHUNK))
    with_previous_df = with_running_aggregates(
        signals_df,
        keys=["poller_id"],
        chunks=[clock.period("append_time", clock.MINUTE), record_bucket],
        order=["append_time", "record_id"],
        before={"previous": max_fold(_log_order_key())},
    )
    candidates_df = with_previous_df.filter(
        ~col("alert").eqNullSafe(col("previous.alert"))
    )
    return candidates_df.join(states_df, "poller_id", "left").filter(
        col("alert") != coalesce("previous.alert", "state", lit(CLEARED))
    )


def _log_order_key() -> Column:
    return struct("append_time", "record_id", "alert")


def stream_fee_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the dataset and return fee alert changes, using hysteresis to prevent flapping."""
    return replay_dataset(fee_alerts, spark, data_dir)
