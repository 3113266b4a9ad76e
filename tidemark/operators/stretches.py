"""Aggregates of a dense event series over intervals defined by sparse boundary timestamps."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when, zeroifnull

from tidemark.functions import clock
from tidemark.operators.folds import Fold, max_fold, total
from tidemark.operators.layout import skew_aware_join, union_by_name
from tidemark.operators.running import with_running_aggregates

AdditiveAggregates = Mapping[str, Column]


def with_prefix_sums(
    boundaries: DataFrame,
    events: DataFrame,
    aggregates: AdditiveAggregates,
    time_col: str = "event_time",
) -> DataFrame:
    """Add the additive ``aggregates`` over all events strictly before each boundary's timestamp.

    The total between two boundaries is the difference of their prefix sums, which avoids a range
    join no matter how many intervals contain an event.
    """
    timeline_df = _interleave_boundaries_and_events(
        boundaries,
        events,
        aggregates,
        time_col,
        {f"_{name}": total(name) for name in aggregates},
    )
    prefix_sums = [zeroifnull(f"_{name}").alias(name) for name in aggregates]
    return timeline_df.filter(isnull("_is_event")).select(
        *boundaries.columns, *prefix_sums
    )


def aggregate_between_boundaries(
    boundaries: DataFrame,
    label_col: str,
    events: DataFrame,
    aggregates: AdditiveAggregates,
    time_col: str = "event_time",
) -> DataFrame:
    """Compute the additive ``aggregates`` per label over the events from its boundary to the next.

    If boundaries share a timestamp, events are assigned to the greatest label. Labels with no
    events are omitted.
    """
    boundary = when(isnull("_is_event"), struct(time_col, label_col))
    return (
        _interleave_boundaries_and_events(
            boundaries, events, aggregates, time_col, {"_latest": max_fold(boundary)}
        )
        .filter(col("_is_event") & isnotnull("_latest"))
        .groupBy(col("_latest")[label_col].alias(label_col))
        .agg(*(F.sum(name).alias(name) for name in aggregates))
    )


def _interleave_boundaries_and_events(
    boundaries: DataFrame,
    events: DataFrame,
    aggregates: AdditiveAggregates,
    time_col: str,
    before: Mapping[str, Fold],
) -> DataFrame:
    """Union boundaries with pre-aggregated events and add running aggregates in time order.

    A boundary sorts before events with the same timestamp. Event times are rounded down to the
    start of their minute, or to the minute's last boundary, where doing so crosses no boundary.
    This leaves only a few rows per minute to shuffle.
    """
    minute = clock.period(time_col, clock.MINUTE).alias("_minute")
    minute_bounds_df = boundaries.groupBy(minute).agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    )
    rounded_time = (
        when(col(time_col) >= col("_last"), col("_last"))
        .when(col(time_col) >= col("_first"), col(time_col))
        .otherwise(clock.period_start("_minute", clock.MINUTE))
    )
    event_totals_df = (
        skew_aware_join(
            events.select("*", minute), minute_bounds_df, ["_minute"], "left"
        )
        .groupBy(rounded_time.alias(time_col))
        .agg(
            *(expr.alias(name) for name, expr in aggregates.items()),
            lit(True).alias("_is_event"),
        )
    )
    return with_running_aggregates(
        union_by_name([boundaries, event_totals_df]),
        chunks=[
            clock.period(time_col, 7 * clock.DAY),
            clock.period(time_col, clock.SLOT),
        ],
        order=[time_col, "_is_event"],
        before=before,
    )
