"""Per-sample sliding time window aggregates, computed in linear time.

Spark re-aggregates a ``rangeBetween`` frame for each row, which is quadratic for a burst of
samples. This module builds each window from three running aggregates instead::

    five-minute window for the sample at 12:05:20

    12:00:20 ... 12:01:00 | 12:01 | 12:02 | 12:03 | 12:04 | 12:05:00 ... 12:05:20
    first chunk suffix      full interior chunks            current chunk prefix

A chunk spans one minute, or less on a large cluster. A window partition holds one chunk of distinct
samples, or the chunk aggregates for one window width.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lit, struct

from tidemark.functions import clock
from tidemark.functions.numbers import floor_div
from tidemark.operators.copies import count_occurrences
from tidemark.operators.folds import Fold
from tidemark.operators.layout import union_by_name, choose_time_grain


def with_sliding_aggregates(
    samples: DataFrame,
    windows: Mapping[str, tuple[Fold, timedelta]],
    *,
    time_col: str = "event_time",
    ahead: bool = False,
    include_own_time: bool = True,
) -> DataFrame:
    """Deduplicate samples, adding a ``copies`` count and an aggregate per ``(fold, width)``.

    Each window extends backward from the row's timestamp by its width, or forward if ``ahead`` is
    set. The far bound is always inclusive. Widths must be positive whole minutes.
    """
    if any(
        width < clock.MINUTE or width % clock.MINUTE for _, width in windows.values()
    ):
        raise ValueError("window widths must be whole, positive numbers of minutes")
    folds = {name: fold for name, (fold, _) in windows.items()}
    grain = choose_time_grain(samples)
    chunk_size = grain // clock.MICROSECOND
    chunk_counts = {name: width // grain for name, (_, width) in windows.items()}
    position = -clock.to_micros(time_col) if ahead else clock.to_micros(time_col)
    chunk_id = floor_div("_position", chunk_size)

    value_exprs = {"_position": position}
    for name, fold in folds.items():
        value_exprs[name] = (
            fold.value if fold.ignores_repeats else fold.value * col("copies")
        )
    points_df = history_df = count_occurrences(samples, *samples.columns).withColumns(
        value_exprs
    )
    if all(fold.ignores_repeats for fold in folds.values()):
        # Later chunks only need the last occurrence of each value in a chunk.
        last_position = F.max("_position").alias("_position")
        history_df = (
            samples.withColumns(value_exprs)
            .groupBy(chunk_id, *folds)
            .agg(last_position)
        )

    reach = {name: num_chunks * chunk_size for name, num_chunks in chunk_counts.items()}
    result_df = _aggregate_boundary_chunks(
        points_df,
        history_df,
        folds,
        reach,
        chunk_size,
        near_end=include_own_time,
        far_end=True,
    )
    for num_chunks in sorted(set(chunk_counts.values())):
        same_width_folds = {
            name: fold
            for name, fold in folds.items()
            if chunk_counts[name] == num_chunks
        }
        result_df = _aggregate_interior_chunks(
            result_df, history_df, same_width_folds, chunk_id, num_chunks
        )
    return result_df.select(*samples.columns, "copies", *folds)


def _aggregate_interior_chunks(
    df: DataFrame,
    history_df: DataFrame,
    folds: Mapping[str, Fold],
    chunk_id: Column,
    num_chunks: int,
) -> DataFrame:
    """Merge in the aggregates of the full chunks inside each window.

    Applies the boundary aggregation to per-chunk totals, using the window width as the chunk size.
    """
    totals_df = history_df.groupBy(chunk_id.alias("_position")).agg(
        *(fold.aggregate(name).alias(name) for name, fold in folds.items())
    )
    reach = dict.fromkeys(folds, num_chunks)
    interior_df = _aggregate_boundary_chunks(
        totals_df, totals_df, folds, reach, num_chunks, near_end=False, far_end=False
    )
    by_chunk_df = interior_df.select(
        col("_position").alias("_chunk"), struct(*folds).alias("_inner")
    )
    merged_exprs = {
        name: fold.combine(col(name), col("_inner")[name])
        for name, fold in folds.items()
    }
    return (
        df.join(by_chunk_df, "_chunk", "left").withColumns(merged_exprs).drop("_inner")
    )


def _aggregate_boundary_chunks(
    points_df: DataFrame,
    history_df: DataFrame,
    folds: Mapping[str, Fold],
    reach: Mapping[str, int],
    chunk_size: int,
    *,
    near_end: bool,
    far_end: bool,
) -> DataFrame:
    """Aggregate the parts of each point's window that fall in its first and last chunk.

    Rows of ``history_df`` are shifted to the position where they leave the window. Each ``reach``
    is a multiple of the chunk size, so a window's first chunk corresponds to the shifted rows that
    follow the point in its own chunk. ``near_end`` and ``far_end`` control whether the bounds are
    inclusive.
    """

    def build_shifted_row(offset: int) -> Column:
        value_exprs = [
            (col(name) if reach[name] == offset else lit(None)).alias(f"_echo_{name}")
            for name in folds
        ]
        return struct((col("_position") + offset).alias("_position"), *value_exprs)

    shifted_df = history_df.select(
        inline(array(*map(build_shifted_row, sorted(set(reach.values())))))
    )
    chunk_window = Window.partitionBy("_chunk")
    start = Window.unboundedPreceding
    prefix_window = chunk_window.orderBy("_position").rangeBetween(
        start, 0 if near_end else -1
    )
    suffix_window = chunk_window.orderBy(desc("_position")).rangeBetween(
        start, 0 if far_end else -1
    )
    boundary_exprs = {
        name: fold.combine(
            fold.aggregate(f"_echo_{name}").over(suffix_window),
            fold.aggregate(name).over(prefix_window),
        )
        for name, fold in folds.items()
    }
    return (
        union_by_name([points_df.withColumn("_is_point", lit(True)), shifted_df])
        .withColumn("_chunk", floor_div("_position", chunk_size))
        .withColumns(boundary_exprs)
        .filter("_is_point")
    )
