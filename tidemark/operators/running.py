"""Running aggregates and lag/lead lookups over a series of any length.

A plain window sorts the entire series in one task. This module uses a parallel prefix scan
instead: each chunk is scanned independently, and one summary row per chunk propagates the result
across chunks. The summaries are scanned recursively in the same way.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    isnotnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    zeroifnull,
)

from tidemark.operators.folds import Fold, total
from tidemark.sources.scratch import materialize


def with_running_aggregates(
    df: DataFrame,
    *,
    chunks: Sequence[Column],
    order: Sequence[str],
    keys: Sequence[str] = (),
    before: Mapping[str, Fold] | None = None,
    after: Mapping[str, Fold] | None = None,
) -> DataFrame:
    """Add a column per fold, aggregating all rows strictly ``before`` or ``after`` the current row.

    Each combination of ``keys`` is a separate series, sorted by ``chunks`` (coarse to fine, such
    as day and minute) and then by ``order``. Keys and chunks must not be null. A window partition
    holds either the rows of one finest-level chunk or one summary per child of a coarser chunk.
    """
    folds = {**(before or {}), **(after or {})}
    chunk_exprs = {f"_chunk{depth}": chunk for depth, chunk in enumerate(chunks)}
    value_exprs = {name: fold.value for name, fold in folds.items()}

    def prefix_scan(
        level_df: DataFrame, partition_cols: list[str], order_cols: Sequence[str]
    ) -> DataFrame:
        window_exprs = {}
        for name, fold in folds.items():
            direction = asc if name in (before or {}) else desc
            window = Window.partitionBy(*partition_cols).orderBy(
                *map(direction, order_cols)
            )
            window_exprs[name] = fold.aggregate(name).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
        within_chunk_df = level_df.withColumns(window_exprs)
        if len(partition_cols) == len(keys):
            return within_chunk_df

        summaries_df = level_df.groupBy(*partition_cols).agg(
            *(fold.aggregate(name).alias(name) for name, fold in folds.items())
        )
        carry_cols = {name: f"_carried_{name}" for name in folds}
        carry_df = prefix_scan(
            summaries_df, partition_cols[:-1], partition_cols[-1:]
        ).withColumnsRenamed(carry_cols)
        merged_exprs = {
            name: fold.combine(col(carry_cols[name]), col(name))
            for name, fold in folds.items()
        }
        joined_df = within_chunk_df.join(carry_df, partition_cols, "left")
        return joined_df.withColumns(merged_exprs).drop(*carry_cols.values())

    # Filter null keys explicitly. Catalyst would otherwise infer this filter for the summaries
    # only and compute the input twice.
    non_null_df = df.filter(reduce(and_, map(isnotnull, keys), lit(True)))
    result_df = prefix_scan(
        non_null_df.withColumns({**chunk_exprs, **value_exprs}),
        [*keys, *chunk_exprs],
        order,
    )
    return result_df.select(*df.columns, *folds)


def with_global_row_number(
    df: DataFrame, order: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based global row number by ``order``, using the sort's range partitions as chunks."""
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_id", monotonically_increasing_id())
    )
    counted_df = with_running_aggregates(
        sorted_df,
        chunks=[shiftright("_id", 33)],
        order=["_id"],
        before={output_col: total(lit(1))},
    )
    return counted_df.withColumn(output_col, zeroifnull(output_col) + 1).drop("_id")
