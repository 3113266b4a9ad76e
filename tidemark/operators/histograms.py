"""Exact order statistics from value counts.

Prices, fees and latencies are low-cardinality integers. Counting them before the shuffle leaves
one row per distinct value, so ranking cost depends on cardinality rather than row count.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, isnotnull, lit, when


def with_cumulative_counts(
    counts_df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add ``through`` and ``group_size`` to rows of ``(keys, value, copies)``.

    ``through`` is the cumulative count within the group, including the current row. Null values
    are not counted.
    """
    window = Window.partitionBy(*keys).orderBy(value)
    non_null_count = F.sum(when(isnotnull(value), col("copies")))
    start = Window.unboundedPreceding
    return counts_df.withColumns(
        {
            "through": non_null_count.over(
                window.rowsBetween(start, Window.currentRow)
            ),
            "group_size": non_null_count.over(
                window.rowsBetween(start, Window.unboundedFollowing)
            ),
        }
    )


def nearest_rank_quantile(value: str, share: float) -> Column:
    """Aggregate cumulative counts to the value at 1-based rank ``ceil(share * n)``."""
    return _value_at_rank(value, ceil(_as_decimal(share) * col("group_size")))


def interpolated_quantile(value: str, share: float) -> Column:
    """Aggregate cumulative counts, interpolating linearly at 0-based rank ``share * (n - 1)``."""
    rank = _as_decimal(share) * (col("group_size") - 1) + 1
    lower = _value_at_rank(value, floor(rank)).cast("double")
    upper = _value_at_rank(value, ceil(rank)).cast("double")
    return lower + (upper - lower) * F.max(rank % 1).cast("double")


def group_median(value: str, window: WindowSpec) -> Column:
    """Return a window expression that computes the group median from cumulative counts."""
    median_rank = (col("group_size") + 1) / 2
    lower = _value_at_rank(value, floor(median_rank)).over(window)
    upper = _value_at_rank(value, ceil(median_rank)).over(window)
    return (lower.cast("double") + upper) / 2


def _value_at_rank(value: str, rank: Column) -> Column:
    return F.min(when(col("through") >= rank, col(value)))


def _as_decimal(share: float) -> Column:
    """Return a decimal literal to avoid floating-point error in products such as 0.07 * 100."""
    return lit(Decimal(str(share)))
