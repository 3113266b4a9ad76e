"""Numeric column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    covar_pop,
    isnotnull,
    lit,
    pmod,
    stddev_pop,
    try_divide,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    divisor_col = lit(divisor)
    return call_function("div", column(value) - pmod(value, divisor_col), divisor_col)


def correlation(left: Column, right: Column) -> Column:
    """Compute the Pearson correlation as an aggregate over rows where both columns are non-null.

    Returns null if either column is constant. In that case the built-in ``corr`` raises under ANSI
    mode or returns floating-point noise.
    """
    x = when(isnotnull(right), left)
    y = when(isnotnull(left), right)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
