"""Mergeable aggregates that allow an ordered series to be processed in chunks."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from tidemark.functions.numbers import ColumnOrName, column


@dataclass(frozen=True)
class Fold:
    """A mergeable aggregate.

    ``aggregate`` reduces values to a partial result and ``combine`` merges two partial results.
    A null result represents an empty input.
    """

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    ignores_repeats: bool = False


def total(value: ColumnOrName) -> Fold:
    return Fold(
        column(value), F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def max_fold(value: ColumnOrName) -> Fold:
    """Return a max fold. For structs whose first field is a position, it selects the last row."""
    return Fold(column(value), F.max, greatest, ignores_repeats=True)


def lowest(value: ColumnOrName) -> Fold:
    """Return a min fold. For structs whose first field is a position, it selects the first row."""
    return Fold(column(value), F.min, least, ignores_repeats=True)
