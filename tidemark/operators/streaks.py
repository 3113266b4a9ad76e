"""Streaks of consecutive positions ("gaps and islands") without a global sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

from tidemark.functions.numbers import floor_div
from tidemark.operators.folds import total
from tidemark.operators.running import with_running_aggregates

POSITIONS_PER_CHUNK = 4_096


def label_streaks(
    df: DataFrame, position_col: str, same: Sequence[str] = ()
) -> DataFrame:
    """Add a ``streak`` ID for each run of consecutive positions, grouped by the ``same`` columns.

    Positions must be unique integers. The ID is the position minus the number of preceding rows in
    the group, so it changes only at a gap and is unique only within its group.
    """
    counted_df = with_running_aggregates(
        df,
        keys=same,
        chunks=[floor_div(position_col, POSITIONS_PER_CHUNK)],
        order=[position_col],
        before={"_earlier": total(lit(1))},
    )
    return counted_df.withColumn(
        "streak", col(position_col) - zeroifnull("_earlier")
    ).drop("_earlier")
