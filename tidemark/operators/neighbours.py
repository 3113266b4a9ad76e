"""Window functions with small, bounded frames over a series of any length."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, explode, sequence

from tidemark.functions.numbers import floor_div

POSITIONS_PER_CHUNK = 4_096


def with_bounded_window(
    df: DataFrame,
    position_col: str,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    back: int = 0,
    ahead: int = 0,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add window columns that read at most ``back`` preceding and ``ahead`` following positions.

    Positions must be integers that are unique per ``keys``. The series is split into chunks, and
    rows near a boundary are replicated into the adjacent chunk, so each window partition holds
    only one chunk and its overlap. ``build_columns`` receives the window spec, ordered by
    position, and defines its own frames.
    """
    position = col(position_col).cast("bigint")
    chunk_ids = sequence(
        floor_div(position - ahead, POSITIONS_PER_CHUNK),
        floor_div(position + back, POSITIONS_PER_CHUNK),
    )
    return (
        df.withColumn("_chunk", explode(chunk_ids))
        .withColumns(
            dict(
                build_columns(Window.partitionBy(*keys, "_chunk").orderBy(position_col))
            )
        )
        .filter(col("_chunk") == floor_div(position, POSITIONS_PER_CHUNK))
        .drop("_chunk")
    )
