"""Collapse duplicate rows into counts before sorts and windows, and expand them afterwards.

A restart loop can write the same sample any number of times. Once counted, the duplicates pass
through shuffles and windows as one row. Expansion is split into pages, so that even a single very
large group is distributed across many tasks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    zeroifnull,
)

from tidemark.functions.numbers import ColumnOrName, floor_div

ROWS_PER_PAGE = 8_192


def count_occurrences(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return each distinct combination of ``columns`` with its row count as ``copies``."""
    return df.groupBy(*columns).agg(count("*").alias("copies"))


def expand_by_count(counts: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times."""
    copies, offset = col("copies"), col("_offset")
    pages = counts.withColumn(
        "_offset", explode(sequence(lit(0), copies - 1, lit(ROWS_PER_PAGE)))
    )
    copy_indices = sequence(lit(1), least(copies - offset, lit(ROWS_PER_PAGE)))
    expanded = _repartition_pages(pages, pages.columns).withColumn(
        "_copy", explode(copy_indices)
    )
    return expanded.drop("copies", "_offset", "_copy")


def expand_with_row_numbers(
    counts: DataFrame,
    keys: Sequence[str],
    *,
    look_back: int = 0,
    moving: Callable[[WindowSpec], Mapping[str, Column]] | None = None,
) -> DataFrame:
    """Expand each group to ``copies`` rows, with ``row_no`` starting at ``rows_before + 1``.

    ``moving`` optionally adds columns over a sliding window of the current row and the preceding
    ``look_back`` rows. Each page overlaps the previous one by that many rows to fill the window.
    """
    first_row = zeroifnull("rows_before") + 1
    last_row = zeroifnull("rows_before") + col("copies")
    page_ids = sequence(
        floor_div(first_row, ROWS_PER_PAGE),
        floor_div(last_row + look_back, ROWS_PER_PAGE),
    )
    page_start = col("_page") * ROWS_PER_PAGE
    row_numbers = sequence(
        greatest(first_row, page_start - look_back),
        least(last_row, page_start + (ROWS_PER_PAGE - 1)),
    )

    pages = _repartition_pages(
        counts.withColumn("_page", explode(page_ids)), [*keys, "_page"]
    )
    expanded = pages.withColumn("row_no", explode(row_numbers))
    if moving:
        window = (
            Window.partitionBy(*keys, "_page")
            .orderBy("row_no")
            .rowsBetween(-look_back, 0)
        )
        expanded = expanded.withColumns(dict(moving(window)))
    return expanded.filter(col("row_no") >= page_start).drop(
        "_page", "rows_before", "copies"
    )


def _repartition_pages(pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition to a fixed count, as unexpanded pages look small and AQE would coalesce them."""
    return pages.repartition(
        int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
