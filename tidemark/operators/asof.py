"""An as-of join that avoids many-to-many row explosion in dense time ranges."""

from collections.abc import Sequence
from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    last,
    lead,
    least,
    sequence,
    struct,
    when,
)

from tidemark.functions import clock
from tidemark.functions.numbers import floor_div
from tidemark.operators.layout import union_by_name


def asof_join(
    df: DataFrame,
    quotes: DataFrame,
    *,
    value: str,
    quoted_at: str,
    tolerance: timedelta,
    time: str = "event_time",
    keys: Sequence[str] = (),
    grain: timedelta = clock.MINUTE,
) -> DataFrame:
    """Join each row on ``keys`` to the latest quote at or before its time, within ``tolerance``.

    Adds the ``quoted_at`` and ``value`` columns, both null if no quote matches. Ties on timestamp
    are broken by taking the maximum value.

    Rows and quotes are unioned and partitioned into chunks of one ``grain``. Each chunk's last
    quote is forward-filled into later chunks until it is stale or superseded. Quotes are
    deduplicated per timestamp here. If ``df`` may contain many duplicates, pre-aggregate it with
    ``count_occurrences``.
    """
    chunk = clock.period(time, grain).alias("_chunk")
    quotes = quotes.filter(isnotnull(value))
    deduped_quotes = quotes.groupBy(*keys, time).agg(F.max(value).alias(value))
    fill_limit = max(1, ceil(tolerance / grain))
    hour_window = Window.partitionBy(
        *keys, floor_div("_chunk", ceil(clock.HOUR / grain))
    )
    fill_end = least(
        lead("_chunk").over(hour_window.orderBy("_chunk")), col("_chunk") + fill_limit
    )
    fill_chunks = explode(sequence(col("_chunk") + 1, "_until"))
    forward_filled = (
        quotes.groupBy(*keys, chunk)
        .agg(F.max(struct(time, value)).alias("_last"))
        .withColumn("_until", fill_end)
        .select(*keys, "_last.*", fill_chunks.alias("_chunk"))
    )

    # The frame includes all rows with the current timestamp, so exact-time matches are included.
    running_window = Window.partitionBy(*keys, "_chunk").orderBy(time)
    latest_quote_cols = {
        quoted_at: F.max(when(isnotnull(value), col(time))).over(running_window),
        "_quote": last(value, ignorenulls=True).over(running_window),
    }
    is_within_tolerance = col(quoted_at) >= col(time) - tolerance
    return (
        union_by_name(
            [union_by_name([df, deduped_quotes]).select("*", chunk), forward_filled]
        )
        .withColumns(latest_quote_cols)
        .filter(isnull(value))
        .select(
            *df.columns,
            when(is_within_tolerance, col(quoted_at)).alias(quoted_at),
            when(is_within_tolerance, col("_quote")).alias(value),
        )
    )
