"""Exponential moving averages (EMAs) of a long series, computed in chunks.

The recurrence is linear: the EMA after ``k`` rows of a chunk equals the zero-initialized EMA plus
the EMA before the chunk times ``decay ** k``. Chunks are therefore smoothed in parallel, then
adjusted using the summaries of the few preceding chunks whose weight is not yet negligible.
"""

from collections.abc import Mapping
from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    first,
    min_by,
    row_number,
    struct,
)

from tidemark.functions.numbers import floor_div

MAX_CHUNK_SIZE = 65_536

# Weights within a chunk grow to exp(_MAX_EXPONENT), leaving headroom to multiply them by the
# values without overflowing a double.
_MAX_EXPONENT = 600


def with_exponential_moving_averages(
    df: DataFrame, position_col: str, value_col: str, alphas: Mapping[str, float]
) -> DataFrame:
    """Add an EMA column per smoothing factor: ``alpha * value + (1 - alpha) * previous EMA``.

    Positions must be unique integers. Each EMA is seeded with the first value, and gaps between
    positions cause no decay.
    """
    if not all(0 < alpha < 1 for alpha in alphas.values()):
        raise ValueError("smoothing factors must lie strictly between 0 and 1")
    decays = {name: 1 - alpha for name, alpha in alphas.items()}
    chunk_size = min(MAX_CHUNK_SIZE, int(_MAX_EXPONENT / -log(min(decays.values()))))
    chunk_window = Window.partitionBy("_chunk").orderBy(position_col)

    def compute_local_ema(name: str) -> Column:
        cumulative_decay = F.pow(decays[name], col("_step"))
        return (
            F.sum(col(value_col) * alphas[name] / cumulative_decay).over(chunk_window)
            * cumulative_decay
        )

    local_ema_df = (
        df.withColumn("_chunk", floor_div(position_col, chunk_size))
        .withColumn("_step", row_number().over(chunk_window))
        .withColumns({name: compute_local_ema(name) for name in alphas})
    )
    summaries_df = local_ema_df.groupBy("_chunk").agg(
        F.max(struct("_step", *alphas)).alias("end"),
        min_by(value_col, "_step").alias("first"),
    )

    # These are the only unpartitioned windows, and they process just one row per chunk.
    global_window = Window.orderBy("_chunk")
    rows_before = F.sum("end._step").over(global_window) - col("end._step")
    # After this many rows, every weight has decayed far below double precision.
    lookback_rows = ceil(_MAX_EXPONENT / -log(max(decays.values())))
    lookback_window = Window.orderBy("rows_before").rangeBetween(
        -lookback_rows - chunk_size, -1
    )
    prior_summaries = collect_list("end").over(lookback_window)
    seed = first("first").over(global_window).cast("double")

    def compute_initial_ema(name: str) -> Column:
        def merge_chunk(acc: Column, summary: Column) -> Column:
            return acc * F.pow(decays[name], summary["_step"]) + summary[name]

        return aggregate("earlier", "seed", merge_chunk).alias(name)

    initial_ema_df = (
        summaries_df.withColumns({"rows_before": rows_before, "seed": seed})
        .withColumn("earlier", prior_summaries)
        .select("_chunk", struct(*map(compute_initial_ema, alphas)).alias("_start"))
    )
    ema_exprs = [
        (col(name) + col("_start")[name] * F.pow(decay, col("_step"))).alias(name)
        for name, decay in decays.items()
    ]
    return local_ema_df.join(initial_ema_df, "_chunk", "left").select(
        *df.columns, *ema_exprs
    )
