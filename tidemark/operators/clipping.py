"""Sigma clipping: iteratively remove values far from their group's mean until convergence.

Operates on value counts using exact decimal arithmetic, so a value exactly on the threshold is
never clipped because of floating-point error.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, nvl, zeroifnull

from tidemark.operators.layout import union_by_name
from tidemark.sources.scratch import materialize

# The passes in a job share one shuffle and sort. Converged groups are excluded from later jobs.
PASSES_PER_JOB = 6


def sigma_clipped_ranges(
    counts: DataFrame, key: str, value: str, num_sigmas: int = 3
) -> DataFrame:
    """Return each key's retained ``low`` and ``high`` and how many ``passes`` clipped a value.

    ``counts`` must have one ``(key, value, copies)`` row per key and distinct 32-bit integer value.
    """
    active = counts.select(key, value, "copies", lit(None).cast("int").alias("cut_in"))
    converged, passes_run = [], 0
    while True:
        for pass_number in range(passes_run + 1, passes_run + PASSES_PER_JOB + 1):
            active = _clip_once(active, key, value, num_sigmas, pass_number)
        passes_run += PASSES_PER_JOB
        last_clip_pass = zeroifnull(F.max("cut_in").over(Window.partitionBy(key)))
        marked = materialize(active.withColumn("passes", last_clip_pass))
        inliers = marked.filter(isnull("cut_in"))
        converged.append(inliers.filter(col("passes") < passes_run))
        # Keep the values clipped in the last pass to preserve the group's pass count in the next job.
        active = marked.filter(
            (col("passes") == passes_run) & (nvl("cut_in", "passes") == passes_run)
        )
        if active.isEmpty():
            bounds = F.min(value).alias("low"), F.max(value).alias("high")
            return (
                union_by_name(converged)
                .groupBy(key)
                .agg(*bounds, F.max("passes").alias("passes"))
            )


def _clip_once(
    counts: DataFrame, key: str, value: str, num_sigmas: int, pass_number: int
) -> DataFrame:
    """Set ``cut_in`` to ``pass_number`` for the values clipped in this pass.

    Given ``n`` values with sum ``n * mean + rest`` and ``offset = x - mean``, the outlier test
    ``(n * x - sum)**2 > num_sigmas**2 * (n * squares - sum**2)`` becomes
    ``n * excess + (num_sigmas**2 + 1) * rest**2 > 0``. Since ``rest < n``, clamping ``excess``
    preserves the result and keeps every term within the 38-digit decimal precision limit.
    """
    weight = "CAST(if(cut_in IS NULL, copies, 0) AS decimal(18, 0))"
    factor = num_sigmas**2
    moments = counts.selectExpr(
        "*",
        f"sum({weight}) OVER (PARTITION BY {key}) AS n",
        f"sum({weight} * {value}) OVER (PARTITION BY {key}) AS total",
        f"sum({weight} * {value} * {value}) OVER (PARTITION BY {key}) AS squares",
    )
    terms = moments.selectExpr(
        "*", "total DIV n AS mean", "total % n AS rest"
    ).selectExpr(
        "*",
        f"({value} - mean) * (n * ({value} - mean) - 2 * rest)"
        f" - {factor} * (squares - mean * (total + rest)) AS excess",
    )
    is_outlier = f"n * greatest(least(excess, 1), -{factor + 1} * n) + {factor + 1} * rest * rest > 0"
    clip_pass_sql = f"coalesce(cut_in, if({is_outlier}, {pass_number}, NULL)) AS cut_in"
    return terms.selectExpr(key, value, "copies", clip_pass_sql)
