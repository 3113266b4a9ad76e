"""Entry point for ad hoc SQL queries."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.datasets import load_samples

# Aggregate each table by hour before joining so that a high-volume hour cannot skew a join.
# Avoid IN and EXISTS here, because Catalyst pushes their semi joins below the aggregates.
EXPENSIVE_HOURS_SQL = """
WITH price_hours AS (
    SELECT event_hour, sum(usd_price) AS total, count(*) AS samples
    FROM mempool_price
    WHERE usd_price > 0
    GROUP BY event_hour
),
fee_hours AS (
    SELECT event_hour, max(fastest_fee) AS max_fastest_fee
    FROM mempool_fee
    WHERE fastest_fee >= :min_fee
    GROUP BY event_hour
),
tip_hours AS (SELECT DISTINCT event_hour FROM mempool_blocktip),
compared AS (
    SELECT
        event_hour,
        total / samples AS avg_usd,
        (SELECT sum(total) / sum(samples) FROM price_hours) AS overall_avg_usd
    FROM price_hours
)
SELECT event_hour, avg_usd, overall_avg_usd, max_fastest_fee
FROM compared JOIN fee_hours USING (event_hour) JOIN tip_hours USING (event_hour)
WHERE avg_usd > overall_avg_usd
"""

_TEMP_VIEW_LOCK = RLock()


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a Spark SQL query against ``tables``, binding ``:name`` markers to ``parameters``.

    Parameters are bound as values and never interpolated into the query string.
    """
    with named_tables(spark, tables):
        return spark.sql(query, args=dict(parameters or {}))


@contextmanager
def named_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> Iterator[None]:
    """Register DataFrames as temporary views for the duration of a ``with`` block.

    A query is resolved when it is built, so it stays valid after the views are dropped. This lets
    callers with different tables share a session. Existing views are restored on exit.
    """
    with _TEMP_VIEW_LOCK:
        previous_views = {name: _get_temp_view(spark, name) for name in tables}
        try:
            for name, df in tables.items():
                df.createOrReplaceTempView(name)
            yield
        finally:
            for name, view in previous_views.items():
                if view is None:
                    spark.catalog.dropTempView(name)
                else:
                    view.createOrReplaceTempView(name)


def _get_temp_view(spark: SparkSession, name: str) -> DataFrame | None:
    exists = (
        spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary
    )
    return spark.table(name) if exists else None


def sql_subqueries(
    spark: SparkSession, data_dir: str, *, min_fee: int = 40
) -> DataFrame:
    """Return hours with an above-average price, a tip sample and a fee of at least ``min_fee``."""
    tables = {feed.table: df for feed, df in load_samples(spark, data_dir).items()}
    return run_sql(spark, EXPENSIVE_HOURS_SQL, tables, {"min_fee": min_fee})
