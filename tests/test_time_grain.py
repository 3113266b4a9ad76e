"""Tests that more shuffle partitions give a finer time grain without changing query results."""

import pytest

from tests.comparison import assert_matches_sql
from tidemark.definitions import load_definition
from tidemark.functions.clock import SECOND
from tidemark.operators.layout import choose_time_grain
from tidemark.queries import discover_queries
from tidemark.session import temporary_settings

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
CHUNKED_QUERIES = (
    "fee_asof_price",
    "fee_cost_usd",
    "fee_rank",
    "fee_trailing_hour",
    "fee_wait_savings",
    "price_running",
    "price_twap",
)


@pytest.mark.parametrize(
    ("partitions", "seconds"), [(8, 60), (61, 30), (200, 15), (20_000, 1)]
)
def test_time_grain_shrinks_with_more_shuffle_partitions(spark, partitions, seconds):
    with temporary_settings(spark, {SHUFFLE_PARTITIONS_KEY: str(partitions)}):
        assert choose_time_grain(spark.range(1)) == seconds * SECOND


@pytest.mark.parametrize("name", CHUNKED_QUERIES)
def test_query_matches_reference_sql_at_finer_time_grain(spark, sample_dir, name):
    with temporary_settings(spark, {SHUFFLE_PARTITIONS_KEY: "121"}):
        assert_matches_sql(
            discover_queries()[name](spark, sample_dir),
            load_definition(name),
            sample_dir,
        )
