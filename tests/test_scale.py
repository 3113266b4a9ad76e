"""Test the physical plan properties that jobs need to scale to large, skewed input."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.query_plans import NO_BROADCAST_CONF, get_final_plan, find_scalability_risks
from tidemark.feeds import FEEDS
from tidemark.ingest.messages import parse_typed_rows
from tidemark.operators.layout import skew_aware_join
from tidemark.queries import discover_queries
from tidemark.session import temporary_settings
from tidemark.sources.datasets import load

QUERIES = discover_queries()


def test_ingestion_parses_once_without_shuffle_or_python_udfs(spark, awkward_dir):
    parsed_df = parse_typed_rows(load(spark, awkward_dir, "topic_records")).filter(
        "usd_price > 0"
    )
    plan = get_final_plan(parsed_df)
    assert plan.count("parseJson(_other") == plan.count("parseJson(_data") == 1
    # One regex per feed parses plain messages; one more preserves the raw text of a numeric hash.
    assert (
        plan.count("regexp_replace") - len(FEEDS)
        == plan.count("regexp_replace(data")
        == 1
    )
    assert "ReadSchema: struct<msg_value:string>" in plan
    assert not re.search("Exchange|Python", plan)


def test_hourly_market_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = get_final_plan(QUERIES["hourly_market"](spark, awkward_dir))
    for column in ("usd_price:int", "fastest_fee:int", "block_height:bigint"):
        assert f"GreaterThan({column.partition(':')[0]},0)" in plan
        assert f"ReadSchema: struct<event_hour:int,{column}>" in plan


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("block_intervals", 1),
        ("endpoint_health", 1),
        ("fee_trailing_hour", 1),
        ("feed_gaps", 3),
        ("price_daily_risk", 1),
        ("price_ema", 1),
        ("price_returns", 1),
        ("price_running", 1),
        ("stale_price_runs", 1),
    ],
)
def test_chunked_reports_scan_each_table_once(spark, awkward_dir, name, tables):
    assert get_final_plan(QUERIES[name](spark, awkward_dir)).count("FileScan") == tables


def test_skew_aware_join_splits_hot_key_partition(spark):
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = spark.range(0, 100_000, 1, 8).withColumn(
        "key", expr("if(id % 10 < 8, 0, id)")
    )
    with temporary_settings(spark, NO_BROADCAST_CONF | low_threshold_conf):
        joined_df = skew_aware_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        )
        assert "skew=true" in get_final_plan(
            joined_df.agg(F.sum(col("id") * col("count")))
        )


def test_find_scalability_risks_detects_cross_join(spark):
    with temporary_settings(spark, NO_BROADCAST_CONF):
        assert find_scalability_risks(spark.range(3).crossJoin(spark.range(3))) == [
            "Cartesian"
        ]
