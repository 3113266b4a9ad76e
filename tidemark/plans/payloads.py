"""Payload audits for type coercions and schema drift that lenient parsing would otherwise hide."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType, LongType

from tidemark.feeds import FEEDS, Feed
from tidemark.functions import json_values
from tidemark.ingest.messages import ROUTED, parse
from tidemark.sources.datasets import load_topic


def profile_numeric_coercions(
    records: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Count routed messages by feed, integer field and type coercion outcome."""

    def build_entry(name: str, value: Column, is_long: bool) -> Column:
        return struct(
            lit(name).alias("field_name"),
            value.alias("value"),
            lit(is_long).alias("is_wide"),
        )

    def build_feed_entries(feed: Feed) -> Column:
        fields = [
            build_entry(
                f.path,
                json_values.get_json_field("payload", f.path),
                f.data_type == LongType(),
            )
            for f in feed.fields
            if isinstance(f.data_type, IntegralType)
        ]
        timestamp = build_entry("timestamp", col("timestamp"), True)
        return when(col("source") == feed.tag, array(timestamp, *fields))

    field_values = (
        _parse_routed(records, feeds)
        .select("source", inline(coalesce(*map(build_feed_entries, feeds))))
        .withColumn("number", json_values.unquote_number("value"))
    )
    long_value = json_values.cast("number", "bigint")
    coerced_value = when(col("is_wide"), long_value).otherwise(
        long_value.try_cast("int")
    )
    finding = (
        when(isnull("value"), "absent")
        .when(is_variant_null("value"), "json_null")
        .when(~json_values.json_type("number").eqNullSafe("number"), "not_numeric")
        .when(isnull(coerced_value), "out_of_range")
        .when(json_values.has_fraction("number"), "cut")
        .when(json_values.is_string("value"), "from_string")
        .otherwise("clean")
    )
    findings = field_values.groupBy("source", "field_name", finding.alias("finding"))
    return findings.agg(count("*").alias("messages"))


def field_inventory(records: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """List payload fields up to two levels deep by JSON type, with first and last seen times."""
    explode = records.sparkSession.tvf.variant_explode_outer
    json_objects = _parse_routed(records, feeds).filter(col("data").rlike(r"\A\s*\{"))

    # A record can only have duplicate paths if a field name contains a literal or escaped dot.
    dedup_key = when(col("data").rlike(r'\.[^".]*+"\s*:|\\'), col("record_id"))
    record_cols = ["source", "append_time", "may_repeat"]
    fields = (
        json_objects.withColumn("may_repeat", dedup_key)
        .select(*record_cols, "payload")
        .lateralJoin(explode(col("payload").outer()).toDF("_", "name", "value"))
        .filter(isnotnull("name"))
        .select(*record_cols, "name", "value")
        .lateralJoin(
            explode(col("value").outer()).toDF("index", "inner_name", "inner_value")
        )
    )

    def build_entry(path: Column, column: str) -> Column:
        return struct(
            path.alias("field_path"), json_values.json_type(column).alias("json_type")
        )

    # Exploding a field yields one row per child, so emit the parent only on the first row.
    entries = array(
        when(zeroifnull("index") == 0, build_entry(col("name"), "value")),
        build_entry(concat("name", lit("."), "inner_name"), "inner_value"),
    )
    group_keys = ["source", "field_path", "json_type"]
    return (
        fields.select(*record_cols, inline(entries))
        .filter(isnotnull("field_path"))
        .groupBy(*group_keys, "may_repeat")
        .agg(
            when(isnull("may_repeat"), count("*")).otherwise(1).alias("messages"),
            F.min("append_time").alias("first_seen"),
            F.max("append_time").alias("last_seen"),
        )
        .groupBy(group_keys)
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _parse_routed(records: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    return parse(records, feeds).filter(col("verdict") == ROUTED)


def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many values of each integer field were clean, coerced, missing or invalid."""
    return profile_numeric_coercions(load_topic(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each payload field was seen, to detect upstream schema changes."""
    return field_inventory(load_topic(spark, data_dir))
