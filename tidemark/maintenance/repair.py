"""Repair feed tables by replaying the topic or upserting the price archive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when
from pyspark.sql.types import StringType, StructField

from tidemark.feeds import PRICE
from tidemark.functions import clock
from tidemark.ingest.messages import MAX_TIMESTAMP_MS, parse_typed_rows
from tidemark.operators.layout import build_key_filter, union_by_name
from tidemark.sources.datasets import load, load_samples, load_topic
from tidemark.sources.scratch import materialize
from tidemark.sources.tables import DAY_COLUMN, Table
from tidemark.sources.versions import generate_commit_name
from tidemark.sources.warehouse import (
    DAILY_LAYOUT,
    FeedTables,
    Warehouse,
    append_all_idempotent,
)


def insert_missing(typed_rows: DataFrame, tables: FeedTables, commit: str) -> None:
    """Append the distinct typed rows that are not already in their feed's table.

    Existing rows are read only for the hours present in ``typed_rows``. The two sides are compared
    in a single aggregation, which combines duplicates before the shuffle.
    """
    filter_by_hour = build_key_filter(typed_rows, "event_hour")
    appends = []
    for feed, table in tables.items():
        incoming = typed_rows.filter(col("source") == feed.tag).select(feed.columns)
        stored = filter_by_hour(table.read()).select(
            *feed.columns, lit(True).alias("is_stored")
        )
        missing = (
            union_by_name([incoming, stored])
            .groupBy(feed.columns)
            .agg(F.max("is_stored").alias("is_stored"))
            .filter(isnull("is_stored"))
        )
        appends.append((table, missing))
    append_all_idempotent(appends, commit)


def upsert_archive(
    archive: DataFrame, price_table: Table, warehouse: Warehouse
) -> None:
    """Upsert the archive into the price table on event time; invalid rows go to a reject table.

    If the table is partitioned, only the affected partitions are rewritten. New data is fully
    written before it is swapped in, so the job is safe to interrupt and rerun. If the table has an
    ``outcome`` column, it records whether each rewritten row was kept, updated or inserted.
    """
    warehouse.save("price_archive_rejects", archive.filter(~_is_usable_archive_row()))
    archived = materialize(_as_price_rows(archive))
    price_table.merge(archived, _upsert, generate_commit_name("archive"))


def _as_price_rows(archive: DataFrame) -> DataFrame:
    """Return the maximum valid price per timestamp, with the columns of the price table."""
    time = clock.from_millis("timestamp_ms")
    common_cols = {
        "source": lit(PRICE.tag),
        "event_time": time,
        "event_hour": clock.hour_key(time),
    }
    return (
        archive.filter(_is_usable_archive_row())
        .groupBy("timestamp_ms")
        .agg(F.max("bitcoin_usd").cast("int").alias("usd_price"))
        .withColumns(common_cols)
    )


def _upsert(stored: DataFrame, archived: DataFrame) -> DataFrame:
    """Upsert using left and anti joins, as Spark cannot split a skewed key in a full outer join."""
    corrections = archived.select("event_time", col("usd_price").alias("archived_usd"))
    price = coalesce("archived_usd", "usd_price")
    outcome = when(price.eqNullSafe(col("usd_price")), "kept").otherwise("updated")
    updated = stored.join(corrections, "event_time", "left").withColumns(
        {"usd_price": price, "outcome": outcome}
    )
    unmatched = archived.join(
        stored.select("event_time").distinct(), "event_time", "left_anti"
    )
    return union_by_name([updated, unmatched.withColumn("outcome", lit("inserted"))])


def _is_usable_archive_row() -> Column:
    """Check that a row is valid for the price table. NaN sorts highest, so it fails the upper bound."""
    is_valid = (
        (col("source") == PRICE.tag)
        & col("timestamp_ms").between(0, MAX_TIMESTAMP_MS)
        & (col("bitcoin_usd") >= 1)
        & (col("bitcoin_usd") < 2**31)
    )
    return coalesce(is_valid, lit(False))


def replay_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill copies of the feed tables from the topic; the second replay inserts nothing."""
    tables = Warehouse.for_trial(spark).set_up()
    tables.append(load_samples(spark, data_dir))
    typed_rows = materialize(parse_typed_rows(load_topic(spark, data_dir)))
    insert_missing(typed_rows, tables, "replay-1")
    insert_missing(typed_rows, tables, "replay-2")
    is_inserted = (Table.appended_by("replay-1") | Table.appended_by("replay-2")).alias(
        "inserted"
    )
    flagged = union_by_name(
        table.read().select("*", is_inserted) for table in tables.values()
    )
    return flagged.select(*typed_rows.columns, "inserted")


def price_archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive into a copy of the price table and return each row with its outcome."""
    warehouse = Warehouse.for_trial(spark, layout=DAILY_LAYOUT)
    price_table = warehouse.feed_table(PRICE)
    price_table.append(load(spark, data_dir, "price_samples"))
    price_table.add_column(StructField("outcome", StringType()))
    upsert_archive(load(spark, data_dir, "price_archive"), price_table, warehouse)
    return price_table.read().drop(DAY_COLUMN).fillna({"outcome": "kept"})
