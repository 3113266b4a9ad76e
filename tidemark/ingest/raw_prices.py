"""The raw price table, which preserves epoch milliseconds and fractional prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from tidemark.feeds import PRICE, Feed, Field
from tidemark.ingest.messages import routed
from tidemark.sources.catalog import quote_name, quote_string_literal
from tidemark.sources.datasets import SCHEMAS, load_topic
from tidemark.sources.files import Folder
from tidemark.sources.warehouse import Warehouse

# The raw table has the same name as the main price table, but in a separate namespace.
RAW_NAMESPACE = "bitcoin"
EXACT_PRICE = Feed(
    PRICE.tag, PRICE.table, (Field("bitcoin_usd", "bitcoin.usd", DoubleType()),)
)


def parse_raw_prices(records: DataFrame) -> DataFrame:
    """Parse price messages into the archive schema. Non-numeric prices become null."""
    return routed(records, [EXACT_PRICE]).select(
        "source", "timestamp_ms", "bitcoin_usd"
    )


def load_raw_prices(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Create the table with DDL if needed, insert the prices and read it back from the catalog.

    Opening the warehouse has already run ``CREATE SCHEMA ... LOCATION`` for the table's namespace.
    """
    name, location = warehouse.address(EXACT_PRICE.table)
    table = quote_name(name)
    Folder(warehouse.spark, location).create()
    warehouse.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({SCHEMAS['price_archive']})"
        f" USING parquet LOCATION {quote_string_literal(location)}"
    )
    parse_raw_prices(records).write.insertInto(table)
    return warehouse.spark.table(table)


def build_raw_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load prices into a separate namespace, preserving the cents that the main table truncates."""
    return load_raw_prices(
        load_topic(spark, data_dir), Warehouse.for_trial(spark, RAW_NAMESPACE)
    )
