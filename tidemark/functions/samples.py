"""Validation and aggregation expressions shared by all consumers of the feed tables."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from tidemark.functions.numbers import ColumnOrName, column, floor_div


def is_usable(value: ColumnOrName) -> Column:
    """Check whether a price, height or fee is positive. Ingestion stores missing values as 0."""
    return column(value) > 0


def all_valid(values: Iterable[ColumnOrName]) -> Column:
    return reduce(and_, map(is_usable, values))


def is_block_hash(text: ColumnOrName) -> Column:
    """Check whether the text is exactly 64 lowercase hex digits."""
    return column(text).rlike(r"\A[0-9a-f]{64}\z")


def month_of_hour(hour_key: ColumnOrName) -> Column:
    """Convert a YYYYMMDDHH hour key to a YYYYMM month key."""
    return floor_div(hour_key, 10_000).cast("int")


def opening(value: str) -> Column:
    """Aggregate to the value at the earliest ``event_time``, taking the minimum on ties."""
    return F.min(struct("event_time", value))[value]


def closing_value(value: str) -> Column:
    """Aggregate to the value at the latest ``event_time``, taking the maximum on ties."""
    return F.max(struct("event_time", value))[value]


def ohlc_aggregates() -> list[Column]:
    """Return the open, high, low and close aggregates of ``usd_price``, plus the sample count."""
    return [
        opening("usd_price").alias("open_usd"),
        F.max("usd_price").alias("high_usd"),
        F.min("usd_price").alias("low_usd"),
        closing_value("usd_price").alias("close_usd"),
        count("*").alias("samples"),
    ]
