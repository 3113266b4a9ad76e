"""Feed declarations.

Feeds are declarative. A feed's tag routes messages, and its fields define both payload parsing and
the table schema, so adding a feed only requires a new declaration.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

COMMON_FIELDS = (
    StructField("source", StringType(), nullable=False),
    StructField("event_time", TimestampNTZType(), nullable=False),
    StructField("event_hour", IntegerType(), nullable=False),
)


@dataclass(frozen=True)
class Field:
    """A mapping from a dotted payload path to a table column."""

    column: str
    path: str
    data_type: DataType


@dataclass(frozen=True)
class Feed:
    """A mapping from messages tagged ``tag`` to rows of ``table``."""

    tag: str
    table: str
    fields: tuple[Field, ...]

    @property
    def schema(self) -> StructType:
        """The table schema: non-nullable common columns followed by nullable payload columns."""
        payload_fields = [
            StructField(field.column, field.data_type) for field in self.fields
        ]
        return StructType([*COMMON_FIELDS, *payload_fields])

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def with_field(self, field: Field) -> "Feed":
        """Return a copy of this feed with an additional payload column."""
        return replace(self, fields=(*self.fields, field))


# Producers and downstream table readers depend on these tags, table names and payload paths.
PRICE = Feed(
    "price", "mempool_price", (Field("usd_price", "bitcoin.usd", IntegerType()),)
)
BLOCKTIP = Feed(
    "blocktip",
    "mempool_blocktip",
    (
        Field("block_height", "height", LongType()),
        Field("block_hash", "hash", StringType()),
    ),
)
FEES = Feed(
    "fees",
    "mempool_fee",
    (
        Field("fastest_fee", "fastestFee", IntegerType()),
        Field("half_hour_fee", "halfHourFee", IntegerType()),
        Field("hour_fee", "hourFee", IntegerType()),
        Field("economy_fee", "economyFee", IntegerType()),
        Field("minimum_fee", "minimumFee", IntegerType()),
    ),
)
FEEDS = (PRICE, BLOCKTIP, FEES)

# The backlog of unconfirmed transactions. Only some pollers publish it, and loading it is opt-in.
BACKLOG = Feed(
    "backlog",
    "mempool_backlog",
    (
        Field("tx_count", "count", IntegerType()),
        Field("total_vsize", "vsize", LongType()),
    ),
)

FEE_TIERS = tuple(field.column for field in FEES.fields)


def get_feed_columns(feeds: Iterable[Feed]) -> list[str]:
    """Return the distinct column names across ``feeds``, preserving order."""
    return list(dict.fromkeys(name for feed in feeds for name in feed.columns))
