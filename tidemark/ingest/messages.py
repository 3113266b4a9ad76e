"""Build message envelopes, classify messages and parse them into typed rows.

A message is ``{"source": TAG, "timestamp": EPOCH_MS, "data": PAYLOAD}``, where the payload is a
JSON-encoded string. Each message is assigned exactly one ``verdict``:

* **routed**: it belongs to a declared feed and produces one typed row;
* **unrouted**: it is well formed but its tag is not declared, so its payload is not parsed;
* **bad**: it fails validation, and ``reason`` gives the cause.

All transformations here are narrow, so batch and streaming jobs can share them.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    contains,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, IntegralType, StringType

from tidemark.feeds import FEEDS, Feed, Field, get_feed_columns
from tidemark.functions import clock, json_values
from tidemark.functions.numbers import ColumnOrName, column
from tidemark.ingest.plain_form import (
    extract_canonical_payload,
    extract_canonical_values,
)

ROUTED = "routed"
UNROUTED = "unrouted"
BAD = "bad"

# How to fill missing or invalid values: 0 (or an empty string), or null. Doubles always use null.
MissingValuePolicy = Literal["zero", "null"]

# Years 1 to 2147, the range in which event_hour fits in a 32-bit integer.
MIN_TIMESTAMP_MS = clock.epoch_millis(datetime(1, 1, 1))
MAX_TIMESTAMP_MS = clock.epoch_millis(datetime(2148, 1, 1)) - 1


def build_envelope(
    tag: ColumnOrName, timestamp_ms: ColumnOrName, payload: ColumnOrName
) -> Column:
    """Serialize a message as compact JSON. Passing in the timestamp keeps retries deterministic."""
    fields = {"source": tag, "timestamp": timestamp_ms, "data": payload}
    return to_json(
        struct(*(column(value).alias(name) for name, value in fields.items()))
    )


def parse(
    records: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    missing: MissingValuePolicy = "zero",
    *,
    text: str = "msg_value",
    sent_ms: Column | None = None,
) -> DataFrame:
    """Parse and validate each message, preserving the JSON types of its values.

    Adds the columns ``source`` (the tag, if it is a string), ``verdict``, ``reason`` (for bad
    messages), ``timestamp`` (the raw variant), ``timestamp_ms`` (for routed messages), ``data``
    (the payload text) and ``payload`` (that text as a variant). If given, ``sent_ms`` overrides
    each message's timestamp before validation.
    """
    if missing not in ("zero", "null"):
        raise ValueError(f"missing must be 'zero' or 'null', not {missing!r}")
    json_values.allow_duplicate_keys(records.sparkSession)
    is_known_feed = col("_source").isin([feed.tag for feed in feeds])
    timestamp_ms = json_values.whole_number("_timestamp", "bigint")
    raw_timestamp = json_values.get_json_field("_message", "timestamp")

    parsed = (
        records.withColumn("_message", try_parse_json(text))
        .withColumns(
            {
                "_tag": json_values.get_json_field("_message", "source"),
                "_timestamp": (
                    raw_timestamp if sent_ms is None else sent_ms.cast("variant")
                ),
                "_body": json_values.get_json_field("_message", "data"),
            }
        )
        .withColumns(
            {
                "_source": json_values.string("_tag"),
                "_data": json_values.string("_body"),
                "_millis": (
                    zeroifnull(timestamp_ms) if missing == "zero" else timestamp_ms
                ),
            }
        )
        .withColumn("_payload", when(is_known_feed, try_parse_json("_data")))
        .withColumn("_reason", _reason(text, is_known_feed))
    )
    is_bad = isnotnull("_reason")
    output_columns = _with_pushdown_barrier(
        source=col("_source"),
        verdict=when(is_bad, BAD).when(is_known_feed, ROUTED).otherwise(UNROUTED),
        reason=col("_reason"),
        timestamp=col("_timestamp"),
        timestamp_ms=when(is_known_feed & ~is_bad, col("_millis")),
        data=col("_data"),
        payload=col("_payload"),
    )
    return parsed.select(*records.columns, output_columns)


def classify_messages(
    records: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    missing: MissingValuePolicy = "zero",
    *,
    sent_ms: Column | None = None,
) -> DataFrame:
    """Add ``verdict``, ``reason``, ``timestamp_ms``, ``data`` and each feed's table columns.

    Apart from ``source``, feed columns are populated only for the feed a message is routed to.
    If given, ``sent_ms`` overrides the message timestamps.
    """
    canonical = col("_plain")
    is_canonical = isnotnull("_plain")
    preparsed = (
        records.select(
            "*",
            _with_pushdown_barrier(_plain=extract_canonical_values("msg_value", feeds)),
        )
        .withColumn("_plain", when((canonical[0] != "") & (sent_ms is None), canonical))
        .withColumn("_other", when(~is_canonical, col("msg_value")))
    )
    classified = parse(
        preparsed, feeds, missing, text="_other", sent_ms=sent_ms
    ).withColumns(
        {
            "source": coalesce(canonical[0], "source"),
            "verdict": when(is_canonical, ROUTED).otherwise(col("verdict")),
            "reason": when(~is_canonical, col("reason")),
            "timestamp_ms": coalesce(canonical[1].cast("bigint"), "timestamp_ms"),
            "data": when(
                is_canonical, extract_canonical_payload("msg_value")
            ).otherwise(col("data")),
        }
    )

    values_by_column: dict[str, list[Column]] = {}
    for feed in feeds:
        is_routed_to_feed = (col("source") == feed.tag) & isnotnull("timestamp_ms")
        for index, field in enumerate(feed.fields, start=2):
            value = _field_value(field, index, missing)
            values_by_column.setdefault(field.column, []).append(
                when(is_routed_to_feed, value)
            )
    event_time = clock.from_millis("timestamp_ms")
    return classified.select(
        *records.columns,
        *("verdict", "reason", "timestamp_ms", "data", "source"),
        event_time.alias("event_time"),
        clock.hour_key(event_time).alias("event_hour"),
        *(coalesce(*values).alias(name) for name, values in values_by_column.items()),
    )


def routed(
    records: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    missing: MissingValuePolicy = "zero",
) -> DataFrame:
    """Return the records routed to ``feeds``, with the columns from :func:`classify_messages`."""
    candidates = (
        records.filter(_tag_prefilter(feeds)) if len(feeds) < len(FEEDS) else records
    )
    return classify_messages(candidates, feeds, missing).filter(
        col("verdict") == ROUTED
    )


def parse_typed_rows(
    records: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    *,
    keep: Sequence[str] = (),
    missing: MissingValuePolicy = "zero",
) -> DataFrame:
    """Return one row per routed message: the input columns in ``keep``, then the feed columns."""
    return routed(records, feeds, missing).select(*keep, *get_feed_columns(feeds))


def _field_value(field: Field, index: int, missing: MissingValuePolicy) -> Column:
    """Extract a field from the fast-path array at ``index``, falling back to the parsed payload."""
    sql_type = field.data_type.simpleString()
    if isinstance(field.data_type, StringType):
        scalar_to_string = partial(
            json_values.scalar_text, document="data", path=field.path
        )
        convert, default = (
            scalar_to_string if missing == "zero" else json_values.string
        ), ""
    elif isinstance(field.data_type, IntegralType):
        convert, default = partial(json_values.whole_number, sql_type=sql_type), 0
    elif isinstance(field.data_type, DoubleType):
        convert, default = json_values.real_number, None
    else:
        raise TypeError(f"{field.column} must be a whole number, a double or a string")

    # Binding the field to a lambda argument extracts it only once. It also keeps these rarely taken
    # branches out of the whole-stage codegen method, which would grow too large to JIT-compile.
    raw_value = json_values.get_json_field("payload", field.path)
    parsed = transform(array(raw_value), lambda value: convert(value))[0]
    value = when(isnull("_plain"), parsed).otherwise(
        col("_plain")[index].try_cast(sql_type)
    )
    return coalesce(value, lit(default)) if missing == "zero" else value


def _reason(text: str, is_known_feed: Column) -> Column:
    """Return the reason for the first failed validation rule, or null if the message is valid."""
    is_object = isnotnull("_message") & col(text).rlike(r"\A\s*\{")
    missing_tag_reason = when(is_object, "missing_source").otherwise(
        "malformed_message"
    )
    known_feed_reason = (
        when(isnull("_timestamp"), "missing_timestamp")
        .when(isnull("_body"), "missing_data")
        .when(isnull("_payload") & col("_data").rlike(r"\S"), "malformed_payload")
        .when(isnull("_millis"), "unreadable_timestamp")
        .when(
            ~col("_millis").between(MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS),
            "time_out_of_range",
        )
    )
    return when(isnull("_tag"), missing_tag_reason).when(
        is_known_feed, known_feed_reason
    )


def _with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap columns in a generator so that downstream filters do not recompute them.

    Catalyst pushes a filter through a projection by inlining the projected expressions, which
    would parse every message multiple times. It does not inline expressions from a generator.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )


def _tag_prefilter(feeds: Sequence[Feed]) -> Column:
    """Build a substring filter that drops most messages from other feeds before parsing.

    There are no false negatives: an alphanumeric tag appears literally or uses a Unicode escape.
    """
    tags = [feed.tag for feed in feeds]
    if not all(tag.isalnum() for tag in tags):
        return lit(True)
    return reduce(or_, (contains("msg_value", lit(text)) for text in (*tags, "\\u")))
