"""Regex fast path for messages in the canonical format written by the publishing job.

Nearly all messages are canonical: compact JSON whose payload lists the declared fields first and
in order, with simple values. One regex per feed validates such a message and captures its values,
at a fraction of the cost of parsing both envelope and payload. It accepts nothing that the full
parser would read differently, and anything it rejects falls back to that parser.
"""

import re
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    when,
)
from pyspark.sql.types import IntegralType, StringType

from tidemark.feeds import Feed, Field

# Inside a message, the payload's quotes are escaped.
_QUOTE = r'\\"'
_INTEGER = r"(?!0\d)\d{1,18}+"
_FRACTION = r"(?:\.\d{1,18}+)?+"

# Epoch milliseconds for the years 2001 to 2128, well within the supported timestamp range.
_MILLIS = r"[1-4]\d{12}"

# A field's remaining path segments and the regex for its value.
_Member = tuple[list[str], str]


def extract_canonical_values(message_col: str, feeds: Sequence[Feed]) -> Column:
    """Extract the tag, timestamp and declared fields of a canonical message as a string array.

    For non-canonical messages, the array is null or has an empty tag.
    """
    branches = [
        _extract_feed_values(col(message_col), feed)
        for feed in feeds
        if _supports_fast_path(feed)
    ]
    return coalesce(*branches, lit(None).cast("array<string>"))


def extract_canonical_payload(message_col: str) -> Column:
    """Extract and unescape the payload of a canonical message."""
    escaped = regexp_extract(message_col, r',"data":"(.*)"\}\z', 1)
    return replace(escaped, lit('\\"'), lit('"'))


def _extract_feed_values(message_col: Column, feed: Feed) -> Column:
    # After the tag and timestamp, each field has two capture groups: its quote and its value.
    quote_groups = range(3, 3 + 2 * len(feed.fields), 2)
    members = [
        (field.path.split("."), _value_pattern(field, group))
        for field, group in zip(feed.fields, quote_groups)
    ]
    payload_pattern = _object_pattern(members)
    pattern = rf'\{{"source":"({feed.tag})","timestamp":({_MILLIS}),"data":"{payload_pattern}"\}}'
    replacement = ",".join(["$1", "$2", *(f"${group + 1}" for group in quote_groups)])
    csv_values = regexp_replace(message_col, rf"\A(?:{pattern}|(?s).*)\z", replacement)
    return when(
        message_col.startswith(f'{{"source":"{feed.tag}"'), split(csv_values, ",")
    )


def _object_pattern(fields: list[_Member]) -> str:
    """Build a regex for an object with the declared fields, then up to 16 extra numeric fields."""
    members = {}
    for name, group in groupby(fields, lambda member: member[0][0]):
        children = [(path[1:], pattern) for path, pattern in group]
        members[name] = _object_pattern(children) if children[0][0] else children[0][1]
    declared = ",".join(
        f"{_QUOTE}{name}{_QUOTE}:{pattern}" for name, pattern in members.items()
    )
    extra_key = rf"(?!(?:{'|'.join(members)}){_QUOTE})\w{{1,64}}+"
    return rf"\{{{declared}(?:,{_QUOTE}{extra_key}{_QUOTE}:{_INTEGER}{_FRACTION}){{0,16}}+\}}"


def _value_pattern(field: Field, quote_group: int) -> str:
    if isinstance(field.data_type, StringType):
        return rf"({_QUOTE})(\w{{0,256}}+){_QUOTE}"
    is_integral = isinstance(field.data_type, IntegralType)
    number_pattern = (
        f"({_INTEGER}){_FRACTION}" if is_integral else f"({_INTEGER}{_FRACTION})"
    )
    return rf"({_QUOTE}|){number_pattern}\{quote_group}"


def _supports_fast_path(feed: Feed) -> bool:
    """Check that no name needs escaping and each object's fields are declared contiguously."""
    paths = [field.path.split(".") for field in feed.fields]
    names = [feed.tag, *(name for path in paths for name in path)]
    return all(re.fullmatch(r"\w+", name, re.ASCII) for name in names) and _is_tree(
        paths
    )


def _is_tree(paths: list[list[str]]) -> bool:
    if not paths or [] in paths:
        return len(paths) == 1
    members = [
        (key, [path[1:] for path in group])
        for key, group in groupby(paths, lambda p: p[0])
    ]
    return len(members) == len(dict(members)) and all(
        _is_tree(subpaths) for _, subpaths in members
    )
