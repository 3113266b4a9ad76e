"""Tests for message parsing and validation. All messages, including corrupt ones, are synthetic."""

from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType

from tests.builders import (
    at,
    compact,
    fee_message,
    make_dataframe,
    make_message,
    price_message,
    records,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.message_model import classify_message
from tidemark.feeds import BLOCKTIP, FEEDS, PRICE, Feed, Field, get_feed_columns
from tidemark.ingest.messages import classify_messages, parse_typed_rows
from tidemark.ingest.plain_form import extract_canonical_values
from tidemark.ingest.republish import to_messages
from tidemark.sources.datasets import load, load_samples

CANONICAL_MESSAGES = [
    make_message("price", at(0), {"bitcoin": {"usd": 42283.58, "eur": 10}}),
    make_message("blocktip", at(0), {"height": "800000", "hash": "00ab"}),
    fee_message(at(0), 30),
]


def envelope(tag: str, payload: str, timestamp: str = "1710028800000") -> str:
    return f'{{"source":"{tag}","timestamp":{timestamp},"data":{compact(payload)}}}'


def read(spark, messages, *columns, feeds=FEEDS, missing="zero") -> list:
    classified_df = classify_messages(
        make_dataframe(spark, "topic_records", records(messages)), feeds, missing
    )
    rows = sorted(collect_rows(classified_df.select("record_id", *columns)))
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


def assert_agrees_with_model(spark, messages, missing="zero"):
    actual = read(
        spark, messages, "verdict", "reason", *get_feed_columns(FEEDS), missing=missing
    )
    assert list(zip(messages, actual)) == [
        (message, classify_message(message, missing)) for message in messages
    ]


def test_numbers_are_truncated_and_invalid_values_are_treated_as_missing(spark):
    valid_cases = {
        "12.9": 12,
        "-12.9": -12,
        '"12.9"': 12,
        "1e3": 1000,
        '" 7 "': 7,
        "0.4": 0,
    }
    valid_cases |= {
        "true": 1,
        "false": 0,
        "2147483647.9": 2**31 - 1,
        "0.99999999999999999999": 0,
    }
    invalid_values = ["null", '"abc"', '"true"', '"+5"', '"007"', '""', "[1]", "{}"]
    invalid_values += ["2147483648", "1e400"]
    payloads = [
        f'{{"bitcoin":{{"usd":{usd}}}}}' for usd in [*valid_cases, *invalid_values]
    ]
    messages = [envelope("price", payload) for payload in payloads]
    for missing, fill_value in {"zero": 0, "null": None}.items():
        expected = [*valid_cases.values(), *[fill_value] * len(invalid_values)]
        assert read(spark, messages, "usd_price", missing=missing) == expected


def test_block_heights_keep_full_precision_and_hashes_are_unchanged(spark):
    cases = {
        '{"height":"9007199254740993","hash":" Ab "}': (2**53 + 1, " Ab "),
        '{"height":9223372036854775807,"hash":null}': (2**63 - 1, "null"),
        '{"height":9223372036854775808}': (0, ""),
        '{"hash":["a"],"height":1}': (1, ""),
        '{"hash":12}': (0, "12"),
    }
    messages = [envelope("blocktip", payload) for payload in cases]
    assert read(spark, messages, "block_height", "block_hash") == list(cases.values())


def test_timestamps_are_utc_regardless_of_session_time_zone(spark):
    cases = {
        "1709251199999": (datetime(2024, 2, 29, 23, 59, 59, 999_000), 2024022923),
        "1710037800000": (datetime(2024, 3, 10, 2, 30), 2024031002),
        "-1": (datetime(1969, 12, 31, 23, 59, 59, 999_000), 1969123123),
        "null": (datetime(1970, 1, 1), 1970010100),
        "-62135596800000": (datetime(1, 1, 1), 1010100),
        "5617123199999": (datetime(2147, 12, 31, 23, 59, 59, 999_000), 2147123123),
        "5617123200000": (None, None),
        "-62135596800001": (None, None),
    }
    messages = [envelope("price", "{}", timestamp) for timestamp in cases]
    assert read(spark, messages, "event_time", "event_hour") == list(cases.values())


def test_first_matching_rule_determines_rejection_reason(spark):
    cases = {
        None: "malformed_message",
        "{'source':'price'}": "malformed_message",
        '[{"source":"price"}]': "malformed_message",
        '{"Source":"price"}': "missing_source",
        '{"source":"price","data":"{"}': "missing_timestamp",
        '{"source":"price","timestamp":1e15}': "missing_data",
        '{"source":"price","timestamp":1e15,"data":"{"}': "malformed_payload",
        '{"source":"price","timestamp":1e15,"data":null}': "time_out_of_range",
        '{"source":"fee","data":"{"}': None,
        '{"source":null}': None,
    }
    assert read(spark, list(cases), "reason") == list(cases.values())


def test_duplicate_keys_use_last_value_and_trailing_text_is_ignored(spark):
    messages = [
        envelope("price", '{"bitcoin":{"usd":1,"usd":2}}'),
        envelope("price", '{"bitcoin":{"usd":1},"bitcoin":5}'),
        envelope("price", '{"bitcoin":{"usd":3}} and more') + "{and more",
        '{"source":"fees",' + price_message(at(0), 4)[1:],
    ]
    assert read(spark, messages, "usd_price") == [2, 0, 3, 4]


def test_source_tag_with_unicode_escapes_is_routed(spark):
    escaped_message = price_message(at(0), 5).replace("price", "pr\\u0069ce")
    parsed_df = parse_typed_rows(
        make_dataframe(spark, "topic_records", records([escaped_message])), [PRICE]
    )
    assert collect_rows(parsed_df) == [("price", at(0), 2024031000, 5)]


def test_canonical_messages_use_fast_path(spark):
    records_df = make_dataframe(spark, "topic_records", records(CANONICAL_MESSAGES))
    values = [
        row[0][2:]
        for row in collect_rows(
            records_df.select(extract_canonical_values("msg_value", FEEDS))
        )
    ]
    assert values == [["42283"], ["800000", "00ab"], ["30", "4", "3", "2", "1"]]


def test_fast_path_and_parser_agree_on_single_character_edits(spark):
    mutated_messages = [
        message[:position] + character + message[position + delete_count :]
        for message in CANONICAL_MESSAGES
        for position in range(len(message) + 1)
        for delete_count in (0, 1)
        for character in ["", *'09.-e"\\,:{} \n٣']
    ]
    assert_agrees_with_model(spark, mutated_messages)


@pytest.mark.parametrize("missing", ["zero", "null"])
def test_sample_topic_matches_reference_model(spark, sample_dir, missing):
    messages = [
        row[-1] for row in collect_rows(load(spark, sample_dir, "topic_records"))
    ]
    assert_agrees_with_model(spark, messages, missing)


def json_objects(keys: list[str], values) -> st.SearchStrategy[str]:
    members = st.lists(st.tuples(st.sampled_from(keys), values), max_size=5)
    return members.map(
        lambda pairs: "{" + ",".join(f'"{k}":{v}' for k, v in pairs) + "}"
    )


DIGITS = st.from_regex(
    r"-?[0-9]{1,20}(\.[0-9]{1,9})?|[0-9]\.[0-9]{1,4}[eE]-?[0-9]", fullmatch=True
)
STRINGS = st.text('ab 1é\\"', max_size=4).map(compact)
NON_NUMERIC_VALUES = st.sampled_from(["null", "true", "[]", "{}"]) | STRINGS
VALUES = DIGITS | DIGITS.map(compact) | NON_NUMERIC_VALUES
PAYLOADS = st.one_of(
    json_objects(
        ["bitcoin"], json_objects(["usd", "eur"], VALUES) | NON_NUMERIC_VALUES
    ),
    json_objects(["height", "fastestFee", "minimumFee"], VALUES),
    json_objects(["hash"], NON_NUMERIC_VALUES),
)
TIMES = st.just("1710028800000") | VALUES
MESSAGES = st.builds(
    envelope, st.sampled_from(["price", "blocktip", "fees", "x"]), PAYLOADS, TIMES
)


@settings(
    max_examples=8, deadline=None, derandomize=True, suppress_health_check=HealthCheck
)
@given(st.lists(MESSAGES, min_size=30, max_size=30), st.sampled_from(["zero", "null"]))
def test_generated_messages_match_reference_model(spark, messages, missing):
    assert_agrees_with_model(spark, messages, missing)


def test_samples_round_trip_through_message_serialization(spark, sample_dir):
    for feed, samples_df in load_samples(spark, sample_dir).items():
        parsed_df = parse_typed_rows(
            to_messages(samples_df, feed), [feed], missing="null"
        )
        assert_same_rows(parsed_df, collect_rows(samples_df))


def test_new_feed_requires_only_a_declaration(spark):
    fields = (
        Field("depth", "pool.depth", LongType()),
        Field("label", "the label", StringType()),
        Field("ratio", "pool.ratio", DoubleType()),
        Field("usd_price", "usd", IntegerType()),
    )
    feeds = [PRICE, BLOCKTIP, Feed("pool/v2", "pool", fields)]
    payload = {"usd": 8, "pool": {"ratio": "0.5", "depth": 2**40}, "the label": "é"}
    messages = [make_message("pool/v2", at(0), payload), price_message(at(0), 9)]
    rows = read(spark, messages, *(field.column for field in fields), feeds=feeds)
    assert rows == [(2**40, "é", 0.5, 8), (None, None, None, 9)]


def test_unsupported_options_are_rejected(spark):
    messages_df = spark.range(1).select(lit("{}").alias("msg_value"))
    with pytest.raises(ValueError, match="missing"):
        classify_messages(messages_df, missing="skip")
    with pytest.raises(TypeError, match="flag"):
        classify_messages(
            messages_df, [Feed("f", "f", (Field("flag", "flag", BooleanType()),))]
        )


def test_numeric_hash_preserves_original_literal(spark):
    literals = ["1.0", "1e3", "-0", "2.50E+2", "1" * 64]
    template = r'{"hash":7,"note":"\"hash\":8","hash": NUMBER ,"in":{"hash":9}}'
    payloads = [template.replace("NUMBER", literal) for literal in literals]
    messages = [
        compact({"source": "blocktip", "timestamp": 0, "data": data})
        for data in payloads
    ]
    hashes_df = classify_messages(
        make_dataframe(spark, "topic_records", records(messages))
    ).select("block_hash")
    assert_same_rows(hashes_df, [(literal,) for literal in literals])
