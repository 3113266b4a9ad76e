"""Tests for the output and idempotency of batch ingestion jobs."""

import json
from datetime import UTC
from types import SimpleNamespace

import pytest

from tests.builders import (
    at,
    fee_message,
    make_dataframe,
    make_message,
    price_message,
    make_record,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.faults import crash_in
from tests.query_plans import get_plan
from tidemark.feeds import BACKLOG, FEES, PRICE
from tidemark.ingest.backfill import backfill
from tidemark.ingest.delimited import EXAMPLE_SCHEMA, DelimitedTable, write_lines
from tidemark.ingest.publish import (
    build_messages,
    resolve_request_outcomes,
    publish,
    unpublished,
)
from tidemark.ingest.strict import BadMessageError, load_strictly
from tidemark.sources.datasets import load
from tidemark.sources.tables import Table
from tidemark.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)
from tidemark.streaming.takeover import starting_offsets


def attempts(
    cycle_id: int, endpoint: str, statuses: list, body: str = "b"
) -> list[tuple]:
    numbered_statuses = enumerate(statuses, start=1)
    return [
        (cycle_id, 7, endpoint, attempt, status, attempt, 0, body)
        for attempt, status in numbered_statuses
    ]


def test_retries_only_throttled_requests_up_to_five_times(spark):
    status_sequences = [
        [200],
        [429] * 5 + [200],
        [429] * 6 + [200],
        [500, 200],
        [429, None, 200],
    ]
    rows = [
        row
        for cycle, statuses in enumerate(status_sequences)
        for row in attempts(cycle, "price", statuses)
    ]
    outcomes_df = resolve_request_outcomes(
        make_dataframe(spark, "poll_responses", rows)
    ).orderBy("cycle_id")
    assert collect_rows(outcomes_df.select("outcome", "attempt")) == [
        ("admitted", 1),
        ("admitted", 6),
        ("throttled", None),
        ("http_error", 1),
        ("no_response", 2),
    ]


def test_poll_cycle_stops_at_first_failure(spark):
    rows = [
        *attempts(1, "price", [429, 200], '{"a":\r\n"é"}'),
        *attempts(1, "tip_height", [200]),
        *attempts(1, "tip_hash", [503]),
        *attempts(1, "fees", [200]),
    ]
    messages_df = build_messages(make_dataframe(spark, "poll_responses", rows)).select(
        "msg_key", "msg_value"
    )
    expected_message = '{"source":"price","timestamp":2,"data":"{\\"a\\":\\"é\\"}"}'
    assert collect_rows(messages_df) == [("price", expected_message)]


def test_publish_rerun_appends_only_new_messages(spark, awkward_dir, tmp_path):
    responses_df = load(spark, awkward_dir, "poll_responses")
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for batch_df in (
        responses_df.filter("endpoint = 'price'"),
        responses_df,
        responses_df,
    ):
        publish(batch_df, topic)
    expected_df = build_messages(responses_df)
    assert_same_rows(
        topic.read().select(expected_df.columns), collect_rows(expected_df)
    )


def test_cycle_range_filter_is_pushed_down_to_topic_scan(spark, tmp_path):
    responses_df = make_dataframe(
        spark, "poll_responses", attempts(7, "price", [200]) + attempts(9, "x", [1])
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    publish(responses_df, topic)
    plan = get_plan(unpublished(build_messages(responses_df), topic, responses_df))
    assert "GreaterThanOrEqual(cycle_id,7), LessThanOrEqual(cycle_id,9)" in plan


def test_publish_assigns_increasing_offsets_for_incremental_strict_loads(
    spark, warehouse, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for cycles in ([8, 9], [1]):
        bodies = {cycle: f'{{"bitcoin":{{"usd":{cycle}}}}}' for cycle in cycles}
        rows = [
            row
            for cycle in cycles
            for row in attempts(cycle, "price", [200], bodies[cycle])
        ]
        publish(make_dataframe(spark, "poll_responses", rows), topic)
        load_strictly(topic.read(), warehouse)
    assert read_stored_values(warehouse) == [1, 8, 9]
    assert topic.read().dropna().select("record_id").distinct().count() == 3


def test_backfill_stores_its_manifest_without_record_ids(spark, warehouse):
    message = make_message(
        "backlog", at(0), {"count": "12", "vsize": 2**40, "ladder": [[1, 2]]}
    )
    manifest_df = backfill(
        make_dataframe(spark, "topic_records", [make_record(5, message)]),
        BACKLOG,
        warehouse,
    )
    expected_row = ("backlog", at(0), 2024031000, 12, 2**40)
    assert collect_rows(manifest_df) == [(5, *expected_row)]
    assert collect_rows(spark.table(f"{warehouse.namespace}.mempool_backlog")) == [
        expected_row
    ]


def make_strict_load_records(spark, second_message: str):
    messages = [price_message(at(0), 1), second_message, price_message(at(0), 3)]
    rows = [make_record(offset, message) for offset, message in enumerate(messages)]
    return make_dataframe(
        spark,
        "topic_records",
        [*rows, make_record(9, fee_message(at(0), 9), partition=1)],
    )


def read_stored_values(warehouse) -> list[int]:
    samples = warehouse.samples()
    return sorted(
        row[3] for feed in (PRICE, FEES) for row in collect_rows(samples[feed])
    )


def test_strict_load_stops_at_bad_message_and_resumes_after_fix(spark, warehouse):
    for _ in range(2):
        with pytest.raises(
            BadMessageError, match=r"partition 0 at offset 1 \(missing_source\)"
        ):
            load_strictly(make_strict_load_records(spark, "{}"), warehouse)
        assert read_stored_values(warehouse) == [1, 9]
    report_df = load_strictly(
        make_strict_load_records(spark, price_message(at(0), 2)), warehouse
    )
    assert read_stored_values(warehouse) == [1, 2, 3, 9]
    assert report_df.filter("failed").isEmpty()


def test_strict_load_error_lists_every_failed_partition(spark, warehouse):
    records_df = make_dataframe(
        spark, "topic_records", [make_record(n, "{}", partition=n) for n in range(25)]
    )
    with pytest.raises(BadMessageError) as exc_info:
        load_strictly(records_df, warehouse)
    assert all(
        f"partition {n} at offset {n} (" in str(exc_info.value) for n in range(25)
    )


def test_strict_load_recovers_from_crash_without_data_loss_or_duplicates(
    spark, warehouse
):
    records_df = make_strict_load_records(spark, price_message(at(0), 2))
    with crash_in(Table, "_insert", after=True):
        load_strictly(records_df, warehouse, [PRICE, FEES])
    load_strictly(records_df, warehouse)
    assert read_stored_values(warehouse) == [1, 2, 3, 9]


def test_dropping_external_table_preserves_files(spark, warehouse, tmp_path):
    location = str(tmp_path / "lines")
    write_lines(make_dataframe(spark, "delimited_lines", [(1, "7,bolt,x")]), location)
    spark.sql(
        f"DROP TABLE {DelimitedTable(warehouse, 'lines', location, EXAMPLE_SCHEMA).lines}"
    )
    recreated_table = DelimitedTable(warehouse, "lines", location, EXAMPLE_SCHEMA)
    assert collect_rows(recreated_table.read()) == [(7, "bolt", None)]


def test_delimited_table_queried_by_name_parses_any_line_into_typed_columns(
    spark, warehouse, tmp_path
):
    lines = ["1,wide,1.5" + "," * 1_100_000, "2,\uffffa,2.5", "\x01", " \t"]
    write_lines(
        make_dataframe(spark, "delimited_lines", list(enumerate(lines))), str(tmp_path)
    )
    parsed_df = spark.table(
        DelimitedTable(warehouse, "lines", str(tmp_path), EXAMPLE_SCHEMA).name
    )
    assert parsed_df.schema.simpleString() == "struct<id:int,name:string,price:double>"
    assert_same_rows(
        parsed_df, [(1, "wide", 1.5), (2, "\uffffa", 2.5), (None, None, None)]
    )


def test_client_options_pass_through_to_kafka_connector(spark):
    options = {
        "kafka.group.id": "audit",
        "kafka.security.protocol": "SSL",
        "minPartitions": "3",
    }
    topic = open_topic(spark, "kafka://one.invalid:9092", options)
    assert (
        options.items()
        <= topic.stream_options().items() & topic.write_options().items()
    )


def test_kafka_takeover_offsets_match_broker_partitions(spark, tmp_path, monkeypatch):
    # Stub Kafka consumer: partition 0 has records and partition 1 is empty.
    consumer = SimpleNamespace(
        partitionsFor=lambda topic: [
            SimpleNamespace(partition=lambda n=n: n) for n in (0, 1)
        ],
        beginningOffsets=lambda partitions: dict(zip(partitions, [3, 0])),
        endOffsets=lambda partitions: dict(zip(partitions, [9, 0])),
        close=lambda: None,
    )
    jvm_stubs = {
        "org.apache.kafka.common.TopicPartition": lambda *args: args,
        "org.apache.kafka.clients.consumer.KafkaConsumer": lambda config: consumer,
    }
    for class_name, stub in jvm_stubs.items():
        monkeypatch.setitem(vars(spark._jvm), class_name, stub)
    committed_df = make_dataframe(
        spark, "group_offsets", [("group", 0, 5), ("group", 8, 1)]
    )
    offsets_df = starting_offsets(
        KafkaTopic(spark, "one.invalid:9092"), committed_df, "group", tmp_path
    )
    assert_same_rows(offsets_df, [(0, 5), (1, 0)])


def test_kafka_url_is_parsed_into_connector_options(spark):
    topic = open_topic(spark, "kafka://one.invalid:9092,two.invalid:9092")
    assert topic == KafkaTopic(spark, "one.invalid:9092,two.invalid:9092", "mempool")
    assert topic.write_options()["kafka.acks"] == "all"
    assert topic.stream_options()["startingOffsets"] == "earliest"
    offsets_df = make_dataframe(
        spark, "group_offsets", [("group", 0, 5), ("group", 2, 7)]
    )
    offsets = json.loads(topic.stream_options(offsets_df)["startingOffsets"])
    assert offsets == {"mempool": {"0": 5, "2": 7}}


def test_messages_round_trip_through_kafka_schema(spark):
    messages_df = build_messages(
        make_dataframe(spark, "poll_responses", attempts(3, "price", [200], "é"))
    )
    sent_row = to_kafka(messages_df).first()
    headers = [tuple(header) for header in sent_row.headers]
    received_df = spark.createDataFrame(
        [
            (
                sent_row.key.encode(),
                sent_row.value.encode(),
                2,
                1,
                at(150).replace(tzinfo=UTC),
                headers,
            )
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp,"
        " headers array<struct<key: string, value: binary>>",
    )
    assert collect_rows(from_kafka(received_df)) == [
        (65_538, 2, 1, at(150), 7, "price", sent_row.value, 3)
    ]
