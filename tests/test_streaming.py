"""Streaming jobs give the same result under any batching, arrival order, restart and crash."""

import re
from dataclasses import replace
from functools import partial
from pathlib import Path
from random import Random
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.builders import (
    at,
    fee_message,
    make_dataframe,
    price_message,
    make_record,
    records,
    write_parquet_file,
)
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.faults import crash_in
from tidemark.definitions import load_definition
from tidemark.feeds import FEES, PRICE
from tidemark.functions.clock import HOUR
from tidemark.ingest.backfill import open_quarantine_table
from tidemark.maintenance.retention import FeeRetention
from tidemark.sources import scratch
from tidemark.sources.datasets import SCHEMAS, load
from tidemark.sources.tables import Table
from tidemark.sources.topics import FolderTopic, stream_parquet
from tidemark.sources.versions import Layout
from tidemark.sources.warehouse import DAILY_LAYOUT, Warehouse
from tidemark.streaming import alerts, consumer, dedup, live_tables, priced_fees, uptime
from tidemark.streaming.end_to_end import ingest_responses
from tidemark.streaming.fanout import fanout, run_fanout
from tidemark.streaming.job import StreamJob
from tidemark.streaming.publisher import publisher
from tidemark.streaming.sinks import append_feed, archive_topic
from tidemark.streaming.takeover import stream_resume, take_over


def publishing(responses, warehouse) -> StreamJob:
    topic = FolderTopic(warehouse.spark, (warehouse.folder / "topic").path)
    job = publisher(responses, topic)
    return replace(
        job, result=lambda: job.result().select("cycle_id", "msg_key", "msg_value")
    )


JOBS = {
    "stream_fanout": fanout,
    "stream_dedup": dedup.first_copies,
    "stream_late_rows": live_tables.hourly_lateness,
    "stream_price_candles": live_tables.price_candles,
    "stream_fee_sliding": live_tables.sliding_fees,
    "stream_new_blocks": live_tables.block_sightings,
    "stream_latest_snapshot": live_tables.latest_values,
    "stream_poller_sessions": uptime.poller_sessions,
    "stream_fee_price_join": priced_fees.priced_fees,
    "stream_fee_alerts": alerts.fee_alerts,
    "stream_publish": publishing,
}
DATASETS = {"stream_fee_sliding": "fee_samples", "stream_publish": "poll_responses"}


class Feeder:
    """A source folder, and runs of a job over it that share nothing but checkpoint and tables."""

    def __init__(self, warehouse, folder: Path, build, dataset: str = "topic_records"):
        self.warehouse = warehouse
        self.build = build
        self.dataset = dataset
        self.source = folder / "source"
        self.checkpoint = str(folder / "checkpoint")
        self.source.mkdir()

    def add(self, rows) -> "Feeder":
        number = len(list(self.source.iterdir()))
        write_parquet_file(self.source / f"{number}.parquet", self.dataset, rows)
        return self

    def job(self):
        stream = stream_parquet(
            self.warehouse.spark, str(self.source), SCHEMAS[self.dataset]
        )
        return self.build(stream, self.warehouse)

    def run(self):
        job = self.job()
        job.catch_up(self.checkpoint)
        return job.result()


@pytest.mark.parametrize(
    ("name", "layout"),
    [
        *((name, Layout()) for name in JOBS),
        *(("stream_fanout", layout) for layout in (Layout("orc"), DAILY_LAYOUT)),
    ],
)
def test_result_survives_disorder_restarts_and_crashes(
    spark, tmp_path, awkward_dir, name, layout
):
    dataset = DATASETS.get(name, "topic_records")
    rows = awkward.generate_datasets()[dataset]
    Random(name).shuffle(rows)
    feeder = Feeder(
        Warehouse.for_trial(spark, layout=layout), tmp_path, JOBS[name], dataset
    )
    third = len(rows) // 3

    feeder.add(rows[:third]).run()
    # This crash comes after the batch has been stored and before the checkpoint records that.
    with crash_in(StreamJob, "_store_batch", after=True):
        feeder.add(rows[third:-third]).run()
    feeder.run()
    # This one comes while the batch is being stored, just after its first write.
    writer = (FolderTopic, "write") if name == "stream_publish" else (Table, "_insert")
    with crash_in(*writer, after=True):
        feeder.add(rows[-third:]).run()
    result = feeder.run()
    assert_matches_sql(result, load_definition(name), awkward_dir)
    assert all(path.endswith(layout.table_format) for path in result.inputFiles())


@pytest.mark.parametrize(
    ("query", "repeats"), [(alerts.stream_fee_alerts, 0), (stream_resume, 1)]
)
def test_a_topic_is_streamed_in_batches_where_it_lies(
    spark, tmp_path, monkeypatch, query, repeats
):
    rows = awkward.generate_datasets()["topic_records"]
    for number in range(3):
        path = tmp_path / "topic_records.parquet" / f"{number}.parquet"
        write_parquet_file(path, "topic_records", rows[number::3])
    awkward.write_datasets(
        tmp_path, {"group_offsets": awkward.generate_datasets()["group_offsets"]}
    )
    batches, store = [], StreamJob._store_batch

    def counting(job, batch, number):
        batches.append(number)
        store(job, batch, number)

    monkeypatch.setattr(StreamJob, "_store_batch", counting)
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path / "scratch"))
    assert_matches_sql(
        query(spark, str(tmp_path)), load_definition(query.__name__), tmp_path
    )
    assert batches == [0] * repeats + [0, 1, 2]
    files = tmp_path.glob("scratch/**/*.parquet")
    written = [path for path in files if "quarantine" not in path.parts]
    assert written and not any(
        "msg_value" in pq.read_schema(path).names for path in written
    )


@pytest.mark.parametrize(
    "build",
    [
        priced_fees.priced_fees,
        uptime.poller_sessions,
        live_tables.latest_values,
        alerts.fee_alerts,
    ],
)
def test_a_batch_writes_no_more_than_it_changes(warehouse, tmp_path, build):
    def rows_written() -> int:
        files = Path(urlsplit(warehouse.folder.path).path).rglob("*.parquet")
        return sum(pq.read_metadata(path).num_rows for path in files)

    texts = price_message(at(0), 7), fee_message(at(1), 60)
    feeder = Feeder(warehouse, tmp_path, build)
    feeder.add(
        [make_record(n, texts[n % 2], poller=n // 2) for n in range(10_000)]
    ).run()
    before = rows_written()
    feeder.add([make_record(10_000, fee_message(at(2), 20), at(2), poller=9)]).run()
    assert before >= 5_000 and 1 <= rows_written() - before <= 2


def test_a_following_job_checkpoints_every_ten_seconds(warehouse, tmp_path):
    feeder = Feeder(warehouse, tmp_path, fanout)
    query = feeder.job().start(feeder.checkpoint)
    try:
        assert query._jsq.streamingQuery().trigger().intervalMs() == 10_000
    finally:
        query.stop()


def test_a_successor_starts_behind_the_committed_offsets(spark, warehouse, tmp_path):
    def land(*offsets: int) -> None:
        rows = [
            make_record(n, price_message(at(0), n), partition=n % 2) for n in offsets
        ]
        write_parquet_file(
            tmp_path / "topic" / f"{offsets[0]}.parquet", "topic_records", rows
        )

    def drain(checkpoint: str):
        return consumer.consume(
            str(tmp_path / "topic"), warehouse, str(tmp_path / checkpoint), "g"
        )

    known = make_dataframe(spark, "group_offsets", [("g", 0, 2), ("other", 5, 77)])
    consumer.commit_offsets(consumer.offsets_table(warehouse), known)
    land(0, 1, 2, 3, 6)
    with crash_in(Table, "_insert", on_call=2):
        drain("first")
    assert ("g", 0, 2) in collect_rows(consumer.offsets_table(warehouse).read())
    assert_same_rows(
        drain("first"), [(0, 2, 7, 2, 0, 0), (1, 4, 4, 0, 0, 0), (5, 0, 0, 0, 0, 0)]
    )
    land(9)
    assert_same_rows(
        drain("second"), [(0, 7, 7, 0, 0, 0), (1, 4, 10, 1, 0, 0), (5, 0, 0, 0, 0, 0)]
    )
    assert_same_rows(warehouse.samples()[PRICE].select("usd_price"), [(2,), (6,), (9,)])
    assert ("other", 5, 77) in collect_rows(consumer.offsets_table(warehouse).read())


def test_a_message_waits_for_missing_attempts_and_is_sent_once(
    warehouse, tmp_path, monkeypatch
):
    def attempt(endpoint: str, number: int, status: int) -> tuple:
        return 1, 7, endpoint, number, status, number, 0, "b"

    # Without the look at the topic, the stream's own state has to prevent repeats.
    monkeypatch.setattr(
        "tidemark.streaming.publisher.unpublished", lambda messages, *_: messages
    )
    feeder = Feeder(warehouse, tmp_path, publishing, "poll_responses")
    assert (
        collect_rows(
            feeder.add([attempt("price", 2, 200), attempt("tip_hash", 1, 200)]).run()
        )
        == []
    )
    assert feeder.add([attempt("price", 1, 429)]).run().count() == 1
    sent = feeder.add([attempt("price", 1, 429), attempt("tip_height", 1, 200)]).run()
    assert_same_rows(sent.select("msg_key"), [("price",), ("blocktip",)])


def test_stored_unrouted_and_quarantined_records_add_up(warehouse, tmp_path):
    rows = awkward.generate_datasets()["topic_records"]
    feeder = Feeder(warehouse, tmp_path, fanout).add(rows)
    job = feeder.job()
    counts = job.catch_up(feeder.checkpoint).lastProgress.observedMetrics["verdicts"]
    assert counts.routed == job.result().count()
    assert counts.bad == open_quarantine_table(warehouse).read().count() > 0
    assert counts.routed + counts.unrouted + counts.bad == len(rows)


def test_tables_without_new_rows_get_no_files(warehouse, tmp_path):
    stored = (
        Feeder(warehouse, tmp_path, fanout)
        .add(records([price_message(at(0), 1)]))
        .run()
    )
    assert len(stored.inputFiles()) == 1
    assert open_quarantine_table(warehouse).read().inputFiles() == []


def test_a_new_checkpoint_is_not_mistaken_for_a_retry(warehouse, tmp_path):
    feeder = Feeder(warehouse, tmp_path, fanout).add(records([price_message(at(0), 1)]))
    feeder.run()
    assert (
        run_fanout(str(feeder.source), warehouse, str(tmp_path / "another")).count()
        == 2
    )


def test_fail_mode_stops_before_the_bad_batch_is_stored(warehouse, tmp_path):
    feeder = Feeder(warehouse, tmp_path, partial(fanout, on_bad="fail"))
    feeder.add([make_record(1, price_message(at(0), 1))]).run()
    with pytest.raises(
        StreamingQueryException, match=re.escape("offset 3 (missing_source)")
    ):
        feeder.add(
            [make_record(2, price_message(at(0), 2)), make_record(3, "{}")]
        ).run()
    assert feeder.job().result().count() == 1


def test_a_running_job_picks_up_new_files(warehouse, tmp_path):
    feeder = Feeder(warehouse, tmp_path, fanout)
    job = feeder.job()
    query = job.start(feeder.checkpoint, interval="100 milliseconds")
    try:
        for number in (1, 2):
            arriving = tmp_path / f"{number}.parquet"
            write_parquet_file(
                arriving, "topic_records", records([price_message(at(0), number)])
            )
            arriving.rename(feeder.source / arriving.name)
            query.processAllAvailable()
            assert job.result().count() == number
    finally:
        query.stop()


@pytest.mark.parametrize("layout", [Layout(), DAILY_LAYOUT])
def test_a_running_job_follows_its_table_through_retention(spark, tmp_path, layout):
    warehouse = Warehouse.for_trial(spark, layout=layout)
    feeder = Feeder(warehouse, tmp_path, fanout)
    query = feeder.job().start(feeder.checkpoint, interval="100 milliseconds")
    retention = FeeRetention(warehouse.feed_table(FEES), warehouse)
    try:
        for fee in (1, 2):
            arriving = tmp_path / f"{fee}.parquet"
            write_parquet_file(
                arriving,
                "topic_records",
                records(fee_message(at(m), fee) for m in (0, 90)),
            )
            arriving.rename(feeder.source / arriving.name)
            query.processAllAvailable()
            retention.enforce(at(60))
    finally:
        query.stop()
    history = retention.history().select("grain", "fee_sum")
    assert_same_rows(history, [("hour", 3), ("raw", 1), ("raw", 2)])


def test_group_offsets_count_only_at_the_first_start(spark, warehouse, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    checkpoint = str(tmp_path / "checkpoint")

    def run(offsets: range, group_offset: int) -> list[int]:
        rows = [
            make_record(n, price_message(at(0), n), partition=n % 2) for n in offsets
        ]
        write_parquet_file(
            tmp_path / "topic" / f"{offsets.start}.parquet", "topic_records", rows
        )
        committed = make_dataframe(
            spark, "group_offsets", [("g", 0, group_offset), ("g", 1, None)]
        )
        job = fanout(take_over(topic, committed, "g", checkpoint), warehouse)
        job.catch_up(checkpoint)
        return sorted(row.usd_price for row in job.result().collect())

    assert run(range(6), group_offset=2) == [2, 4]
    assert run(range(6, 8), group_offset=99) == [2, 4, 6, 7]


def test_bounded_deduplication_forgets_old_messages_but_keeps_late_ones(
    warehouse, tmp_path
):
    repeated = price_message(at(0), 1)
    late = price_message(at(days=-300), 2)
    feeder = Feeder(warehouse, tmp_path, partial(dedup.first_copies, forget_after=HOUR))
    feeder.add([make_record(1, repeated, at(0))]).run()
    assert (
        feeder.add([make_record(2, repeated, at(30)), make_record(3, late, at(600))])
        .run()
        .count()
        == 2
    )
    stored = feeder.add([make_record(4, repeated, at(601))]).run()
    assert_same_rows(stored.select("usd_price"), [(1,), (1,), (2,)])


def test_a_late_record_joins_two_sessions_across_midnight(warehouse, tmp_path):
    feeder = Feeder(warehouse, tmp_path, uptime.poller_sessions)
    assert (
        feeder.add([make_record(1, None, at(-15)), make_record(2, None, at(15))])
        .run()
        .count()
        == 2
    )
    assert collect_rows(feeder.add([make_record(3, None, at(0))]).run()) == [
        (1, at(-15), at(15), 3)
    ]


def test_a_late_price_revises_a_fee_of_the_next_day(warehouse, tmp_path):
    feeder = Feeder(warehouse, tmp_path, priced_fees.priced_fees)
    unpriced = feeder.add([make_record(1, fee_message(at(1), 20))]).run()
    assert collect_rows(unpriced) == [(1, 1, at(1), 20, None, None)]
    late = [
        make_record(2, price_message(at(-1), 7)),
        make_record(3, price_message(at(0), 9), poller=2),
    ]
    with crash_in(Table, "_insert", on_call=2):
        feeder.add(late).run()
    assert collect_rows(feeder.run()) == [(1, 1, at(1), 20, at(-1), 7)]


def test_alerts_survive_a_crash_between_their_two_writes(warehouse, tmp_path):
    def fees(first: int, *values: int) -> list[tuple]:
        return [
            make_record(n, fee_message(at(0), fee))
            for n, fee in enumerate(values, start=first)
        ]

    feeder = Feeder(warehouse, tmp_path, alerts.fee_alerts)
    with crash_in(Table, "_insert", on_call=2):
        feeder.add(fees(1, 10, 50, 36)).run()
    feeder.run()
    changes = feeder.add(fees(4, 90, 0, 35, 49)).run().select("record_id", "alert")
    assert_same_rows(changes, [(2, "raised"), (6, "cleared")])


def test_the_whole_chain_can_be_run_twice(spark, warehouse, tmp_path, awkward_dir):
    responses = load(spark, awkward_dir, "poll_responses")
    quarantined = []
    for _ in range(2):
        rows = ingest_responses(
            responses, str(tmp_path / "topic"), warehouse, str(tmp_path / "c")
        )
        assert_matches_sql(rows, load_definition("responses_to_tables"), awkward_dir)
        quarantined.append(open_quarantine_table(warehouse).read().count())
    assert quarantined[0] == quarantined[1] > 0


def test_a_single_feed_is_appended_behind_the_rows_of_other_writers(
    warehouse, tmp_path
):
    feeder = Feeder(
        warehouse, tmp_path, lambda rows, tables: append_feed(rows, PRICE, tables)
    )
    feeder.add(records([price_message(at(0), 1), "{}"]))
    run_fanout(str(feeder.source), warehouse, str(tmp_path / "earlier"))
    feeder.run()
    stored = feeder.add(records([price_message(at(0), 2)])).run()
    assert_same_rows(stored.select("usd_price"), [(1,), (1,), (2,)])
    assert (
        open_quarantine_table(warehouse, "mempool_price_quarantine").read().count() == 1
    )


def test_landing_refuses_to_hide_records_that_are_there(spark, awkward_dir, tmp_path):
    stream = stream_parquet(spark, str(tmp_path), SCHEMAS["topic_records"])
    with pytest.raises(ValueError, match="did not land"):
        archive_topic(stream, awkward_dir, str(tmp_path / "checkpoint"))
