"""Tests for the idempotency and crash recovery of maintenance jobs."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.builders import at, fee_message, make_fee_sample, make_dataframe, make_record
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.faults import crash_in
from tests.query_plans import get_final_plan
from tidemark.definitions import load_definition
from tidemark.feeds import FEES, PRICE
from tidemark.ingest.backfill import quarantine
from tidemark.ingest.messages import parse_typed_rows
from tidemark.maintenance.candles import CandleTable
from tidemark.maintenance.compaction import compact, compact_in_place
from tidemark.maintenance.history import FeedHistory, ClosedPartitionError
from tidemark.maintenance.migration import migrate
from tidemark.maintenance.redrive import QuarantineRedrive
from tidemark.maintenance.repair import (
    upsert_archive,
    insert_missing,
    price_archive_upsert,
)
from tidemark.maintenance.retention import FeeRetention, retention_downsample
from tidemark.plans.fee_levels import unpivot_tiers, pivot_tiers_by_hour
from tidemark.plans.prices import hourly_candles
from tidemark.sources.datasets import load
from tidemark.sources.tables import RowCountMismatchError, Table
from tidemark.sources.versions import Layout
from tidemark.sources.warehouse import Warehouse


def test_rerun_completes_interrupted_replay(spark, warehouse, awkward_dir):
    parsed_df = parse_typed_rows(load(spark, awkward_dir, "topic_records"))
    with crash_in(Table, "_insert", on_call=2):
        insert_missing(parsed_df, warehouse.set_up(), "first")
    insert_missing(parsed_df, warehouse.set_up(), "second")
    assert_same_rows(warehouse.set_up().read(), set(collect_rows(parsed_df)))


def test_archive_upsert_is_idempotent_and_recovers_from_crash(
    spark, warehouse, awkward_dir
):
    archive_df = load(spark, awkward_dir, "price_archive")
    warehouse.feed_table(PRICE).append(load(spark, awkward_dir, "price_samples"))
    with crash_in(Table, "_alter", on_call=2):
        upsert_archive(archive_df, warehouse.feed_table(PRICE), warehouse)
    for _ in range(2):
        upsert_archive(archive_df, warehouse.feed_table(PRICE), warehouse)
    expected_sql = (
        f"SELECT * EXCLUDE (outcome) FROM ({load_definition('price_archive_upsert')})"
    )
    assert_matches_sql(warehouse.feed_table(PRICE).read(), expected_sql, awkward_dir)


def test_archive_upsert_rewrites_only_affected_partitions(
    spark, warehouse, awkward_dir
):
    price_table = compact(load(spark, awkward_dir, "price_samples"), PRICE, warehouse)
    files_before = set(price_table.read().inputFiles())
    upsert_archive(
        make_dataframe(spark, "price_archive", [("price", 1, 5.0)]),
        price_table,
        warehouse,
    )
    changed_files = files_before ^ set(price_table.read().inputFiles())
    assert {path.rsplit("/", 2)[1] for path in changed_files} == {
        "event_day=1970-01-01"
    }


def test_invalid_archive_rows_are_written_to_rejects_table(spark, warehouse):
    invalid_rows = [
        (None, 1, 5.0),
        ("price", -1, 5.0),
        ("price", 1, float("nan")),
        ("price", 2, None),
    ]
    archive_df = make_dataframe(
        spark, "price_archive", [*invalid_rows, ("price", 1, 5.0)]
    )
    upsert_archive(archive_df, warehouse.feed_table(PRICE), warehouse)
    assert_same_rows(
        spark.table(f"{warehouse.namespace}.price_archive_rejects"), invalid_rows
    )


def test_history_commits_are_atomic_idempotent_and_stable(spark, warehouse):
    rows = [
        make_record(day, fee_message(at(0), day), at(days=day)) for day in (1, 2, 3)
    ]
    records_df = make_dataframe(spark, "topic_records", rows)
    history = FeedHistory(warehouse, FEES)
    history.commit_days(records_df.filter("record_id = 1"))
    with crash_in(Table, "_alter", on_call=2):
        history.commit_days(records_df)
    assert collect_rows(history.as_of(date.max).select("fastest_fee")) == [(1,)]

    history = FeedHistory(warehouse, FEES)
    history.commit_days(records_df)
    second_day = date(2024, 3, 12)
    assert_same_rows(history.as_of(second_day).select("fastest_fee"), [(1,), (2,)])
    assert_same_rows(
        history.changes(second_day, date.max).select("fastest_fee"), [(2,), (3,)]
    )


def test_history_appends_to_latest_partition_but_rejects_closed_partitions(
    spark, warehouse
):
    def commit_and_count(*days: int) -> int:
        rows = [
            make_record(n, fee_message(at(0), 9), at(days=day))
            for n, day in enumerate(days)
        ]
        history = FeedHistory(warehouse, FEES)
        history.commit_days(make_dataframe(spark, "topic_records", rows))
        return history.as_of(date.max).count()

    assert [
        commit_and_count(1),
        commit_and_count(1, 1, 1, 2),
        commit_and_count(1, 1, 1, 2),
    ] == [1, 4, 4]
    with pytest.raises(ClosedPartitionError, match="2024-03-11"):
        commit_and_count(1, 1, 1, 2, 1)


def test_compaction_overwrites_with_one_file_per_partition_and_supports_pruning(
    spark, warehouse, awkward_dir
):
    fragmented_df = load(spark, awkward_dir, "fee_samples").repartition(16)
    compact(
        make_dataframe(spark, "fee_samples", [make_fee_sample(at(days=99), 1)]),
        FEES,
        warehouse,
    )
    compacted_df = compact(fragmented_df, FEES, warehouse).read()
    assert_same_rows(compacted_df.drop("event_day"), collect_rows(fragmented_df))
    assert set(
        Counter(path.rsplit("/", 2)[1] for path in compacted_df.inputFiles()).values()
    ) == {1}

    single_day_df = compacted_df.filter(col("event_day") == date(2024, 3, 10))
    assert "InMemoryFileIndex(1 paths)" in get_final_plan(single_day_df)


def test_compaction_preserves_existing_table_on_row_count_mismatch(
    spark, warehouse, monkeypatch
):
    fees_df = make_dataframe(spark, "fee_samples", [make_fee_sample(at(0), 1)] * 2)
    compacted_table = compact(fees_df, FEES, warehouse)
    monkeypatch.setattr(Table, "_packed", lambda _, df: df.distinct())
    with pytest.raises(RowCountMismatchError):
        compact(fees_df, FEES, warehouse)
    assert (
        warehouse.table(compacted_table.short_name, compacted_table.schema)
        .read()
        .count()
        == 2
    )


def test_alternating_compaction_and_retention_counts_each_sample_once(spark, warehouse):
    fees_df = make_dataframe(
        spark,
        "fee_samples",
        [make_fee_sample(at(0), 1), make_fee_sample(at(days=1), 2)],
    )
    for _ in range(2):
        retention = FeeRetention(compact(fees_df, FEES, warehouse), warehouse)
        retention.enforce(at(60))
        compact_in_place(retention.samples)
        assert_same_rows(
            retention.history().select("grain", "samples"), [("hour", 1), ("raw", 1)]
        )


@pytest.mark.parametrize(
    ("query", "table", "day"),
    [
        (price_archive_upsert, PRICE.table, "2024-03-05"),
        (retention_downsample, FEES.table, "2024-03-13"),
    ],
)
def test_unaffected_partitions_keep_original_files(
    spark, awkward_dir, query, table, day
):
    files = query(spark, awkward_dir).inputFiles()
    assert any(f"/{table}/event_day={day}/" in path for path in files)


def test_migration_is_idempotent_after_crash_and_new_appends(spark):
    samples = {
        FEES: make_dataframe(spark, "fee_samples", [make_fee_sample(at(0), None)] * 2)
    }
    target = Warehouse.for_trial(spark, layout=Layout("orc"))
    with crash_in(Table, "_insert", after=True):
        migrate(samples, target)
    migrate(samples, target).append(samples)
    assert (
        collect_rows(migrate(samples, target).read())
        == [make_fee_sample(at(0), None)] * 4
    )


def test_migration_into_non_empty_table_fails_row_count_check(spark, warehouse):
    samples = {FEES: make_dataframe(spark, "fee_samples", [make_fee_sample(at(0), 1)])}
    warehouse.set_up().append(samples)
    with pytest.raises(RowCountMismatchError, match="2 rows, not 1"):
        migrate(samples, warehouse)


def test_redrive_writes_each_recovered_row_once(spark, warehouse):
    # Synthetic invalid messages: a missing timestamp, a timestamp in the wrong unit, and so on.
    messages = [
        '{"source":"price","data":"{\\"bitcoin\\":{\\"usd\\":5}}"}',
        '{"source":"price","timestamp":1710028800000000,"data":""}',
        '{"source":"price"}',
        "{}",
    ]
    rows = [
        make_record(n, message, at(microseconds=1_999))
        for n, message in enumerate(messages)
    ]
    quarantine(make_dataframe(spark, "topic_records", rows[1:]), warehouse)
    with crash_in(Table, "_insert", on_call=2):
        QuarantineRedrive(warehouse).retry()
    quarantine(make_dataframe(spark, "topic_records", rows[:2]), warehouse)
    for _ in range(2):
        QuarantineRedrive(warehouse).retry()
    stored_df = warehouse.samples()[PRICE].select("event_time", "usd_price")
    assert_same_rows(stored_df, [(at(milliseconds=1), 5), (at(milliseconds=1), 0)])
    assert_same_rows(
        QuarantineRedrive(warehouse)
        .report()
        .select("record_id", "first_reason", "open_reason", "source"),
        [
            (0, "missing_timestamp", None, "price"),
            (1, "time_out_of_range", None, "price"),
            (2, "missing_timestamp", "missing_data", None),
            (3, "missing_source", "missing_source", None),
        ],
    )


def test_retention_counts_each_sample_once_despite_crashes_and_late_data(
    spark, warehouse
):
    def make_retention() -> FeeRetention:
        return FeeRetention(warehouse.feed_table(FEES), warehouse)

    def append_fees(*fees: tuple[int, int]) -> None:
        rows = [make_fee_sample(at(minute), fee) for minute, fee in fees]
        make_retention().samples.append(make_dataframe(spark, "fee_samples", rows))

    def read_history():
        return make_retention().history().select("grain", "samples", "fee_sum")

    append_fees((1, 10), (2, 0), (60, 30))
    with crash_in(Table, "delete"):
        make_retention().enforce(at(60))
    assert_same_rows(read_history(), [("raw", 1, 10), ("raw", 1, None), ("raw", 1, 30)])

    for late_fee in (100, 1_000):
        append_fees((3, late_fee))
        make_retention().enforce(at(60))
    make_retention().enforce(at(60))
    assert_same_rows(read_history(), [("hour", 4, 1_110), ("raw", 1, 30)])
    assert collect_rows(make_retention().samples.read()) == [
        make_fee_sample(at(60), 30)
    ]


def test_retention_does_not_rewrite_partitions_after_cutoff(spark, warehouse):
    rows = [
        make_fee_sample(at(minute, days=day), 9)
        for day in (-1, 0, 1)
        for minute in (0, 90)
    ]
    retention = FeeRetention(
        compact(make_dataframe(spark, "fee_samples", rows), FEES, warehouse), warehouse
    )
    latest_day_files = {
        path for path in retention.samples.read().inputFiles() if "2024-03-11" in path
    }
    with crash_in(Table, "delete"):
        retention.enforce(at(60))
    retention.enforce(at(60))
    assert latest_day_files and latest_day_files < set(
        retention.samples.read().inputFiles()
    )
    assert_same_rows(retention.samples.read().drop("event_day"), rows[3:])
    assert sum(row.samples for row in retention.summaries().collect()) == 3


def test_incremental_candle_updates_match_full_rebuild(spark, warehouse, awkward_dir):
    rows = collect_rows(load(spark, awkward_dir, "price_samples"))
    initial_df, *batches = (
        make_dataframe(spark, "price_samples", rows[start::3]) for start in range(3)
    )
    CandleTable(warehouse).rebuild(initial_df)
    for batch_id in (1, 0, 1):
        CandleTable(warehouse).absorb(batches[batch_id], str(batch_id))
    expected_df = hourly_candles(load(spark, awkward_dir, "price_samples"))
    assert_same_rows(CandleTable(warehouse).read(), collect_rows(expected_df))


def test_saving_report_overwrites_existing_table(spark, warehouse):
    for fastest_fee in (7, None):
        fees_df = make_dataframe(
            spark, "fee_samples", [make_fee_sample(at(0), fastest_fee)] * 2
        )
        table = warehouse.save(
            "fee_tier_peaks", pivot_tiers_by_hour(unpivot_tiers(fees_df))
        )
    assert collect_rows(table.read()) == [(2024031000, None, 4, 3, 2, 1)]
