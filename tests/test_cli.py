"""End-to-end CLI tests, from raw API responses to SQL query results."""

import pytest

from tests.builders import at, fee_message, price_message, records, write_parquet_file
from tests.comparison import connect_duckdb, collect_rows
from tidemark.cli import main
from tidemark.definitions import load_definition
from tidemark.functions.clock import epoch_millis
from tidemark.plans.coverage import hourly_coverage
from tidemark.sources.datasets import dataset_path, load


@pytest.fixture
def tables(spark, tmp_path) -> list[str]:
    return ["--warehouse", str(tmp_path / "warehouse"), "--namespace", tmp_path.name]


def count(data_dir: str, query_name: str, condition: str = "true") -> int:
    sql = f"SELECT count(*) FROM ({load_definition(query_name)}) WHERE {condition}"
    return connect_duckdb(data_dir).execute(sql).fetchone()[0]


def test_publish_stream_maintain_and_query(spark, tmp_path, awkward_dir, tables):
    topic_args = ["--topic", str(tmp_path / "topic")]
    response_args = ["--responses", dataset_path(awkward_dir, "poll_responses")]
    checkpoint_args = ["--checkpoint", str(tmp_path / "checkpoint")]
    sql = "SELECT count(*) FROM mempool_fee WHERE fastest_fee >= :fee"
    for command in [
        ["setup", *tables],
        [
            "publish",
            *response_args,
            *topic_args,
            "--checkpoint",
            str(tmp_path / "publishing"),
        ],
        ["publish", *response_args, *topic_args],
        ["stream", *topic_args, *checkpoint_args, *tables],
        ["ingest", *response_args, *topic_args, *checkpoint_args, *tables],
        ["replay", *topic_args, *tables],
        [
            "repair-prices",
            "--archive",
            dataset_path(awkward_dir, "price_archive"),
            *tables,
        ],
        ["redrive", *tables],
        ["compact", *tables],
        ["retain", "--cutoff", "2024-03-10", *tables],
        [
            "sql",
            sql,
            "--param",
            "fee=30",
            "--output",
            str(tmp_path / "answer"),
            *tables,
        ],
    ]:
        assert main(command) == 0
    recent_high_fee_filter = "fastest_fee >= 30 AND event_hour >= 2024031000"
    expected_count = count(awkward_dir, "responses_to_tables", recent_high_fee_filter)
    assert (
        collect_rows(spark.read.parquet(str(tmp_path / "answer")))
        == [(expected_count,)]
        and expected_count > 0
    )

    coverage_df = hourly_coverage(
        spark, str(tmp_path / "warehouse" / f"{tmp_path.name}.db")
    )
    fee_row_count = spark.table(f"{tmp_path.name}.mempool_fee").count()
    assert sum(row.fees_count for row in coverage_df.collect()) == fee_row_count


def test_land_takeover_and_live_commands(spark, tmp_path, awkward_dir, tables):
    topic_args = ["--topic", dataset_path(awkward_dir, "topic_records")]
    offsets_path = dataset_path(awkward_dir, "group_offsets")
    commands = [
        ["land", "--data", str(tmp_path / "landed")],
        ["stream", "--take-over", "table_writer", offsets_path, *tables],
        ["live", "candles", *tables],
        ["live", "sliding-fees", *tables],
    ]
    for index, command in enumerate(commands):
        assert (
            main(
                [
                    *command,
                    *topic_args,
                    "--checkpoint",
                    str(tmp_path / f"checkpoint{index}"),
                ]
            )
            == 0
        )
    landed_df = load(spark, tmp_path / "landed", "topic_records")
    assert landed_df.count() == count(awkward_dir, "source_topic")
    fees_df = spark.table(f"{tmp_path.name}.mempool_fee")
    assert fees_df.count() == count(awkward_dir, "stream_resume", "source = 'fees'")
    candles_df = spark.table(f"{tmp_path.name}.price_candles")
    assert candles_df.count() == count(awkward_dir, "stream_price_candles")
    windows = spark.table(f"{tmp_path.name}.sliding_fees").collect()
    valid_fee_count = count(awkward_dir, "fee_rows", "fastest_fee > 0")
    assert sum(window.samples for window in windows) == 6 * valid_fee_count


def test_maintenance_of_migrated_tables_preserves_unaffected_partitions(
    spark, tmp_path, tables
):
    messages = [
        builder(at(days=day), 5)
        for builder in (price_message, fee_message)
        for day in (0, 1)
    ]
    write_parquet_file(
        tmp_path / "topic" / "0.parquet", "topic_records", records(messages)
    )
    write_parquet_file(
        tmp_path / "archive.parquet",
        "price_archive",
        [("price", epoch_millis(at(0)), 6.0)],
    )
    stream_args = [
        "--topic",
        str(tmp_path / "topic"),
        "--checkpoint",
        str(tmp_path / "checkpoint"),
    ]
    assert (
        main(
            [
                "consume",
                "--group",
                "g",
                "--start",
                "earliest",
                "--flat",
                *stream_args,
                *tables,
            ]
        )
        == 0
    )
    target_args = [*tables, "--namespace", f"{tmp_path.name}_orc"]
    assert main(["migrate", tmp_path.name, "--format", "orc", *target_args]) == 0

    for table, command in [
        (
            "mempool_price",
            ["repair-prices", "--archive", str(tmp_path / "archive.parquet")],
        ),
        ("mempool_fee", ["retain", "--cutoff", "2024-03-11"]),
    ]:
        files_before = set(spark.table(f"{target_args[-1]}.{table}").inputFiles())
        assert main([*command, *target_args]) == 0
        [unchanged_file] = files_before & set(
            spark.table(f"{target_args[-1]}.{table}").inputFiles()
        )
        assert (
            len(files_before) == 2
            and "event_day=2024-03-11" in unchanged_file
            and unchanged_file.endswith(".orc")
        )


def test_load_reports_bad_message_and_exits_nonzero(awkward_dir, tables, capsys):
    assert (
        main(["load", "--topic", dataset_path(awkward_dir, "topic_records"), *tables])
        == 1
    )
    assert "bad message in partition 0 at offset" in capsys.readouterr().err


def test_named_queries_are_listed_and_run(spark, awkward_dir, capsys):
    assert main(["list"]) == 0
    assert "hourly_market" in capsys.readouterr().out
    assert main(["query", "hourly_market", "--data", awkward_dir, "--show", "1"]) == 0
    assert "avg_fastest_fee" in capsys.readouterr().out
