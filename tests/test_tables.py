"""Tests for table write guarantees under retries, crashes and catalog loss."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from tests.comparison import assert_same_rows
from tests.faults import crash_in
from tidemark.feeds import FEEDS, PRICE
from tidemark.sources import keyed, scratch
from tidemark.sources.catalog import describe_table
from tidemark.sources.files import Folder
from tidemark.sources.tables import ConcurrentWriteError, Table
from tidemark.sources.versions import Layout
from tidemark.sources.warehouse import Warehouse

TABLE_SCHEMA = "id int, part int"
PARAMETRIZE_LAYOUTS = pytest.mark.parametrize("opener", ["open_plain", "open_parted"])


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, TABLE_SCHEMA)


@pytest.fixture
def open_plain(warehouse):
    return lambda: warehouse.table(
        "plain", StructType.fromDDL("id int not null, part int")
    )


@pytest.fixture
def open_parted(warehouse):
    return lambda: warehouse.table("parted", StructType.fromDDL(TABLE_SCHEMA), "part")


def local(folder: Folder) -> Path:
    return Path(urlsplit(folder.path).path)


def add(table: Table, changes_df, commit: str) -> None:
    table.merge(
        changes_df, lambda existing_df, new_df: existing_df.unionByName(new_df), commit
    )


def test_set_up_creates_external_tables_under_warehouse_root(spark, tmp_path):
    root = tmp_path / "it's a warehouse"
    Warehouse(spark, str(root), "located").set_up()
    table = Warehouse(spark, str(root), "located").feed_table(PRICE)
    assert describe_table(spark, "located.mempool_price")["Type"] == "EXTERNAL"
    assert local(table.versions.home) == root / "located.db" / "mempool_price"
    assert table.schema == PRICE.schema


def test_existing_table_keeps_its_schema_and_data(spark, warehouse, tmp_path):
    name, _ = warehouse.address("plain")
    spark.sql(
        f"CREATE TABLE {name} (note string, id bigint) USING parquet LOCATION '{tmp_path}'"
    )
    spark.sql(f"INSERT INTO {name} VALUES ('was here', 1)")
    table = warehouse.table("plain", StructType.fromDDL(TABLE_SCHEMA))
    table.append_once(spark.range(2, 3), "first")
    assert_same_rows(table.read(), [("was here", 1), (None, 2)])


def test_managed_table_allows_append_but_rejects_replace(
    spark, warehouse, open_parted, rows
):
    rows((1, 1)).write.saveAsTable(
        f"{warehouse.namespace}.parted", "orc", partitionBy="part"
    )
    table = open_parted()
    table.append(rows((2, 1)))
    with pytest.raises(ValueError, match="no external file table"):
        table.replace(rows((3, 1)))
    assert table.layout == Layout("orc", "part")
    assert_same_rows(table.read(), [(1, 1), (2, 1)])


def test_trial_warehouses_are_isolated(spark, warehouse):
    other = Warehouse.for_trial(spark)
    assert (
        other.namespace != warehouse.namespace
        and other.folder.path != warehouse.folder.path
    )


def test_writes_reject_nulls_in_required_columns(open_plain, rows):
    table = open_plain()
    for write in (
        table.append,
        table.replace,
        lambda df: table.append_once(df, "first"),
    ):
        with pytest.raises(Exception, match="plain.id is required"):
            write(rows((1, 1), (None, 1)))
    assert open_plain().read().isEmpty()


@PARAMETRIZE_LAYOUTS
def test_retry_completes_partial_append_idempotently(request, rows, opener):
    open_table = request.getfixturevalue(opener)
    batch = [(1, 1), (1, 1), (1, 1), (2, 2), (3, 3)]
    # Simulate a partial write: the first attempt inserts only some of the batch.
    with crash_in(Table, "_insert", after=True):
        open_table().append_once(rows(*batch[2:4]), "first")
    with pytest.raises(ConcurrentWriteError, match="unfinished append"):
        open_table().replace(open_table().read())
    for _ in range(2):
        open_table().append_once(rows(*batch), "first")
    assert_same_rows(open_table().read(), batch)


def test_append_does_not_commit_or_delete_task_files_of_other_jobs(open_plain, rows):
    table = open_plain()
    # Simulate the output left by a completed task whose job was killed or is still running.
    task_dir = (
        local(table.versions.home)
        / "_temporary"
        / "0"
        / "task_202403100000_0001_m_000000"
    )
    rows((1, 1)).write.parquet(str(task_dir))
    table.append(rows((2, 2)))
    assert_same_rows(table.read(), [(2, 2)])
    assert list(task_dir.parents[1].iterdir()) == [task_dir.parent] and any(
        task_dir.iterdir()
    )


@PARAMETRIZE_LAYOUTS
def test_writer_sees_rewrite_and_skips_applied_commits(request, rows, opener):
    open_table = request.getfixturevalue(opener)
    writer, cleaner = open_table(), open_table()
    writer.append_once(rows((1, 1), (2, 1)), "first")
    cleaner.delete(col("id") == 1, "cleaning", cleaner.snapshot())
    writer.append_once(rows((1, 1), (2, 1)), "first")
    writer.append_once(rows((3, 1), (4, 4)), "second")
    assert_same_rows(open_table().read(), [(2, 1), (3, 1), (4, 4)])


@PARAMETRIZE_LAYOUTS
def test_merge_fails_on_concurrent_append(request, rows, opener):
    open_table = request.getfixturevalue(opener)

    def merge_with_concurrent_append(existing_df, new_df):
        open_table().append(rows((2, 1)))
        return new_df

    with pytest.raises(ConcurrentWriteError):
        open_table().merge(rows((1, 1)), merge_with_concurrent_append, "first")
    assert_same_rows(open_table().read(), [(2, 1)])


def test_interrupted_replace_completes_on_reopen(open_plain, rows):
    table = open_plain()
    table.append(rows((1, 1)))
    with crash_in(Table, "_alter"):
        table.replace(table.read().withColumn("id", col("id") + 1))
    assert_same_rows(table.read(), [(1, 1)])
    assert_same_rows(open_plain().read(), [(2, 1)])
    assert [folder.name for folder in open_plain().superseded()] == ["plain"]


def test_add_column_does_not_rewrite_files(open_plain, rows):
    table = open_plain()
    table.append(rows((1, 1)))
    original_files = set(table.read().inputFiles())
    for _ in range(2):
        table.add_column(StructField("note", StringType()))
    table.append(rows((2, 2)).withColumn("note", lit("new")))
    assert original_files < set(table.read().inputFiles())
    assert_same_rows(table.read(), [(1, 1, None), (2, 2, "new")])


def test_merge_rewrites_only_affected_partitions(open_parted, rows):
    table = open_parted()
    table.replace(rows((1, 1), (2, 2), (3, -3)))
    unaffected_files = {
        path for path in table.read().inputFiles() if "part=2" not in path
    }
    add(table, rows((4, 2)), "first")
    assert unaffected_files < set(table.read().inputFiles())
    assert_same_rows(table.read(), [(1, 1), (2, 2), (4, 2), (3, -3)])


@PARAMETRIZE_LAYOUTS
def test_merge_is_applied_exactly_once_after_crash(request, rows, opener):
    open_table = request.getfixturevalue(opener)
    open_table().replace(rows((1, 1), (2, 2)))

    def merge():
        open_table().merge(
            rows((5, 1), (6, 2)),
            lambda existing_df, new_df: existing_df.union(new_df),
            "first",
        )

    with crash_in(Table, "_alter", on_call=2 if opener == "open_parted" else 1):
        merge()
    merge()
    merge()
    assert_same_rows(open_table().read(), [(1, 1), (2, 2), (5, 1), (6, 2)])


def test_delete_empties_partitions_and_replace_drops_them(open_parted, rows):
    table = open_parted()
    table.replace(rows((1, 1), (2, 2), (3, 3)))
    table.replace_partitions(rows((9, 1)))
    table.delete(col("id") == 2, "first", table.snapshot())
    assert [folder.name for folder in table.superseded()] == ["part=1", "part=2"]
    assert_same_rows(open_parted().read(), [(9, 1), (3, 3)])
    table.replace(rows((4, 4)))
    assert_same_rows(open_parted().read(), [(4, 4)])


@PARAMETRIZE_LAYOUTS
def test_table_is_recovered_after_catalog_loss(spark, request, rows, opener):
    open_table = request.getfixturevalue(opener)
    table = open_table()
    table.replace(rows((1, 1), (2, 2)))
    add(table, rows((3, 2)), "first")
    table.append(rows((4, 2), (5, 5)))
    spark.sql(f"DROP TABLE {table.name}")
    assert_same_rows(open_table().read(), [(1, 1), (2, 2), (3, 2), (4, 2), (5, 5)])


def test_warehouse_lists_stored_tables_missing_from_catalog(
    spark, warehouse, open_plain, open_parted, rows
):
    open_plain().append(rows((1, 1)))
    open_parted().replace(rows((1, 1), (2, 2)))
    add(open_parted(), rows((3, 2)), "first")
    for name in ("plain", "parted"):
        spark.sql(f"DROP TABLE {warehouse.namespace}.{name}")
    row_counts = {name: df.count() for name, df in warehouse.tables().items()}
    assert row_counts == {"plain": 1, "parted": 3, **{feed.table: 0 for feed in FEEDS}}


def test_replace_statement_count_is_independent_of_partition_count(
    open_parted, rows, monkeypatch
):
    table = open_parted()
    statements = []
    df = rows(*((n, n) for n in range(30)))
    table.replace(df)
    monkeypatch.setattr(table, "_alter", statements.append)
    table.replace(df)
    assert len(statements) == 4


def test_keyed_table_keeps_latest_rows_across_compactions(
    spark, warehouse, rows, monkeypatch
):
    monkeypatch.setattr(keyed, "REVISIONS_PER_COMPACTION", 2)
    table = warehouse.keyed_table("latest", StructType.fromDDL(TABLE_SCHEMA), ["id"])
    table.upsert(rows((1, 0), (2, 0), (3, 0)), "first")
    table.revise(rows((2, 0), (3, 0)), rows((3, 0), (4, 0)), "second")
    for i in range(1, 7):
        table.upsert(rows((1, i)), f"c{i}")
    assert_same_rows(table.read(), [(1, 6), (3, 0), (4, 0)])
    assert_same_rows(
        table.before("c6", lambda log_df: log_df.filter("id < 4")), [(1, 5), (3, 0)]
    )
    assert table.log.read().count() == 4 and len(table.log.versions.finished()) == 3

    spark.sql(f"DROP VIEW {table.name}")
    spark.sql(f"DROP TABLE {table.log.name}")
    assert_same_rows(warehouse.tables()["latest"], [(1, 6), (3, 0), (4, 0)])


def test_scratch_path_uses_session_checkpoint_dir(spark):
    path = scratch.new_scratch_path(spark, "probe")
    configured_dir = spark.conf.get(scratch.CHECKPOINT_SETTING, None)
    assert path.startswith(configured_dir or spark.sparkContext.getCheckpointDir())


def test_scratch_path_requires_shared_storage_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors share"):
        scratch.new_scratch_path(spark, "probe")
