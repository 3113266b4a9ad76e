"""Time travel and schema evolution: read as of an earlier commit, and add columns during a load."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import IntegerType, StructField, StructType

from tidemark.feeds import FEES, PRICE, Feed, Field
from tidemark.functions import clock
from tidemark.ingest.messages import parse_typed_rows
from tidemark.operators.layout import build_key_filter, union_by_name
from tidemark.sources.datasets import load_topic
from tidemark.sources.scratch import materialize
from tidemark.sources.tables import Table
from tidemark.sources.warehouse import Warehouse

EUR_PRICE = Field("eur_price", "bitcoin.eur", IntegerType())


class ClosedPartitionError(Exception):
    """Raised when new records belong to a daily partition that a later commit has closed."""


class FeedHistory:
    """A feed's history table, partitioned by broker append date.

    Each day is published in a single catalog statement after all its files are written, and is
    closed once a later day is committed. Time travel reads need only partition pruning.
    """

    def __init__(self, warehouse: Warehouse, feed: Feed):
        metadata_schema = StructType.fromDDL(
            "record_id bigint, commit_day date not null"
        )
        self.feed = feed
        self.table = warehouse.table(
            f"{feed.table}_history",
            StructType([*feed.schema, *metadata_schema]),
            "commit_day",
        )

    def commit_days(self, records: DataFrame) -> None:
        """Commit records not yet in the table, writing all affected partitions in one pass.

        The latest partition still accepts new records. If any belong to a closed partition,
        :class:`ClosedPartitionError` is raised and nothing is written.
        """
        latest_day = lit(max(self.table.partition_values(), default=None)).cast("date")
        dated_records = records.withColumn("commit_day", clock.day("append_time"))
        df = self._typed(
            dated_records.filter(isnull(latest_day) | (col("commit_day") > latest_day))
        )
        if not (
            overlapping_records := dated_records.filter(col("commit_day") <= latest_day)
        ).isEmpty():
            df = union_by_name([df, self._regrown(overlapping_records, latest_day)])
        self.table.replace_partitions(df)

    def as_of(self, day: date) -> DataFrame:
        """Return the table as of the commit for ``day``."""
        return self.table.read().filter(col("commit_day") <= day)

    def changes(self, start_day: date, end_day: date) -> DataFrame:
        """Return the rows added by commits from ``start_day`` to ``end_day``, inclusive."""
        return self.table.read().filter(col("commit_day").between(start_day, end_day))

    def _typed(self, dated_records: DataFrame) -> DataFrame:
        return parse_typed_rows(
            dated_records, [self.feed], keep=["record_id", "commit_day"]
        )

    def _regrown(self, overlapping_records: DataFrame, latest_day: Column) -> DataFrame:
        """Return the latest partition's existing and new rows, or no rows if no record is new."""
        existing_rows = build_key_filter(overlapping_records, "commit_day")(
            self.table.read()
        )
        new_rows = materialize(
            self._typed(overlapping_records).join(
                existing_rows, "record_id", "left_anti"
            )
        )
        earliest_day = F.min("commit_day")
        day, is_closed = new_rows.agg(earliest_day, earliest_day < latest_day).first()
        if is_closed:
            raise ClosedPartitionError(
                f"{self.table.name} has closed {day}, which has new records"
            )
        return union_by_name(
            [
                new_rows,
                existing_rows.filter((col("commit_day") == latest_day) & bool(day)),
            ]
        )


def add_field(table: Table, feed: Feed, field: Field) -> Feed:
    """Add a payload column to a feed's table and return the updated feed that populates it."""
    table.add_column(StructField(field.column, field.data_type))
    return feed.with_field(field)


def read_as_of_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = date(2024, 3, 12),
    changes: tuple[date, date] = (date(2024, 3, 12), date(2024, 3, 14)),
) -> DataFrame:
    """Load the fee history as daily commits, then read an earlier snapshot and a commit range."""
    history = FeedHistory(Warehouse.for_trial(spark), FEES)
    history.commit_days(load_topic(spark, data_dir))
    reads = {"as_of": history.as_of(as_of), "changes": history.changes(*changes)}
    return union_by_name(
        df.select(lit(name).alias("read_name"), "commit_day", *FEES.columns)
        for name, df in reads.items()
    )


def schema_add_column(
    spark: SparkSession, data_dir: str, *, added_at: datetime = datetime(2024, 3, 14)
) -> DataFrame:
    """Add the euro price column partway through a load, without rewriting existing files."""
    records = load_topic(spark, data_dir)
    is_before_change = col("append_time") < clock.timestamp_ntz_literal(added_at)
    table = Warehouse.for_trial(spark).feed_table(PRICE)
    table.append(parse_typed_rows(records.filter(is_before_change), [PRICE]))
    evolved_feed = add_field(table, PRICE, EUR_PRICE)
    table.append(parse_typed_rows(records.filter(~is_before_change), [evolved_feed]))
    return table.read()
