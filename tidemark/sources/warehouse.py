"""A catalog namespace whose tables are stored under a single directory."""

from collections.abc import Container, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from tidemark.feeds import FEEDS, Feed
from tidemark.operators.layout import union_by_name
from tidemark.session import run_concurrently
from tidemark.sources import scratch
from tidemark.sources.catalog import ensure_namespace, is_in_memory_catalog, quote_name
from tidemark.sources.files import Folder
from tidemark.sources.keyed import LOG_SUFFIX, KeyedTable, create_view
from tidemark.sources.tables import DAY_COLUMN, Table, register_from_files
from tidemark.sources.versions import Layout

# The namespace in which readers expect the feed tables.
NAMESPACE = "mempool"

DAILY_LAYOUT = Layout(partition=DAY_COLUMN)


class Warehouse:
    """Opens tables at ``ROOT/NAMESPACE.db/NAME``, creating the namespace and tables as needed.

    ``layout`` applies to new feed tables. ``catalog_name`` overrides the namespace's name in the
    catalog without changing its directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = NAMESPACE,
        *,
        layout: Layout = Layout(),
        catalog_name: str | None = None,
    ):
        self.spark = spark
        self.layout = layout
        self.namespace = catalog_name or namespace
        self.folder = (Folder(spark, root) / f"{namespace}.db").qualified()
        ensure_namespace(spark, self.namespace, self.folder.path)

    @classmethod
    def for_trial(
        cls, spark: SparkSession, namespace: str = "trial", layout: Layout = Layout()
    ) -> "Warehouse":
        """Create an empty, isolated warehouse in scratch storage.

        ``namespace`` is used as is only if the catalog is in-memory, and so private to this
        application, and the name is available. Otherwise a unique suffix is appended.
        """
        root = scratch.new_scratch_path(spark, "warehouse")
        suffix = root.rpartition("-")[2]
        if is_in_memory_catalog(spark) and not spark.catalog.databaseExists(namespace):
            warehouse = cls(spark, root, namespace, layout=layout)
            if suffix in spark.catalog.getDatabase(namespace).locationUri:
                return warehouse
        return cls(
            spark, root, namespace, layout=layout, catalog_name=f"{namespace}_{suffix}"
        )

    def table(
        self, name: str, schema: StructType, partition_col: str | None = None
    ) -> Table:
        return Table(
            self.spark, *self.address(name), schema, Layout(partition=partition_col)
        )

    def keyed_table(
        self, name: str, schema: StructType, key_cols: Sequence[str]
    ) -> KeyedTable:
        return KeyedTable(self.spark, *self.address(name), schema, key_cols)

    def save(self, name: str, df: DataFrame) -> Table:
        """Save ``df`` as the table ``name``, overwriting any existing data."""
        table = self.table(name, df.schema)
        table.replace(df)
        return table

    def feed_table(
        self, feed: Feed, lineage_fields: Sequence[StructField] = ()
    ) -> Table:
        """Open a feed's table. Any ``lineage_fields``, such as the log offset, come first."""
        schema = StructType([*lineage_fields, *feed.schema])
        return Table(self.spark, *self.address(feed.table), schema, self.layout)

    def set_up(
        self, feeds: Sequence[Feed] = FEEDS, lineage_fields: Sequence[StructField] = ()
    ) -> "FeedTables":
        """Open or create each feed's table. Safe to rerun on tables that already contain data."""
        return FeedTables(
            {feed: self.feed_table(feed, lineage_fields) for feed in feeds}
        )

    def samples(self, feeds: Sequence[Feed] = FEEDS) -> dict[Feed, DataFrame]:
        """Return the stored rows for each feed."""
        return {feed: self.feed_table(feed).read().drop(DAY_COLUMN) for feed in feeds}

    def tables(self) -> dict[str, DataFrame]:
        """Return a DataFrame for every table in the namespace, keyed by table name.

        An in-memory catalog does not persist across applications, so in that case tables from
        earlier runs are first re-registered from their directories.
        """
        if is_in_memory_catalog(self.spark):
            for name in self.folder.names():
                if "." not in name:
                    register_from_files(self.spark, *self.address(name))
        self.set_up()
        table_rows = self.spark.sql(
            f"SHOW TABLES IN {quote_name(self.namespace)}"
        ).collect()
        names = [row.tableName for row in table_rows if not row.isTemporary]
        for view in [
            name.removesuffix(LOG_SUFFIX) for name in names if name.endswith(LOG_SUFFIX)
        ]:
            create_view(self.spark, self.address(view)[0])
            names.append(view)
        return {
            name: self.spark.table(quote_name(self.address(name)[0])) for name in names
        }

    def address(self, name: str) -> tuple[str, str]:
        """Return a table's qualified name and storage location."""
        return f"{self.namespace}.{name}", (self.folder / name).path


class FeedTables(dict[Feed, Table]):
    """A mapping of feeds to tables that are read and written together."""

    @property
    def spark(self) -> SparkSession:
        return next(iter(self.values())).spark

    def read(self) -> DataFrame:
        """Union all feed tables by column name, filling missing columns with null."""
        return union_by_name(table.read().drop(DAY_COLUMN) for table in self.values())

    def append(self, samples: Mapping[Feed, DataFrame]) -> None:
        run_concurrently(
            self.spark, lambda feed: self[feed].append(samples[feed]), samples
        )

    def route(
        self, df: DataFrame, tags: Container[str] | None = None
    ) -> list[tuple[Table, DataFrame]]:
        """Split typed rows by feed and pair each subset with its target table.

        Pass the ``tags`` present in ``df`` to avoid writing empty files to the other tables.
        """
        feeds = [feed for feed in self if tags is None or feed.tag in tags]
        return [(self[feed], df.filter(col("source") == feed.tag)) for feed in feeds]


def append_all_idempotent(
    writes: Sequence[tuple[Table, DataFrame]], commit: str
) -> None:
    """Append to several tables concurrently. A retry completes any unfinished appends."""

    def append_to_table(write: tuple[Table, DataFrame]) -> None:
        table, df = write
        table.append_once(df, commit)

    if writes:
        run_concurrently(writes[0][0].spark, append_to_table, writes)
