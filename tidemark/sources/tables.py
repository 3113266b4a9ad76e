"""External tables with retry-safe writes that avoid duplicate or partial data.

Appends use native Spark inserts and support any format Spark can write. File-based tables are not
transactional, so a rewrite is completed in a new directory before the catalog is pointed at it.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from tidemark.operators.layout import build_key_filter
from tidemark.sources.catalog import (
    describe_table,
    quote_name,
    quote_string_literal,
    table_properties,
)
from tidemark.sources.files import Folder, UniqueDirectory, isolated_append
from tidemark.sources.versions import (
    FILE_FORMATS,
    ONE_OFF_MARKER,
    Layout,
    VersionStore,
    validate_commit_name,
    get_latest_partition_folders,
    generate_commit_name,
)

MAX_ROWS_PER_FILE = 20_000_000

# If a table has this column, it defaults to the date of event_time on write.
DAY_COLUMN = "event_day"

# Commit name for a full rebuild, which does not depend on the table's previous contents.
REBUILD = "rebuild"

# The catalog drops NOT NULL from file tables, so a table property records required columns.
_REQUIRED_PROPERTY = "required.columns"
_VERSION_PROPERTY = "published.version"

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class ConcurrentWriteError(Exception):
    """An append conflicted with a rewrite. No data is lost if the failed job is rerun."""


class RowCountMismatchError(Exception):
    """The number of rows written does not match the source row count."""


class Table:
    """A table that is created if missing. An existing table keeps its schema and layout."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: StructType,
        layout: Layout = Layout(),
    ):
        self.spark = spark
        self.name = name
        self.short_name = name.rpartition(".")[2]
        self.versions = VersionStore(Folder(spark, location))
        self._receipts = Folder(spark, f"{self.versions.home.path}.appends")
        if spark.catalog.tableExists(quote_name(name)):
            self.schema, self.layout = self._adopt(schema)
        else:
            self.schema, self.layout = self._create(schema, layout)
        self._publish()

    def read(self) -> DataFrame:
        return self.spark.table(quote_name(self.name))

    def conform(self, df: DataFrame) -> DataFrame:
        """Reorder and cast columns to the table schema, raising on nulls in required columns.

        Missing nullable columns are filled with null, so adding a column does not break writers.
        """
        source_exprs = {DAY_COLUMN: "event_time"} | {
            name: quote_name(name) for name in df.columns
        }

        def build_cast_expr(field: StructField) -> str:
            expr = source_exprs.get(field.name, "NULL")
            if not field.nullable:
                error_message = quote_string_literal(
                    f"{self.name}.{field.name} is required but was null"
                )
                expr = f"coalesce({expr}, raise_error({error_message}))"
            return f"CAST({expr} AS {field.dataType.simpleString()}) AS {quote_name(field.name)}"

        return df.selectExpr(*map(build_cast_expr, self.schema))

    def add_column(self, field: StructField) -> None:
        """Add a nullable column if missing. Existing files are unchanged and return null for it."""
        if field.name not in self.schema.fieldNames():
            self._alter(f"ADD COLUMNS ({_columns_ddl([field])})")
            self.schema = StructType(
                [*self.schema, StructField(field.name, field.dataType)]
            )

    def append(self, df: DataFrame) -> None:
        self.append_once(df, generate_commit_name("append"))

    def append_once(self, df: DataFrame, commit: str) -> None:
        """Append ``df``, using ``commit`` as the idempotency key.

        Two empty marker files record the start and end of the append. Data file names include the
        commit name, so retrying an interrupted append writes only the missing rows.
        """
        if (self._receipts / f"{validate_commit_name(commit)}.ended").exists():
            return
        if (self.versions.home / "_spark_metadata").exists():
            raise ValueError(
                f"{self.name} belongs to a file sink, which would hide appended rows"
            )
        is_retry = not self._receipts.mark(f"{commit}.begun")
        version, df = self._publish(), self.conform(df)
        self._insert(self._still_missing(df, commit) if is_retry else df, commit)
        if self._publish() != version:
            raise ConcurrentWriteError(
                f"{self.name} was rewritten during the append {commit}"
            )
        self._receipts.mark(f"{commit}.ended")

    @staticmethod
    def appended_by(commit: str) -> Column:
        """Return a predicate matching the rows that :meth:`append_once` wrote for ``commit``.

        It relies on file metadata, so it must be applied directly to a file scan.
        """
        return col("_metadata.file_name").startswith(f"{commit}.part-")

    def snapshot(self) -> tuple[int, int]:
        """Return a concurrency token for ``unchanged_since`` that changes on every write."""
        self.spark.catalog.refreshTable(quote_name(self.name))
        return self._publish(), self._receipts.usage().files

    def replace(
        self,
        df: DataFrame,
        commit: str = REBUILD,
        *,
        expected_rows: int | None = None,
        unchanged_since: tuple[int, int] | None = None,
    ) -> UniqueDirectory:
        """Overwrite the table with ``df`` if the checks pass. ``df`` may read from this table."""
        return self._rewrite(df, commit, None, unchanged_since, expected_rows)

    def merge(
        self, updates_df: DataFrame, merge_fn: MergeFunction, commit: str
    ) -> None:
        """Overwrite the partitions in ``updates_df`` with ``merge_fn(existing_df, updates_df)``.

        The merge is idempotent for a given ``commit``.
        """
        snapshot = self.snapshot()
        existing_df = self.read()
        updates_df = self.conform(updates_df)
        if all(version.commit != commit for version in self.versions.finished()):
            if self.layout.partition:
                existing_df = build_key_filter(updates_df, self.layout.partition)(
                    existing_df
                )
            self._rewrite(merge_fn(existing_df, updates_df), commit, (), snapshot)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``. New partitions are added in one step."""
        self._rewrite(df, generate_commit_name("partitions"), (), None)

    def delete(
        self, condition: Column, commit: str, unchanged_since: tuple[int, int]
    ) -> None:
        """Delete rows matching ``condition``, rewriting only the affected partitions."""
        df, affected_partitions = self.read(), []
        if self.layout.partition:
            partition_col = col(self.layout.partition).cast("string")
            affected_partitions = [
                value
                for (value,) in df.filter(condition)
                .select(partition_col)
                .distinct()
                .collect()
            ]
            df = df.filter(partition_col.isin(affected_partitions))
        self._rewrite(
            df.filter(~condition.eqNullSafe(True)),
            commit,
            affected_partitions,
            unchanged_since,
        )

    def partition_values(self) -> list[str]:
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {quote_name(self.name)}"
        ).collect()
        return [spec.partition("=")[2] for (spec,) in partition_rows]

    def superseded(self) -> list[Folder]:
        """Return superseded data directories, which can be vacuumed once they have no readers."""
        versions = self.versions.finished()
        if not self.layout.partition:
            return [version.folder for version in versions[:-1]]
        active_paths = {
            folder.path
            for folder in get_latest_partition_folders(self.versions.in_use()).values()
        }
        folders = (
            folder
            for version in versions
            for folder in get_latest_partition_folders([version]).values()
        )
        return [folder for folder in folders if folder.path not in active_paths]

    def _create(self, schema: StructType, layout: Layout) -> tuple[StructType, Layout]:
        """Register the table in the catalog. The layout of any existing files takes precedence."""
        base_dir = self.versions.home
        is_new = not base_dir.exists() and not self.versions.latest_number
        layout = layout if is_new else self.versions.layout() or layout
        if layout.partition == DAY_COLUMN and DAY_COLUMN not in schema.fieldNames():
            schema = StructType(
                [*schema, *StructType.fromDDL(f"{DAY_COLUMN} date not null")]
            )
        base_dir.create()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quote_name(self.name)} ({_columns_ddl(schema)})"
            f" USING {quote_name(layout.table_format)} LOCATION {quote_string_literal(base_dir.path)}"
            + (
                f" PARTITIONED BY ({quote_name(layout.partition)})"
                if layout.partition
                else ""
            )
            + f" TBLPROPERTIES ('{_REQUIRED_PROPERTY}' = {quote_string_literal(_required_columns(schema))},"
            f" '{_VERSION_PROPERTY}' = '{0 if is_new else -1}')"
        )
        return schema, layout

    def _adopt(self, declared_schema: StructType) -> tuple[StructType, Layout]:
        metadata = describe_table(self.spark, self.name)
        properties = table_properties(self.spark, self.name)
        required_cols = properties.get(
            _REQUIRED_PROPERTY, _required_columns(declared_schema)
        ).split(",")
        existing_schema = self.read().schema
        fields = [
            StructField(f.name, f.dataType, f.name not in required_cols)
            for f in existing_schema
        ]
        return StructType(fields), Layout(
            metadata["Provider"].lower(), metadata.get("Partition")
        )

    def _insert(self, df: DataFrame, commit: str) -> None:
        if self.layout.table_format in FILE_FORMATS:
            self._insert_files(df, commit)
        else:
            # Format-specific options that tag the write with its commit name.
            commit_options = {
                "iceberg": {"snapshot-property.commit": commit},
                "delta": {"txnAppId": commit, "txnVersion": "0"},
            }
            writer = df.writeTo(quote_name(self.name))
            writer.options(**commit_options.get(self.layout.table_format, {})).append()
        self.spark.catalog.refreshTable(quote_name(self.name))

    def _insert_files(self, df: DataFrame, commit: str) -> None:
        location = Folder(self.spark, describe_table(self.spark, self.name)["Location"])
        with isolated_append(location) as options:
            options["mapreduce.output.basename"] = f"{commit}.part"
            options["maxRecordsPerFile"] = str(MAX_ROWS_PER_FILE)
            options_sql = ", ".join(
                f"`{key}` = '{value}'" for key, value in options.items()
            )
            df.sparkSession.sql(
                f"INSERT INTO IDENTIFIER(:table) WITH ({options_sql}) BY NAME SELECT * FROM {{rows}}",
                args={"table": quote_name(self.name)},
                rows=self._packed(df),
            )

    def _still_missing(self, df: DataFrame, commit: str) -> DataFrame:
        """Return the rows to write when retrying an interrupted append."""
        self.spark.catalog.refreshTable(quote_name(self.name))
        if self.layout.table_format in FILE_FORMATS:
            return df.exceptAll(
                self.read().filter(self.appended_by(commit)).select(df.columns)
            )
        if self.layout.table_format == "iceberg":
            snapshots_df = self.spark.table(f"{quote_name(self.name)}.snapshots")
            return df.filter(
                lit(snapshots_df.filter(col("summary.commit") == commit).isEmpty())
            )
        if self.layout.table_format == "delta":
            return df
        raise ValueError(
            f"cannot tell whether the interrupted append {commit} reached {self.name}"
        )

    def _unfinished(self, commit_glob: str) -> int:
        return self._receipts.count(f"{commit_glob}.begun") - self._receipts.count(
            f"{commit_glob}.ended"
        )

    def _packed(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to coalesce small partitions and split skewed ones."""
        return (
            df.hint("rebalance", self.layout.partition) if self.layout.partition else df
        )

    def _rewrite(
        self,
        df: DataFrame,
        commit: str,
        partitions_to_clear: Sequence[str] | None,
        unchanged_since: tuple[int, int] | None,
        expected_rows: int | None = None,
    ) -> UniqueDirectory:
        """Overwrite the partitions present in ``df`` or listed in ``partitions_to_clear``.

        If ``partitions_to_clear`` is None, overwrite the whole table.
        """
        table_format, partition_col = self.layout
        is_external = describe_table(self.spark, self.name)["Type"] == "EXTERNAL"
        if table_format not in FILE_FORMATS or not is_external:
            raise ValueError(
                f"{self.name} is no external file table; use its own MERGE or DELETE"
            )
        # A retried append identifies its rows by file name, which a rewrite would change.
        if self._unfinished("*") > self._unfinished(f"*{ONE_OFF_MARKER}*"):
            raise ConcurrentWriteError(
                f"{self.name} has an unfinished append; restart its job, or give it up by adding"
                f" its missing .ended receipt to {self._receipts.path}"
            )
        with self.versions.adding(
            commit, is_whole=partitions_to_clear is None or not partition_col
        ) as version_dir:
            writer = self._packed(self.conform(df)).write.format(table_format)
            writer.save(
                version_dir.path,
                partitionBy=partition_col,
                maxRecordsPerFile=MAX_ROWS_PER_FILE,
            )
            for value in partitions_to_clear or ():
                (version_dir / f"{partition_col}={value}").create()
            if expected_rows is not None:
                row_count = self.spark.read.load(
                    version_dir.path, table_format, self.schema
                ).count()
                if row_count != expected_rows:
                    raise RowCountMismatchError(
                        f"{self.name} got {row_count} rows, not {expected_rows}"
                    )
            if unchanged_since and self.snapshot() != unchanged_since:
                raise ConcurrentWriteError(
                    f"{self.name} changed during a rewrite, which was given up"
                )
        self._publish()
        return version_dir

    def _publish(self) -> int:
        """Sync the catalog to the latest version using a fixed number of DDL statements."""
        versions = self.versions.in_use()
        latest = versions[-1].number
        if not latest and not (
            self.layout.partition and self.layout.table_format in FILE_FORMATS
        ):
            return latest
        published = int(
            table_properties(self.spark, self.name).get(_VERSION_PROPERTY, 0)
        )
        if pending := [version for version in versions if version.number > published]:
            if pending[0].is_whole:
                self._alter(
                    f"SET LOCATION {quote_string_literal(pending[0].folder.path)}"
                )
            if self.layout.partition:
                locations = {
                    spec.partition("=")[2]: folder
                    for spec, folder in get_latest_partition_folders(pending).items()
                }
                self._swap(
                    self.partition_values() if pending[0].is_whole else locations,
                    locations,
                )
            self._alter(f"SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{latest}')")
        return latest

    def _swap(
        self, stale_partitions: Iterable[str], locations: dict[str, Folder]
    ) -> None:
        def format_partition_spec(value: str) -> str:
            return f"PARTITION ({quote_name(self.layout.partition)} = {quote_string_literal(value)})"

        if drop_specs := ", ".join(map(format_partition_spec, stale_partitions)):
            self._alter(f"DROP IF EXISTS {drop_specs}")
        if add_specs := [
            f"{format_partition_spec(v)} LOCATION {quote_string_literal(locations[v].path)}"
            for v in sorted(locations)
        ]:
            self._alter(f"ADD {' '.join(add_specs)}")

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {quote_name(self.name)} {clause}")


def register_from_files(spark: SparkSession, name: str, location: str) -> None:
    """Register a missing table if it has data files, inferring the schema from the latest ones."""
    versions = VersionStore(Folder(spark, location))
    if not spark.catalog.tableExists(quote_name(name)) and (
        layout := versions.layout()
    ):
        latest_dir = next(
            v.folder for v in reversed(versions.in_use()) if v.folder.usage().size
        )
        Table(
            spark,
            name,
            location,
            spark.read.load(latest_dir.path, layout.table_format).schema,
        )


def _columns_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{quote_name(f.name)} {f.dataType.simpleString()}" for f in fields
    )


def _required_columns(schema: StructType) -> str:
    return ",".join(field.name for field in schema if not field.nullable)
