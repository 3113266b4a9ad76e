"""Merge-on-read tables with one current row per key, where updates write only changed rows.

Changes are appended to the changelog table ``NAME_revisions``, and the view ``NAME`` exposes the
latest row for each key. The changelog is periodically compacted to those rows.
"""

from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, zeroifnull
from pyspark.sql.types import StructType

from tidemark.operators.layout import union_by_name
from tidemark.sources.catalog import quote_name
from tidemark.sources.files import UniqueDirectory
from tidemark.sources.tables import ConcurrentWriteError, Table

LOG_SUFFIX = "_revisions"

# Minimum compaction interval (one hour of batches). The changelog must also have doubled in size.
REVISIONS_PER_COMPACTION = 360

# In the changelog schema, all columns before these are key columns.
_METADATA_COLUMNS = "revision bigint, written_by string, is_removed boolean"


class KeyedTable:
    """A table that supports upserts. Keys must be non-null and have a single writer at a time."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: StructType,
        key: Sequence[str],
    ):
        self.name = name
        self.key = list(key)
        self.columns = schema.fieldNames()
        value_fields = [field for field in schema if field.name not in key]
        fields = [
            *(schema[name] for name in key),
            *StructType.fromDDL(_METADATA_COLUMNS),
            *value_fields,
        ]
        self.log = Table(
            spark, name + LOG_SUFFIX, location + LOG_SUFFIX, StructType(fields)
        )
        create_view(spark, name)
        self._revision: int | None = None
        self._compactions: list[UniqueDirectory] = []
        self._compacted_size = 0

    def read(self) -> DataFrame:
        return self.log.spark.table(quote_name(self.name)).select(self.columns)

    def before(
        self, commit_id: str, filter_log: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the current rows, ignoring writes from earlier attempts at ``commit_id``.

        If ``filter_log`` keeps a changelog row, it must also keep all later revisions of that key.
        """
        prior_log = self.log.read().filter(col("written_by") != commit_id)
        return self._current(filter_log(prior_log)).select(self.columns)

    def upsert(self, rows: DataFrame, commit_id: str) -> None:
        """Upsert rows by appending a new revision. This is idempotent as seen by readers."""
        if self._revision is None:
            self._revision = (
                self.log.read().agg(zeroifnull(F.max("revision"))).first()[0]
            )
        self._revision += 1
        if self._revision % REVISIONS_PER_COMPACTION == 0:
            self._compact(commit_id)
        metadata = {"revision": lit(self._revision), "written_by": lit(commit_id)}
        self.log.append(rows.withColumns(metadata))

    def revise(self, old: DataFrame, new: DataFrame, commit_id: str) -> None:
        """Replace the current rows ``old`` with ``new``, writing only changes and tombstones."""
        row = struct(*self.columns)
        dfs = [
            old.select(*self.key, row.alias("old")),
            new.select(*self.key, row.alias("new")),
        ]
        paired = (
            union_by_name(dfs)
            .groupBy(self.key)
            .agg(*(F.max(c).alias(c) for c in ("old", "new")))
        )
        changes = paired.filter(~col("old").eqNullSafe(col("new"))).select(
            coalesce("new", "old").alias("row"), isnull("new").alias("is_removed")
        )
        self.upsert(changes.select("row.*", "is_removed"), commit_id)

    def _current(self, log: DataFrame) -> DataFrame:
        return log.sparkSession.sql(_current_rows_sql("{log}", self.key), log=log)

    def _compact(self, commit_id: str) -> None:
        """Compact the changelog, excluding the in-flight commit so a retry sees the prior state."""
        log_size = self.log.versions.in_use()[0].folder.usage().size
        if log_size < 2 * self._compacted_size:
            return
        snapshot = self.log.snapshot()
        rows = self._current(self.log.read().filter(col("written_by") != commit_id))
        with suppress(ConcurrentWriteError):
            compacted_dir = self.log.replace(
                rows.orderBy("revision"), unchanged_since=snapshot
            )
            self._compactions.append(compacted_dir)
            self._compacted_size = compacted_dir.usage().size
        # Retain the previous directory, since readers may still be using it.
        while len(self._compactions) > 2:
            self._compactions.pop(0).remove()


def create_view(spark: SparkSession, name: str) -> None:
    """Create the view ``NAME`` over the current rows of ``NAME_revisions`` if it does not exist."""
    log = quote_name(name + LOG_SUFFIX)
    columns = spark.table(log).columns
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {quote_name(name)} AS"
        " SELECT * EXCEPT (revision, written_by, is_removed)"
        f" FROM ({_current_rows_sql(log, columns[: columns.index('revision')])})"
    )


def _current_rows_sql(log: str, key: Sequence[str]) -> str:
    window_spec = (
        f"PARTITION BY {', '.join(map(quote_name, key))} ORDER BY revision DESC"
    )
    return (
        f"SELECT * EXCEPT (_age) FROM (SELECT *, row_number() OVER ({window_spec}) AS _age"
        f" FROM {log}) WHERE _age = 1 AND is_removed IS NOT TRUE"
    )
