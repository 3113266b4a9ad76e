"""Document schema conventions and checkpointing helpers shared by the operators.

A document table has an integer ``doc_id`` and a string ``text``. Additional columns may have any
name: reports omit them, and operators that return documents pass them through.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tidemark.session import temporary_settings
from tidemark.sources import scratch
from tidemark.sources.files import Folder, UniqueDirectory

Checkpoint = Callable[[DataFrame], DataFrame]

LONG_MAX = 2**63 - 1
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY = ["id", "digest"]

_CHECKPOINT_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Upstream shuffle files are no longer needed once the data is in shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(column, lit("")).cast("binary")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Wrap each document in a ``row`` struct and add the non-null ``DOCUMENT_KEY`` columns.

    The key orders documents by ``doc_id`` with nulls last and distinguishes different texts with
    the same id. The struct prevents name collisions between input columns and internal columns.
    """
    return docs.select(
        coalesce(col("doc_id").cast("long"), lit(LONG_MAX)).alias("id"),
        xxhash64("doc_id", "text").alias("digest"),
        struct("*").alias("row"),
    )


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, clean up its shuffle files, and return a scan of the data."""
    return _checkpoint_to_parquet(df, scratch.new_scratch_path(df.sparkSession, "rows"))


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[Checkpoint]:
    """Yield a :func:`checkpoint` function whose files are deleted when the ``with`` block exits."""
    temp_dir = UniqueDirectory(Folder(spark, scratch.new_scratch_path(spark, "work")))
    try:
        yield lambda df: _checkpoint_to_parquet(df, UniqueDirectory(temp_dir).path)
    finally:
        temp_dir.remove()


def _checkpoint_to_parquet(df: DataFrame, path: str) -> DataFrame:
    with temporary_settings(df.sparkSession, _CHECKPOINT_SETTINGS):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
