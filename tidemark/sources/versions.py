"""Versioned table storage: a base directory plus one write-once directory per rewrite.

Nothing is overwritten in place. Each rewrite goes to a new directory and is committed by a
completion marker. Interrupted rewrites are therefore invisible, and a retry can detect that it has
already committed. A version replaces either the whole table or only the partitions it contains.
"""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidemark.sources.files import Folder, UniqueDirectory

# Plain file formats. Other table formats are handled by their own connectors.
FILE_FORMATS = ("parquet", "orc", "avro", "json")

# Marks the name of a commit that is never retried.
ONE_OFF_MARKER = "--"


class Layout(NamedTuple):
    """A table's format and optional partition column, which must be a non-null date or integer."""

    table_format: str = "parquet"
    partition: str | None = None


class TableVersion(NamedTuple):
    number: int
    is_whole: bool
    commit: str
    folder: Folder


def generate_commit_name(prefix: str) -> str:
    """Generate a unique commit name for a write that is safe to repeat without deduplication."""
    return f"{prefix}{ONE_OFF_MARKER}{uuid4().hex}"


def validate_commit_name(commit: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][\w-]*", commit, re.ASCII):
        raise ValueError(
            f"a commit name has only letters, digits, - and _, not {commit!r}"
        )
    return commit


def get_latest_partition_folders(versions: Iterable[TableVersion]) -> dict[str, Folder]:
    """Map each partition to its directory in the last of ``versions`` that contains it."""
    return {name: v.folder / name for v in versions for name in v.folder.names("*=*")}


class VersionStore:
    """Manages a table's version directories, named ``NUMBER.SCOPE.COMMIT.ATTEMPT``.

    They are stored alongside the base directory, ``home``, which is version 0.
    """

    def __init__(self, base_dir: Folder):
        self.home = base_dir
        self._parent = Folder(base_dir.spark, f"{base_dir.path}.versions")

    def finished(self) -> list[TableVersion]:
        versions = [TableVersion(0, True, "", self.home)]
        for name in self._parent.names():
            number, scope, commit, _ = name.split(".")
            version_dir = self._parent / name
            if (version_dir / "_FINISHED").exists():
                versions.append(
                    TableVersion(int(number), scope == "whole", commit, version_dir)
                )
        return versions

    def in_use(self) -> list[TableVersion]:
        """Return the latest full-table version and all subsequent partition-level versions."""
        versions = self.finished()
        return versions[max(i for i, v in enumerate(versions) if v.is_whole) :]

    @property
    def latest_number(self) -> int:
        return self.finished()[-1].number

    @contextmanager
    def adding(self, commit: str, is_whole: bool = True) -> Iterator[UniqueDirectory]:
        """Yield a new directory and commit it as the next version if the block succeeds."""
        label = f"{'whole' if is_whole else 'partial'}.{validate_commit_name(commit)}"
        version_dir = UniqueDirectory(
            self._parent, f"{self.latest_number + 1:012d}.{label}."
        )
        yield version_dir
        version_dir.mark("_FINISHED")

    def layout(self) -> Layout | None:
        """Infer the layout from the data files, or return None if there are none."""
        for folder in self._data_folders():
            column, is_partition, _ = folder.name.partition("=")
            for table_format in FILE_FORMATS:
                if folder.count(f"[^._]*.{table_format}"):
                    return Layout(table_format, column if is_partition else None)
        return None

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the current data files, bypassing the catalog and omitting the partition column."""
        reader = self.home.spark.read.format((self.layout() or Layout()).table_format)
        return reader.schema(schema).load(
            [folder.path for folder in self._data_folders()]
        )

    def _data_folders(self) -> list[Folder]:
        versions = self.in_use()
        return list(get_latest_partition_folders(versions).values()) or [
            versions[0].folder
        ]
