"""Helpers for building small document DataFrames. All text is synthetic."""

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "digest",
        "row",
        "key",
        "data",
        "line",
        "lines",
        "place",
        "word",
        "count",
        "start",
    ),
    *(
        "length",
        "rank",
        "score",
        "rate",
        "copies",
        "spans",
        "fingerprint",
        "kept",
        "a.b",
    ),
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(
    rng: Random, num_words: int, alphabet: str = "abcdefghijklmnopé"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def make_edge_case_documents(first_id: int = 1_000) -> list[Document]:
    """Build documents with nulls, blanks, unusual characters, a very long text, and duplicate rows and ids."""
    rng = Random(first_id)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "x",
        "Two WORDS",
        "É é 😀 \x00\x1c\x85 İ",
        "\n\na\n",
    ]
    rows = list(enumerate([*texts, generate_text(rng, 30_000)], start=first_id))
    duplicate_row = (first_id + 50, generate_text(rng, 90))
    extreme_id_rows = [
        (-(2**63), generate_text(rng, 60)),
        (2**63 - 2, generate_text(rng, 60)),
    ]
    duplicate_id_rows = [(first_id + 51, generate_text(rng, 70)) for _ in range(2)]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *extreme_id_rows,
        *duplicate_id_rows,
        (None, generate_text(rng, 80)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Document], num_partitions: int = 2
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text`` and a column for each of ``CONFLICTING_COLUMN_NAMES``."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .select("*", *extra_columns)
    )


def with_extra_columns(rows: Iterable[Document]) -> list[tuple]:
    """Append the extra column values expected from an operator that passes all columns through."""
    return [(*row, *["extra"] * len(CONFLICTING_COLUMN_NAMES)) for row in rows]
