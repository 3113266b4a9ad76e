r"""External tables over comma-delimited text, as exported by Hive-style tools.

The format has no quoting or escaping: every comma is a delimiter, and ``\N`` means null. Spark's
CSV reader always has a quote character and a column limit, and would parse ``NaN`` or ``1.5f``
as numbers. Instead, the external table ``NAME_lines`` exposes raw lines, and the view ``NAME``
splits them and applies the declared schema. Blank and whitespace-only lines are skipped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.types import (
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tidemark.sources import scratch
from tidemark.sources.catalog import quote_name, quote_string_literal
from tidemark.sources.datasets import load
from tidemark.sources.files import Folder
from tidemark.sources.warehouse import Warehouse

# Example table used to smoke-test a new catalog.
EXAMPLE_NAMESPACE = "test_db"
EXAMPLE_TABLE = "example_table"
EXAMPLE_SCHEMA = StructType(
    [
        StructField("id", IntegerType()),
        StructField("name", StringType()),
        StructField("price", DoubleType()),
    ]
)

_NULL_FIELD = r"\N"
_NOT_BLANK = r"\S"
_TYPE_PATTERNS = {
    IntegralType: r"\A[+-]?[0-9]+\z",
    FractionalType: r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z",
}


class DelimitedTable:
    """An external table over a folder of delimited files. Dropping it leaves the files in place."""

    def __init__(
        self, warehouse: Warehouse, name: str, folder: str, schema: StructType
    ):
        self.spark = warehouse.spark
        self.name, _ = warehouse.address(name)
        self.lines = f"{self.name}_lines"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quote_name(self.lines)} (value string) USING text"
            f" LOCATION {quote_string_literal(Folder(self.spark, folder).qualified().path)}"
        )
        columns = ", ".join(_typed(index, field) for index, field in enumerate(schema))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quote_name(self.name)} AS SELECT {columns} FROM ("
            f"SELECT split(value, ',', {len(schema) + 1}) AS _fields FROM {quote_name(self.lines)}"
            f" WHERE value RLIKE {quote_string_literal(_NOT_BLANK)})"
        )

    def read(self) -> DataFrame:
        """Read with the declared schema. Unparseable fields become null and their rows are kept."""
        return self.spark.table(quote_name(self.name))


def write_lines(lines: DataFrame, folder: str) -> None:
    """Append each ``line_text`` to a folder of UTF-8 text files, stripping embedded line breaks."""
    lines.select(regexp_replace("line_text", r"[\r\n]", "")).write.mode("append").text(
        folder
    )


def _typed(index: int, field: StructField) -> str:
    raw_expr = f"nullif(get(_fields, {index}), {quote_string_literal(_NULL_FIELD)})"
    pattern = next(
        (p for dtype, p in _TYPE_PATTERNS.items() if isinstance(field.dataType, dtype)),
        "(?s).",
    )
    validated_expr = (
        f"if({raw_expr} RLIKE {quote_string_literal(pattern)}, {raw_expr}, NULL)"
    )
    return f"try_cast({validated_expr} AS {field.dataType.simpleString()}) AS {quote_name(field.name)}"


def query_external_delimited_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query exported text as an external catalog table, without converting the files."""
    folder = scratch.new_scratch_path(spark, "delimited")
    write_lines(load(spark, data_dir, "delimited_lines"), folder)
    warehouse = Warehouse.for_trial(spark, EXAMPLE_NAMESPACE)
    return DelimitedTable(warehouse, EXAMPLE_TABLE, folder, EXAMPLE_SCHEMA).read()
