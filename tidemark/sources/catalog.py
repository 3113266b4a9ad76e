"""Helpers for Spark SQL catalog operations."""

from pyspark.sql import SparkSession


def quote_name(name: str) -> str:
    """Quote each part of a dot-separated name as a SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def quote_string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in_memory_catalog(spark: SparkSession) -> bool:
    """Return whether the session uses an in-memory catalog rather than a shared metastore."""
    return spark.conf.get("spark.sql.catalogImplementation") == "in-memory"


def ensure_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create the namespace at ``location`` if it does not already exist."""
    existing_namespaces = {
        row.namespace for row in spark.sql("SHOW NAMESPACES").collect()
    }
    if name.lower() not in existing_namespaces:
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote_name(name)} LOCATION {quote_string_literal(location)}"
        )


def describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    """Return table metadata: ``Type``, ``Provider``, ``Location`` and any ``Partition`` column."""
    rows = [
        row[:2]
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").collect()
    ]
    labels = [label for label, _ in rows]
    details = dict(rows[labels.index("# Detailed Table Information") :])
    if "# col_name" in labels:
        details["Partition"] = labels[labels.index("# col_name") + 1]
    return details


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {quote_name(name)}").collect())
