"""Table setup job and a column inventory of the resulting catalog tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct

from tidemark.operators.layout import union_by_name
from tidemark.sources.datasets import load_samples
from tidemark.sources.tables import Table
from tidemark.sources.warehouse import NAMESPACE, Warehouse


def column_inventory(table: Table) -> DataFrame:
    """Return one row per table column with its definition, row count and null count."""
    columns = [
        struct(
            lit(table.short_name).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(not field.nullable).alias("is_required"),
            count("*").alias("row_count"),
            count_if(isnull(field.name)).alias("null_count"),
        )
        for ordinal, field in enumerate(table.schema, start=1)
    ]
    return table.read().agg(array(*columns).alias("columns")).select(inline("columns"))


def init_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the feed tables, rerun setup, and return their column inventory.

    The second setup finds the existing tables and reads their definitions from the catalog.
    """
    warehouse = Warehouse.for_trial(spark, NAMESPACE)
    warehouse.set_up().append(load_samples(spark, data_dir))
    return union_by_name(map(column_inventory, warehouse.set_up().values()))
