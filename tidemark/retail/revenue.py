"""Revenue reports on the sample warehouse: one scan-heavy and one join-heavy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, when, year

from tidemark.sources.datasets import load


def totals_by_line_status(lineitem: DataFrame) -> DataFrame:
    """Aggregate quantities, prices, discounts and charges by return flag and line status."""
    return lineitem.groupBy("l_returnflag", "l_linestatus").agg(
        count("*").alias("line_count"),
        F.sum("l_quantity").alias("sum_qty"),
        F.sum("l_extendedprice").alias("sum_base_price"),
        F.sum(_net_price()).alias("sum_disc_price"),
        F.sum(_net_price() * (1 + col("l_tax"))).alias("sum_charge"),
        avg("l_quantity").alias("avg_qty"),
        avg("l_extendedprice").alias("avg_price"),
        avg("l_discount").alias("avg_disc"),
    )


def revenue_by_nation(
    lineitem: DataFrame,
    orders: DataFrame,
    customer: DataFrame,
    supplier: DataFrame,
    nation: DataFrame,
    region: DataFrame,
) -> DataFrame:
    """Compute total and locally supplied revenue by customer nation and order year.

    The customer and supplier tables grow with the data, so no broadcast hints are used. Nation and
    region names are joined only after the line items have been aggregated.
    """
    customer_orders = (
        orders.filter(isnotnull("o_orderdate"))
        .join(customer, col("o_custkey") == col("c_custkey"))
        .select("o_orderkey", "c_nationkey", year("o_orderdate").alias("order_year"))
    )
    line_items = (
        lineitem.filter(isnotnull("l_extendedprice") & isnotnull("l_discount"))
        .select("l_orderkey", "l_suppkey", _net_price().alias("net"))
        .join(supplier, col("l_suppkey") == col("s_suppkey"), "left")
    )
    local_net = when(col("s_nationkey") == col("c_nationkey"), col("net")).otherwise(
        0.0
    )
    metrics = {
        "line_count": count("*"),
        "revenue": F.sum("net"),
        "local_revenue": F.sum(local_net),
    }
    return (
        line_items.join(customer_orders, col("l_orderkey") == col("o_orderkey"))
        .groupBy(col("c_nationkey").alias("n_nationkey"), "order_year")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(nation, "n_nationkey")
        .join(region, col("n_regionkey") == col("r_regionkey"))
        .select("n_nationkey", "order_year", "n_name", "r_name", *metrics)
    )


def _net_price() -> Column:
    return col("l_extendedprice") * (1 - col("l_discount"))


def pricing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize billed amounts by return flag and line status to benchmark scan and aggregation."""
    return totals_by_line_status(load(spark, data_dir, "lineitem"))


def star_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total and locally supplied revenue per nation and year using a six-way join."""
    table_names = ("lineitem", "orders", "customer", "supplier", "nation", "region")
    return revenue_by_nation(*(load(spark, data_dir, name) for name in table_names))
