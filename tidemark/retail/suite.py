"""Decision-support benchmarks: the 22 TPC-H queries and six TPC-DS-style reports.

The queries are the SQL files in ``questions``. They run on the wholesale tables with the standard
validation parameters, using the sample warehouse's nations. They are written to aggregate skewed
order, part and customer keys instead of self-joining on them. The reports in ``reports`` read the
retail tables. Timings from this suite are not comparable with audited TPC results.
"""

from collections.abc import Mapping
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    inline,
    lit,
    row_number,
    struct,
    to_json,
)

from tidemark.operators.layout import union_by_name
from tidemark.operators.running import with_global_row_number
from tidemark.plans.adhoc import named_tables
from tidemark.session import run_concurrently
from tidemark.sources.datasets import load
from tidemark.sources.scratch import materialize
from tidemark.sources.warehouse import Warehouse

WHOLESALE_TABLES = ("lineitem", "orders", "customer", "part", "supplier", "partsupp")
RETAIL_TABLES = (
    "lineitem",
    "orders",
    "customer",
    "part",
    "supplier",
    "nation",
    "region",
)


class BenchmarkQuery(NamedTuple):
    """A benchmark query's name, sort order and row limit.

    Results are sorted by ``order`` (a ``-`` prefix means descending), then by all columns.
    ``grows`` marks results whose size is not bounded by a limit or a low-cardinality key.
    """

    name: str
    order: str = ""
    limit: int | None = None
    grows: bool = False


BENCHMARK_QUERIES = (
    BenchmarkQuery("shipped_totals"),
    BenchmarkQuery("cheapest_suppliers", "-s_acctbal n_name s_name p_partkey", 100),
    BenchmarkQuery("shipping_priority", "-revenue o_orderdate", 10),
    BenchmarkQuery("late_orders"),
    BenchmarkQuery("local_supplier_volume", "-revenue"),
    BenchmarkQuery("discount_forecast"),
    BenchmarkQuery("trade_between_nations"),
    BenchmarkQuery("market_share"),
    BenchmarkQuery("product_margin", "n_name -o_year"),
    BenchmarkQuery("returning_customers", "-revenue", 20),
    BenchmarkQuery("important_parts", "-value", grows=True),
    BenchmarkQuery("slow_lines_by_priority"),
    BenchmarkQuery("orders_per_customer", "-custdist -c_count"),
    BenchmarkQuery("promotion_effect"),
    BenchmarkQuery("top_supplier", grows=True),
    BenchmarkQuery("suppliers_per_part_kind", "-supplier_cnt", grows=True),
    BenchmarkQuery("small_quantity_revenue"),
    BenchmarkQuery("large_orders", "-o_totalprice o_orderdate", 100),
    BenchmarkQuery("targeted_revenue"),
    BenchmarkQuery("promotion_candidates", grows=True),
    BenchmarkQuery("delaying_suppliers", "-numwait", 100),
    BenchmarkQuery("dormant_customers"),
)


def load_sql_queries(directory: str) -> dict[str, str]:
    """Load the SQL files in ``questions`` or ``reports``, keyed by query name."""
    entries = sorted(
        files(__package__).joinpath(directory).iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in entries
    }


def run_benchmark_queries(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run the benchmark queries and return one row per result cell.

    Cells are identified by ``question``, ``place`` and ``column_no``, all 1-based. ``text_value``
    holds strings, keys and dates, and ``number_value`` holds all other numbers. Input amounts are
    cast to decimals with scale 2, and non-finite values become null.
    """
    decimal_dfs = {name: _cast_doubles_to_decimal(df) for name, df in tables.items()}
    net_price = col("l_extendedprice") * (1 - col("l_discount"))
    sql_by_name = load_sql_queries("questions")
    with named_tables(
        spark,
        decimal_dfs
        | {"lineitem": decimal_dfs["lineitem"].withColumn("l_net", net_price)},
    ):
        results = [spark.sql(sql_by_name[query.name]) for query in BENCHMARK_QUERIES]

    def unpivot_result(index: int) -> DataFrame:
        cells = [
            _build_cell_struct(i, *column)
            for i, column in enumerate(results[index].dtypes, start=1)
        ]
        numbered_df = _with_row_numbers(results[index], BENCHMARK_QUERIES[index])
        query_number = lit(index + 1).alias("question")
        return materialize(
            numbered_df.select(query_number, "place", inline(array(*cells)))
        )

    return union_by_name(
        run_concurrently(spark, unpivot_result, range(len(BENCHMARK_QUERIES)))
    )


def run_reports(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return the retail report DataFrames by name, so each can be used or timed separately."""
    with named_tables(spark, tables):
        return {
            name: spark.sql(sql) for name, sql in load_sql_queries("reports").items()
        }


def unpivot_report(name: str, df: DataFrame) -> DataFrame:
    """Unpivot a report to ``(report, subject, measure, value)`` so all reports share a schema.

    Double and count columns are measures. The remaining columns form the subject, as a JSON object.
    """
    measures = [
        c for c, dtype in df.dtypes if dtype == "double" or c.endswith("_count")
    ]
    dimensions = [column for column in df.columns if column not in measures]
    stack_args = ", ".join(f"'{measure}', double({measure})" for measure in measures)
    return df.select(
        lit(name).alias("report"),
        (to_json(struct(*dimensions)) if dimensions else lit("{}")).alias("subject"),
        expr(f"stack({len(measures)}, {stack_args}) AS (measure, value)"),
    )


def _cast_doubles_to_decimal(df: DataFrame) -> DataFrame:
    double_columns = (name for name, dtype in df.dtypes if dtype == "double")
    return df.withColumns(
        {name: col(name).try_cast("decimal(18,2)") for name in double_columns}
    )


def _with_row_numbers(df: DataFrame, query: BenchmarkQuery) -> DataFrame:
    order = [
        desc_nulls_last(name[1:]) if name.startswith("-") else asc_nulls_last(name)
        for name in (*query.order.split(), *df.columns)
    ]
    if query.grows:
        return with_global_row_number(df, order, "place")
    bounded_df = df.orderBy(order).limit(query.limit) if query.limit else df
    return bounded_df.withColumn(
        "place", row_number().over(Window.orderBy(order)).cast("bigint")
    )


def _build_cell_struct(column_number: int, name: str, dtype: str) -> Column:
    is_text = dtype in ("string", "timestamp_ntz") or name.endswith("key")
    value = col(name).cast("date") if dtype == "timestamp_ntz" else col(name)
    return struct(
        lit(column_number).alias("column_no"),
        (value if is_text else lit(None)).cast("string").alias("text_value"),
        (lit(None) if is_text else value).cast("double").alias("number_value"),
    )


def decision_support_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 22 unpivoted TPC-H results and save the retail reports to a separate table."""
    retail = {name: load(spark, data_dir, name) for name in RETAIL_TABLES}
    reports = union_by_name(
        unpivot_report(*report) for report in run_reports(spark, retail).items()
    )
    Warehouse.for_trial(spark).save("retail_reports", reports)
    wholesale = {
        name: load(spark, data_dir, f"wholesale_{name}") for name in WHOLESALE_TABLES
    }
    return run_benchmark_queries(spark, retail | wholesale)
