"""Test the SQL entry point and the benchmark suite that uses it."""

import pytest

from tests.comparison import assert_same_rows, connect_duckdb, collect_rows
from tidemark.definitions import load_definition
from tidemark.plans.adhoc import run_sql
from tidemark.retail import suite
from tidemark.sources.datasets import load


def test_parameter_binding_prevents_sql_injection(spark):
    # This test value would change the query if it were interpolated into the SQL text.
    parameters = {"least": 2, "label": "x' OR '1' = '1"}
    sql = "SELECT id, :label FROM numbers WHERE id >= :least"
    result_df = run_sql(spark, sql, {"numbers": spark.range(3)}, parameters)
    assert collect_rows(result_df) == [(2, parameters["label"])]


def test_run_sql_does_not_leak_table_names_or_replace_temp_views(spark):
    spark.range(1).createOrReplaceTempView("mine")
    tables = {"mine": spark.range(3), "yours": spark.range(4)}
    result_df = run_sql(spark, "FROM mine UNION ALL FROM yours", tables)
    assert result_df.count() == 7 and spark.table("mine").count() == 1
    assert not spark.catalog.tableExists("yours")


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_retail_reports_match_duckdb(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tables = {name: load(spark, data_dir, name) for name in suite.RETAIL_TABLES}
    results = suite.run_reports(spark, tables)
    with connect_duckdb(data_dir) as connection:
        for name, sql in suite.load_sql_queries("reports").items():
            assert_same_rows(results[name], connection.execute(sql).fetchall())


def test_unpivot_report_returns_one_row_per_subject_and_measure(spark):
    report_df = spark.createDataFrame(
        [("é", 2, None)], "name string, line_count bigint, sum double"
    )
    expected = [
        ("r", '{"name":"é"}', "line_count", 2.0),
        ("r", '{"name":"é"}', "sum", None),
    ]
    assert_same_rows(suite.unpivot_report("r", report_df), expected)


def test_fixtures_produce_nontrivial_results_for_every_benchmark_query(
    sample_dir, awkward_dir
):
    coverage_sql = f"""
        SELECT DISTINCT question FROM ({load_definition("decision_support_suite")})
        WHERE text_value IS NOT NULL OR number_value <> 0"""
    data_dirs = sample_dir, awkward_dir
    covered = {
        row
        for data_dir in data_dirs
        for row in connect_duckdb(data_dir).execute(coverage_sql).fetchall()
    }
    assert covered == {(query_number,) for query_number in range(1, 23)}
