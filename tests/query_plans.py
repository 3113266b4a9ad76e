"""Helpers for inspecting Spark physical plans as text."""

import re

from pyspark.sql import DataFrame

# Disable automatic broadcast joins so small test tables use the same join strategy as large ones.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_plan(df: DataFrame) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


def find_scalability_risks(df: DataFrame) -> list[str]:
    """Return the physical plan operators that would not scale to large inputs."""
    return re.findall("Broadcast|Cartesian|BatchEvalPython", get_plan(df))


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return get_plan(df)
