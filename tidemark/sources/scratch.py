"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``.

Data written here survives executor loss. Results may be read long after a job has returned, so
cleanup is left to the storage system's lifecycle policy.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{_shared_folder(spark).rstrip('/')}/{label}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and return a DataFrame that reads them back.

    This truncates lineage and gives Spark accurate size statistics, so later joins broadcast
    the data only if it is under the broadcast threshold.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
    return sc.getCheckpointDir()
