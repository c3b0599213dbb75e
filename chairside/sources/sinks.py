"""Writing results: run folders, publication pointers and CSV extracts.

A job writes every table of a run into a fresh run folder and publishes the run
by writing a one-row pointer dataset. Spark's output committer makes a dataset
visible only when its job commits, so a pointer either exists whole or not at
all, and readers take the latest committed one. A failed run leaves the
previous publication current.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chairside.session import checkpoint_root

POINTERS = "_published"


def new_run_id() -> str:
    """Sortable, unique run id: UTC time then a random suffix."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def scratch_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one job's outputs below the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "chairside", job, new_run_id())


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new table; a folder that exists already is left alone and fails the job."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish(spark: SparkSession, root: str, run_id: str, tables: list[str]) -> None:
    """Mark ``run_id`` as the current run of ``root``; atomic through the output committer."""
    pointer = spark.createDataFrame(
        [(run_id, ",".join(tables), datetime.now(timezone.utc).isoformat())],
        "run_id string, tables string, published_at string",
    )
    pointer.coalesce(1).write.mode("errorifexists").json(os.path.join(root, POINTERS, run_id))


def current_run(spark: SparkSession, root: str) -> str | None:
    """The latest published run id under ``root``, or None before the first publication."""
    path = os.path.join(root, POINTERS)
    try:
        pointers = spark.read.schema("run_id string, tables string, published_at string").json(
            os.path.join(path, "*")
        )
        row = pointers.agg(F.max("run_id").alias("run_id")).first()
    except Exception as exc:  # no pointer folder yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return row["run_id"] if row else None


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    run = current_run(spark, root)
    if run is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(os.path.join(root, "runs", run, table))


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one before its first rows are written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_csv(df: DataFrame, path: str, single: bool = True) -> None:
    """New headed CSV output in the order of ``df``: one part, or sorted parts for a table that grows with the data."""
    (df.coalesce(1) if single else df).write.option("header", True).csv(path)
