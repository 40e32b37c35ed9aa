"""Avoid recomputation with intermediate tables that survive executor loss and expressions evaluated once per row."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from classmill.functions.columns import alias_columns
from classmill.session import is_local
from classmill.storage import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Stored as a Spark local property so that threads started by `run_concurrently` and streaming queries inherit it.
SCRATCH_PROPERTY = "classmill.scratch"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Local sessions default to a temp folder deleted on exit."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_folder = tempfile.mkdtemp(prefix="classmill-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_folder)
    return spark.sparkContext.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the active `scratch_space`, falling back to this application's shared subfolder."""
    sc = spark.sparkContext
    folder = (
        sc.getLocalProperty(SCRATCH_PROPERTY)
        or f"{get_shared_folder(spark)}/classmill-{sc.applicationId}"
    )
    return f"{folder}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a new folder that is deleted when the block exits.

    Results must be written or collected inside the block, since they may read those tables.
    """
    sc = spark.sparkContext
    folder = ManagedFolder(spark, get_shared_folder(spark), "classmill")
    previous_uri = sc.getLocalProperty(SCRATCH_PROPERTY)
    sc.setLocalProperty(SCRATCH_PROPERTY, folder.uri)
    try:
        yield
    finally:
        sc.setLocalProperty(SCRATCH_PROPERTY, previous_uri)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in the shared folder and return a DataFrame that reads them back.

    Unlike a checkpoint, a Parquet table is compressed, supports column pruning, and reports its actual
    size, so size estimates do not compound across loop iterations.
    """
    path = make_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and collect aggregate metrics over them in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, *alias_columns(metrics)))
    return materialized, observation.get


def with_column_evaluated_once(
    rows: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Like `withColumn`, but evaluate an expensive expression, such as JSON parsing, only once per row.

    Catalyst inlines a column's expression into every filter that it pushes down through the projection. It does
    not push down filters on a generator's output, hence the single-element `explode`.
    """
    return rows.withColumn(output_col, F.explode(F.array(expr)))


def force_evaluation(rows: DataFrame) -> None:
    """Compute all rows and discard them."""
    rows.write.format("noop").mode("append").save()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
