"""Helpers for distributing texts and models to Spark tasks."""

import pickle
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.functions.columns import ColumnOrName, as_column
from classmill.llm.arrays import text_slices

Tool = TypeVar("Tool")


def sanitize_text(text: ColumnOrName) -> Column:
    """Normalize text for all operators: null becomes empty, and invalid UTF-8 bytes become replacement characters."""
    return F.coalesce(F.make_valid_utf8(as_column(text).cast("string")), F.lit(""))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small table with too few non-empty partitions to utilize the cluster, using only the DataFrame API.

    A table with many input files is returned unchanged. Otherwise, partitions are counted without reading any column.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        2 * len(df.inputFiles()) > parallelism
        or 2 * df.select(F.spark_partition_id()).distinct().count() > parallelism
    ):
        return df
    return df.repartition(parallelism)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Return a getter for use in tasks that calls `factory` once per Python worker and caches the result.

    Everything `factory` references is broadcast, so its size must be bounded. A worker retains a broadcast value while
    its tasks use it, so an automaton or cache is reused across tasks, and a new executor builds its own instance.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = pickle.loads(cache["recipe"])()
        return cache["tool"]

    return get_or_create


def map_texts(
    text: ColumnOrName, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to a sanitized text column as an Arrow UDF, passing complete texts in batches of bounded size."""

    @F.arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[rows]) for rows in text_slices(texts)])

    return apply_in_batches(sanitize_text(text))
