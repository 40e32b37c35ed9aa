"""Spark session configuration that the jobs depend on."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Some columns hold entire files, so the default of 4096 rows per batch could exhaust executor memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # The same applies to Arrow batches sent to Python workers, whose memory is outside the JVM heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # JSON may contain duplicate keys; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Defaults for sessions created by this library.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression takes longer than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply settings that are not already set, preserving user and cluster configuration."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply `SQL_DEFAULTS`. Local sessions also default to one shuffle partition (and state store) per core."""
    set_if_unset(spark, SQL_DEFAULTS)
    if is_local(spark):
        set_if_unset(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        )
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when running under `spark-submit`."""
    builder = SparkSession.builder.appName("classmill").config(
        map={**STARTUP_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())
