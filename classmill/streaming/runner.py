"""Write streams to result tables with exactly-once semantics.

The streams use no watermark, because a commit may be pushed years after its timestamp and must still be counted. Each
micro-batch writes a table version derived from its batch ID. After a restart, Spark replays the last incomplete batch
with the same rows and ID, and tables that already have that version skip the write.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from classmill.functions.columns import alias_columns
from classmill.plans.lineage import materialize, force_evaluation, scratch_space
from classmill.session import set_if_unset
from classmill.sinks.output import Output
from classmill.sinks.tables import VersionedTable

# State is unbounded without a watermark, so keep it on disk in RocksDB and use changelog checkpointing.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: Output,
    every_seconds: int | None,
) -> None:
    """Call `write_batch(batch, version)` on each micro-batch, with versions starting at 1.

    Returns once all available input is processed. If `every_seconds` is set, keeps polling at that interval.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_space(output.spark):
            write_batch(batch, batch_id + 1)

    set_if_unset(output.spark, STATE_DEFAULTS)
    trigger = (
        {"processingTime": f"{every_seconds} seconds"}
        if every_seconds
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", output.path("checkpoint"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame to initialize a table. `limit(0)` lets the optimizer prune the scan."""
    return spark.createDataFrame([], schema).limit(0)


def save_stateful_batch(table: VersionedTable, batch: DataFrame, version: int) -> None:
    """Upsert a stateful stream's micro-batch. Replayed batches are still evaluated to avoid losing state updates."""
    if version > (table.version or 0):
        table.upsert(batch, version=version)
    else:
        force_evaluation(batch)


def merge_aggregates(
    table: VersionedTable, updates: DataFrame, version: int, **merge_aggs: Column
) -> None:
    """Merge a micro-batch's aggregates into the table, using `merge_aggs` to combine rows with the same key."""
    if table.version is not None:
        updates = materialize(updates)
        existing = table.read(before=version, matching=updates.select(table.key))
        updates = (
            existing.unionByName(updates)
            .groupBy(*table.key)
            .agg(*alias_columns(merge_aggs))
        )
    table.upsert(updates, version=version)
