"""Row numbers and running sums within groups of any size.

A window function sorts an entire group in one task. This module range-partitions by the group and sort columns to
split large groups. Sums are computed per partition, then offset by the group's totals from preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classmill.plans.lineage import materialize_with_metrics

# Spark limits each task's rows to the top N before the shuffle, provided N is within this threshold.
TOP_N_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def with_running_sums(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    **values: Column,
) -> DataFrame:
    """Add a per-group running sum of each of `values`, up to and including the current row.

    `order` must be unique within a group, and values must not be null. The partitioned rows are materialized
    because range boundaries are sampled, and both passes must see the same boundaries.
    """
    partitioned = rows.repartitionByRange(*group, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    materialized, metrics = materialize_with_metrics(
        partitioned, last_slice=F.max("_slice")
    )
    partition_window = (
        Window.partitionBy("_slice", *group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = materialized.withColumns(
        {name: F.sum(value).over(partition_window) for name, value in values.items()}
    )
    if not metrics["last_slice"]:
        return local_sums.drop("_slice")
    # Only a partition's first group can start in an earlier partition, so each partition has at most one offset row.
    offsets = F.broadcast(_compute_slice_offsets(materialized, group, values))
    return (
        local_sums.withColumn("_group", F.struct(*group))
        .join(offsets, ["_slice", "_group"], "left")
        .withColumns(
            {
                name: F.col(name) + F.coalesce(f"_carry.{name}", F.lit(0))
                for name in values
            }
        )
        .drop("_slice", "_group", "_carry")
    )


def _compute_slice_offsets(
    partitioned: DataFrame, group: Sequence[str], values: dict[str, Column]
) -> DataFrame:
    """For each partition that continues a group, return that group's totals from the preceding partitions."""
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned.groupBy("_slice", *group)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            "_slice",
            F.struct(*group).alias("_group"),
            F.struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in values)
            ).alias("_carry"),
            F.count("*").over(preceding_window).alias("_n_earlier"),
        )
        .filter(F.col("_n_earlier") > 0)
        .drop("_n_earlier")
    )


def with_row_number(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the 1-based row number within each group, sorted by `order`."""
    return with_running_sums(rows, group, order, **{output_col: F.lit(1)}).withColumn(
        output_col, F.col(output_col).cast("int")
    )


def top_n(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group by `order`, with their 1-based row number in `rank_col`."""
    if n < int(rows.sparkSession.conf.get(TOP_N_SETTING)):
        ranked = rows.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        )
    else:
        ranked = with_row_number(rows, group, order, rank_col)
    return ranked.filter(F.col(rank_col) <= n)
