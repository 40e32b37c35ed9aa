"""Joins and aggregations that handle heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions.columns import alias_columns
from classmill.plans.bloom import build_bloom_filter, apply_bloom_filter
from classmill.plans.lineage import materialize, with_column_evaluated_once

ROWS_PER_SALT = 2_000
# Caps the replication of each lookup row. The cap is far above the number of tasks a cluster can run.
MAX_SALTS = 1 << 18
# Caps the broadcast size. Any key beyond this limit accounts for fewer than 1 in 20,000 rows.
MAX_HOT_KEYS = 20_000


def is_small(rows: DataFrame) -> bool:
    """Return whether Spark estimates `rows` small enough to broadcast. If so, skew handling costs more than the join."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        estimated_bytes
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to a `lookup` that has few rows per key but any number of keys.

    Spark broadcasts the lookup if it is small, and otherwise splits skewed partitions of `rows` at runtime.
    That optimization requires the join to read two shuffles directly, but a lookup that was just aggregated
    by the join key would not be reshuffled. Recomputing a key column hides its partitioning from the optimizer.
    """
    return rows.join(
        with_column_evaluated_once(lookup, on[0], F.col(on[0])), list(on), how
    )


def bloom_semi_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the `rows` whose `key` is in `lookup`. Intended for highly selective joins on a large table.

    A Bloom filter drops nearly all unmatched rows at the scan, so their hot keys are not shuffled.
    """
    prefiltered = (
        rows
        if is_small(rows)
        else apply_bloom_filter(rows, build_bloom_filter(lookup, [key]), [key])
    )
    return lookup_join(prefiltered, lookup.select(key), [key], "left_semi")


def bloom_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or semi `lookup_join` on a large scan with both many unmatched rows and hot keys.

    A Bloom filter drops unmatched rows before the shuffle, and hot keys are salted by hashing `spread_by`.
    """
    if is_small(rows):
        return rows.join(lookup, list(on), how)
    lookup = materialize(lookup)
    prefiltered = apply_bloom_filter(rows, build_bloom_filter(lookup, on), on)
    return HotKeys(prefiltered, on).join(prefiltered, lookup, on, spread_by, how)


class HotKeys:
    """The most frequent values of `key` in `rows`, used to salt joins so that each is spread over many tasks.

    Spark can split a skewed partition only by map task, which helps little if the key's rows are already
    colocated. Salting has no such limitation, but it counts the rows first, so they should be cheap to read.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        self._key, self._salts = list(key), None
        if not is_small(rows):
            n_salts = F.least(F.ceil(F.count("*") / ROWS_PER_SALT), F.lit(MAX_SALTS))
            salt_counts = rows.groupBy(*key).agg(n_salts.alias("_n_salts"))
            hot_keys = (
                salt_counts.filter(F.col("_n_salts") > 1)
                .orderBy(F.desc("_n_salts"))
                .limit(MAX_HOT_KEYS)
                .toArrow()
            )
            self._salts = (
                F.broadcast(rows.sparkSession.createDataFrame(hot_keys))
                if hot_keys.num_rows
                else None
            )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        on: Sequence[str],
        spread_by: str,
        how: str = "inner",
    ) -> DataFrame:
        """Run a salted `lookup_join`. `on` must include the key columns.

        Rows with a hot key are salted by hashing `spread_by`, and matching lookup rows are replicated for each salt.
        """
        if self._salts is None:
            return lookup_join(rows, lookup, on, how)
        n_salts = F.coalesce("_n_salts", F.lit(1))

        def with_salt(df: DataFrame, salt: Column) -> DataFrame:
            return df.join(self._salts, self._key, "left").select(
                *df.columns, salt.alias("_salt")
            )

        salted_rows = with_salt(rows, F.pmod(F.xxhash64(spread_by), n_salts))
        replicated_lookup = with_salt(
            lookup, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted_rows.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def with_group_totals(
    rows: DataFrame, group: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this does not move a whole group into one task.

    `rows` is read twice, so it should be cheap to compute or materialized.
    """
    aggregated = rows.groupBy(*group).agg(*alias_columns(aggregates))
    return lookup_join(rows, aggregated, group)


def get_last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the last row by `order`, which must be unique within each key.

    Partial aggregation keeps one row per key in each task before the shuffle, and unused columns are pruned.
    """
    value_cols = [name for name in rows.columns if name not in key]
    sort_key = F.struct(*order)
    return rows.groupBy(*key).agg(
        *(F.max_by(name, sort_key).alias(name) for name in value_cols)
    )


def ensure_parallelism(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan that has too few partitions to keep the cluster busy. Use before expensive per-row work.

    Large tables have enough partitions and are not shuffled. A shuffle colocates rows with equal `partition_cols`.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *partition_cols)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
