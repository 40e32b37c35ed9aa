"""Helpers for iterating over cached data, stored as one row per block, so that only the parameters are shuffled."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame

from classmill.plans.skew import lookup_join


@contextmanager
def pinned(blocks: DataFrame, key: Sequence[str], n_blocks: int) -> Iterator[DataFrame]:
    """Cache the blocks on the executors, partitioned by `key`, so that joins on it shuffle only the other side."""
    cached_blocks = blocks.repartition(n_blocks, *key).persist()
    try:
        # Spark only knows the partitioning of a cache once it is materialized.
        cached_blocks.count()
        yield cached_blocks
    finally:
        cached_blocks.unpersist()


def join_block_parameters(
    blocks: DataFrame, key: Sequence[str], *parameter_tables: DataFrame
) -> DataFrame:
    """Join each block to its single row in every parameter table.

    A broadcast join is avoided because it would route the parameters through the driver on every iteration. When both
    sides are partitioned by the join key, Spark shuffles the one with fewer partitions, regardless of size.
    `lookup_join` hides the partitioning of a freshly aggregated table, so the parameter table is always the shuffled side.
    """
    for table in parameter_tables:
        blocks = lookup_join(blocks, table.hint("shuffle_hash"), key)
    return blocks


def map_blocks(
    blocks: DataFrame, func: Callable[[dict], dict], schema: str
) -> DataFrame:
    """Map each block to one row of `schema`. `func` takes and returns a dict by column name, using NumPy for arrays."""

    def map_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.to_dict("records"):
                yield pd.DataFrame([func(block)])

    return blocks.mapInPandas(map_batches, schema)
