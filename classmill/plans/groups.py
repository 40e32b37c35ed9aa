"""Apply vectorized pandas functions to many small groups."""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame


def map_whole_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Like `groupBy(key_cols).applyInPandas`, but pass many complete groups to each call of `func`.

    For groups of about a dozen rows, the overhead of one call per group would dominate the computation. Keys must
    not be null, and the caller must ensure that group size is bounded.
    """
    key_cols = list(key_cols)

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = []
        for batch in batches:
            in_last_group = (batch[key_cols] == batch[key_cols].iloc[-1]).all(axis=1)
            if not in_last_group.all():
                yield func(
                    pd.concat([*pending, batch[~in_last_group]], ignore_index=True)
                )
                pending = []
            pending.append(batch[in_last_group])
        if pending:
            yield func(pd.concat(pending, ignore_index=True))

    return (
        df.repartition(*key_cols)
        .sortWithinPartitions(*key_cols)
        .mapInPandas(process_batches, schema)
    )
