"""Shared schema and helpers for quarantining invalid inputs.

Parsers keep every input row and add a `rejection` column, which is null for valid rows. A single pass over the
raw data therefore feeds both the job and its quarantine table.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rejection(
    source: str,
    id_column: str,
    raw: Column,
    *checks: tuple[Column, Column | str, Column | str],
    item: Column | None = None,
    part: Column | int = 0,
) -> Column:
    """Build a rejection struct for the first failed `(failed, reason, detail)` check, or null if none fails.

    `item` distinguishes inputs that share an ID, and `raw` preserves the original input for repair. An input that
    is too large for one row is split across several, with `part` as the zero-based index.
    """
    check_results = [
        F.when(
            failed,
            F.struct(
                F.lit(source).alias("source"),
                F.col(id_column).alias("input_id"),
                (F.lit("") if item is None else item).alias("item"),
                F.lit(reason).alias("reason"),
                F.lit(detail).alias("detail"),
                F.lit(part).alias("part"),
                raw.cast("binary").alias("raw"),
            ),
        )
        for failed, reason, detail in checks
    ]
    return F.coalesce(*check_results).alias("rejection")


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows of a parser's output."""
    # Every rejection has a source. Null-checking the whole struct would make a scan of stored rows read `raw` too.
    return parsed_df.filter(F.isnull("rejection.source")).drop("rejection")


def build_quarantine(*parsed_dfs: DataFrame) -> DataFrame:
    """Union all rejections into rows of `source`, `input_id`, `item`, `reason`, `detail`, `part` and `raw`."""
    rejected_dfs = (
        df.filter(F.isnotnull("rejection")).select("rejection.*") for df in parsed_dfs
    )
    return reduce(DataFrame.unionByName, rejected_dfs)
