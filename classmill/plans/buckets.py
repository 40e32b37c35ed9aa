"""Hash bucketing that lets a small batch look up its keys in a large table by reading only the matching partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

N_BUCKETS = 32
BUCKET = f"_bucket_of_{N_BUCKETS}"


def _bucket_id(key: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(N_BUCKETS))


def make_bucketed_writer(df: DataFrame, key: Sequence[str]) -> DataFrameWriter:
    """Create a writer partitioned by bucket. A small bucket gets one file, and a skewed one is split across tasks."""
    return (
        df.withColumn(BUCKET, _bucket_id(key))
        .hint("rebalance", BUCKET)
        .write.partitionBy(BUCKET)
    )


def get_bucket_folders(df: DataFrame, key: Sequence[str]) -> set[str]:
    """Return the names of the partition directories that the keys in `df` hash to."""
    return {
        f"{BUCKET}={bucket}"
        for (bucket,) in df.select(_bucket_id(key)).distinct().collect()
    }
