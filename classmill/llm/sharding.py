"""Partition documents into shards of near-equal size, clustered by length and metadata.

Shards are the leaves of a byte-weighted k-d tree over the document metadata, so a read that filters by language, source
or length range opens only a few of them. Text sizes and hashes are computed map-side; the texts themselves are shuffled
only when the shards are written.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from classmill.functions.columns import alias_columns
from classmill.llm.kd_tree import fit_tree, point_key
from classmill.plans.lineage import materialize, materialize_with_metrics
from classmill.plans.ranking import with_running_sums
from classmill.plans.skew import HotKeys

# Storage overhead per document in a shard, in addition to its text.
RECORD_OVERHEAD_BYTES = 16
# Duplicate texts are co-located if they total at most this fraction of a shard, or at most twice the largest text.
GROUP_SHARE = 0.25
# Ties are broken by these bits of the text hash first, so the rows of a larger duplicate group remain adjacent.
GROUP_BITS = -1 << 43


def _size_and_hash_columns() -> dict[str, Column]:
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return {
        "size": F.octet_length(content).cast("long") + RECORD_OVERHEAD_BYTES,
        "text_crc32": F.crc32(content),
        "text_hash": F.xxhash64(content),
    }


def _coordinate(docs: DataFrame, col_name: str) -> Column:
    """Map a column to a double, or null if not finite. Numeric and temporal types keep order; others are hashed."""
    value = docs[f"`{col_name}`"]
    data_type = docs.schema[col_name].dataType
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        value = value.cast("timestamp")
    elif not isinstance(data_type, NumericType):
        value = F.xxhash64(value)
    return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str] = (),
    *,
    n_shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Return each document's doc_id, size, text_crc32 and text_hash, with its 0-based `shard` and `slot` within it.

    Specify exactly one of `n_shards` and `target_bytes` (per shard). The tree's axes are the log of the size and the
    `dimensions`, each min-max scaled over the corpus; null numbers sort lowest. Slots are ordered by doc_id, nulls first.

    Duplicate texts share a shard, unless the group is large enough to unbalance it (see `GROUP_SHARE`) and a split
    point falls inside the group. A shard deviates from its target size by at most about the largest document or unsplit
    group. Texts are never split, so one larger than the target produces an oversized shard. No shard is empty as long
    as there are enough distinct texts. Metadata ties are broken by hash. Null text is treated as empty. Every row is a
    document, and duplicate rows get adjacent slots. Empty input gives empty output, and other columns are ignored.
    """
    if (n_shards is None) == (target_bytes is None) or (
        target_bytes is not None and target_bytes < 1
    ):
        raise ValueError(
            "Give either the number of shards or a positive number of bytes for each"
        )
    size_hash_cols = _size_and_hash_columns()
    coordinates = [
        F.log(size_hash_cols["size"]),
        *(_coordinate(docs, name) for name in dimensions),
    ]
    axes = {f"axis_{index}": coordinate for index, coordinate in enumerate(coordinates)}
    metadata_df, stats = materialize_with_metrics(
        docs.select("doc_id", *alias_columns(size_hash_cols | axes)),
        n_bytes=F.zeroifnull(F.sum("size")),
        largest=F.zeroifnull(F.max("size")),
        **{
            name: F.array(F.zeroifnull(F.min(name)), F.zeroifnull(F.max(name)))
            for name in axes
        },
    )
    if n_shards is None:
        n_shards = max(-(-stats["n_bytes"] // target_bytes), 1)
    max_group_bytes = max(
        GROUP_SHARE * stats["n_bytes"] / max(n_shards, 1), 2 * stats["largest"]
    )
    points_df = materialize(
        _to_tree_points(
            metadata_df, {name: stats[name] for name in axes}, max_group_bytes
        )
    )
    # Ranking samples its input before sorting, so materialize to avoid traversing the tree twice.
    assignments_df = materialize(
        points_df.select(
            "doc_id",
            *size_hash_cols,
            fit_tree(points_df, n_shards).node().alias("shard"),
        )
    )
    ranked_df = with_running_sums(
        assignments_df, ["shard"], ["doc_id", "text_hash"], slot=F.lit(1)
    )
    return ranked_df.select(*assignments_df.columns, (F.col("slot") - 1).alias("slot"))


def _to_tree_points(
    metadata_df: DataFrame, ranges: dict[str, list[float]], max_group_bytes: float
) -> DataFrame:
    """Convert documents to k-d tree points. Duplicate texts share coordinates, and also keys if co-located."""
    dup_groups_df = (
        metadata_df.groupBy("text_hash")
        .agg(
            F.struct(*(F.min(name).alias(name) for name in ["doc_id", *ranges])).alias(
                "group"
            ),
            F.count("*").alias("n_copies"),
            (F.sum("size") <= max_group_bytes).alias("stays_together"),
        )
        .filter(F.col("n_copies") > 1)
    )
    joined_df = HotKeys(metadata_df, ["text_hash"]).join(
        metadata_df, dup_groups_df, ["text_hash"], spread_by="doc_id", how="left"
    )
    canonical_id = F.when(F.col("stays_together"), F.col("group.doc_id")).otherwise(
        F.col("doc_id")
    )
    tiebreaker = (
        F.col("text_hash")
        .bitwiseAND(GROUP_BITS)
        .bitwiseOR(F.xxhash64("text_hash", canonical_id).bitwiseAND(~GROUP_BITS))
    )

    def build_axis_key(axis: str, low: float, high: float) -> Column:
        scaled = F.try_divide(
            F.coalesce(f"group.{axis}", axis) / 2 - low / 2, F.lit(high / 2 - low / 2)
        )
        return point_key(F.zeroifnull(scaled), tiebreaker)

    return joined_df.select(
        "doc_id",
        *_size_and_hash_columns(),
        F.array(
            *(build_axis_key(axis, *bounds) for axis, bounds in ranges.items())
        ).alias("keys"),
        F.col("size").alias("weight"),
        F.equal_null("doc_id", canonical_id).cast("long").alias("units"),
    )


def write_shards(docs: DataFrame, assignments_df: DataFrame, output_dir: str) -> None:
    """Write the documents to a new directory as Parquet, partitioned by shard (`shard=<n>`) and in slot order.

    `assignments_df` is the output of `assign_shards` for `docs`. A large shard spans several files. An existing
    `shard` column in `docs` is replaced.
    """
    shard_lookup_df = assignments_df.groupBy(
        F.struct("doc_id", "text_hash").alias("_document")
    ).agg(F.min("shard").alias("shard"))
    keyed_df = docs.drop("shard").withColumn(
        "_document",
        F.struct("doc_id", _size_and_hash_columns()["text_hash"].alias("text_hash")),
    )
    sort_cols = ["shard", "_document"]
    sorted_df = (
        keyed_df.join(materialize(shard_lookup_df), "_document")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    sorted_df.drop("_document").write.partitionBy("shard").parquet(output_dir)


def shard_manifest(assignments_df: DataFrame) -> DataFrame:
    """Return n_documents, n_bytes, least_size, greatest_size and checksum per non-empty shard from `assign_shards`.

    The checksum covers every (doc_id, text) pair. It is a sum, so it is independent of how a shard is split into files,
    and each duplicate row contributes to it.
    """
    return assignments_df.groupBy("shard").agg(
        F.count("*").alias("n_documents"),
        F.sum("size").alias("n_bytes"),
        F.min("size").alias("least_size"),
        F.max("size").alias("greatest_size"),
        F.sum(F.xxhash64("doc_id", "text_hash").cast("decimal(28, 0)")).alias(
            "checksum"
        ),
    )


def find_invalid_shards(shards_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Validate the output of `write_shards` against the manifest; return each mismatched `shard` and its `problem`.

    `problem` is `missing`, `unlisted` or `changed`. Scans all texts, but shuffles only one row per shard and task.
    """
    actual_df = shard_manifest(
        shards_df.select("shard", "doc_id", *alias_columns(_size_and_hash_columns()))
    )
    summary = F.struct(*actual_df.columns)
    expected_df = manifest_df.select("shard", summary.alias("listed"))
    joined_df = expected_df.join(
        actual_df.select("shard", summary.alias("found")), "shard", "full"
    )
    problem = (
        F.when(F.isnull("found"), "missing")
        .when(F.isnull("listed"), "unlisted")
        .otherwise("changed")
    )
    return joined_df.filter(~F.equal_null("listed", "found")).select(
        "shard", problem.alias("problem")
    )
