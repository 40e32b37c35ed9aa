"""Near-duplicate detection using 64-bit SimHash fingerprints and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance d if and only if some variant is within ceil(d / 2) bit flips of one and
floor(d / 2) of the other. Each distinct fingerprint therefore emits all variants within half the radius. The variants
are shuffled, and collisions are verified and turned into edges. Exact duplicates share a fingerprint and emit a single
ball, so the number of times a variant is emitted is bounded by the ball size.

For distance 3, a ball has 2,081 variants, which are bundled to reduce shuffle volume. A variant's shuffle key (its
route) is an XOR fold of its bits, so flipping one bit flips one bit of the route. All variants of a fingerprint that
share a route are sent as one row (a bundle) and expanded by the receiving task: 79 rows for 12-bit routes.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from classmill.functions.columns import ColumnOrName
from classmill.llm.arrays import (
    WORD_END,
    split_ascii_words,
    binary_buffers,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    iter_text_chunks,
)
from classmill.llm.tasks import map_texts
from classmill.plans.components import label_components_local, with_components
from classmill.plans.lineage import materialize, materialize_with_metrics
from classmill.plans.skew import lookup_join, with_group_totals

# Matches the seed of Spark's `xxhash64`, so fingerprints can be reproduced in SQL.
HASH_SEED = 42
# Target number of variants per route. Routes use more bits as the corpus grows to stay near it.
VARIANTS_PER_ROUTE = 1 << 18
MIN_ROUTE_BITS = 12


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Return the SimHash of a text as a long. A bit is set if it is set in the XXH64 of more than half the shingles.

    Shingles are word n-grams joined by a space, with A-Z lowercased; repeated shingles count each time. Words are split
    on ASCII whitespace. A text with fewer than `shingle_words` words is a single shingle, and a null or blank text has
    fingerprint zero. Very long texts are processed in full, in chunks of a few megabytes, so working memory grows only
    with the longest words.
    """
    return map_texts(
        text, lambda texts: compute_fingerprints(texts, shingle_words), "long"
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute `fingerprint` for an Arrow array of texts inside a task."""
    margins = np.zeros((len(texts), 64))
    carryover = ""
    for rows, chunk, continues in iter_text_chunks(texts, WORD_END):
        chunk = pa.array([carryover + chunk[0].as_py()]) if carryover else chunk
        hashes, offsets = _shingle_hashes(chunk, shingle_words)
        # The last shingle may be incomplete, so carry it over to the next chunk.
        carryover = (
            " ".join(split_ascii_words(chunk[-1:])[0][-shingle_words:].to_pylist())
            if continues
            else ""
        )
        offsets[-1] -= bool(carryover)
        margins[rows] += _vote_margins(hashes[: offsets[-1]], offsets)
    return pa.array(
        np.packbits(margins > 0, axis=1, bitorder="little").view("<i8").ravel()
    )


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words, rows = split_ascii_words(pc.ascii_lower(texts))
    # Append a space to every word so that each shingle is a contiguous slice of one buffer.
    word_bytes, word_starts = binary_buffers(
        pc.binary_join_element_wise(words, "", " ")
    )
    n_words = np.bincount(rows, minlength=len(texts))
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    first_words = concat_ranges(lengths_to_offsets(n_words)[:-1], n_shingles)
    starts = word_starts[first_words]
    ends = word_starts[first_words + np.repeat(widths, n_shingles)] - 1
    shingles = map(
        word_bytes.tobytes().__getitem__,
        map(slice, memoryview(starts), memoryview(ends)),
    )
    return np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(first_words)
    ), lengths_to_offsets(n_shingles)


def _vote_margins(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return, for each row and bit, the number of hashes with the bit set minus the number with it unset."""
    bins = offsets_to_row_indices(offsets) * 256
    n_rows = len(offsets) - 1
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    votes = [
        np.bincount(bins + column, minlength=n_rows * 256).reshape(n_rows, 256)
        @ byte_to_bits
        for column in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return 2 * np.hstack(votes) - np.diff(offsets)[:, None]


class Ball:
    """XOR masks for a Hamming ball of radius ceil(`max_distance` / 2), bundled by their effect on the route."""

    def __init__(self, max_distance: int, route_bits: int):
        self.max_distance = max_distance
        self.route_bits = route_bits
        bundles = defaultdict(list)
        for n_flips in range((max_distance + 1) // 2 + 1):
            for bits in combinations(range(64), n_flips):
                route_change = 0
                for bit in bits:
                    route_change ^= 1 << (bit % route_bits)
                bundles[route_change].append(sum(1 << bit for bit in bits))
        self.route_changes = list(bundles)
        near_bundles = [
            [mask for mask in bundle if mask.bit_count() <= max_distance // 2]
            for bundle in bundles.values()
        ]
        self._all, self._near = self._ragged(list(bundles.values())), self._ragged(
            near_bundles
        )

    @staticmethod
    def _ragged(bundles: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        masks = np.array([mask for bundle in bundles for mask in bundle], np.uint64)
        return masks.view(np.int64), lengths_to_offsets(list(map(len, bundles)))

    def route(self, value: Column) -> Column:
        """XOR-fold a 64-bit value into its shuffle key."""
        folded = value
        for shift in range(self.route_bits, 64, self.route_bits):
            folded = folded.bitwiseXOR(F.shiftrightunsigned(value, shift))
        return folded.bitwiseAND((1 << self.route_bits) - 1)

    def meet(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield edges from bundles sorted by route and fingerprint, processing a few complete routes at a time."""
        rows_per_chunk = max(
            VARIANTS_PER_ROUTE * len(self.route_changes) // len(self._all[0]) // 2, 1
        )
        buffer = np.zeros((3, 0), np.int64)
        for batch in batches:
            buffer = np.hstack(
                [buffer, [column.to_numpy() for column in batch.columns]]
            )
            while (
                buffer.shape[1] > rows_per_chunk
                and buffer[0, rows_per_chunk] != buffer[0, -1]
            ):
                chunk, buffer = np.hsplit(
                    buffer,
                    [np.searchsorted(buffer[0], buffer[0, rows_per_chunk], "right")],
                )
                yield from self._links(*chunk[1:])
        yield from self._links(*buffer[1:])

    def _links(
        self, bundle_ids: np.ndarray, fingerprints: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Connect fingerprints that collide on a variant to the smallest one within `max_distance // 2` bits of it.

        That fingerprint is within `max_distance` of every other fingerprint that emits the variant.
        """
        variants, sources = self._unfold(self._all, bundle_ids, fingerprints)
        near_variants, centers = self._unfold(self._near, bundle_ids, fingerprints)
        matches = pc.index_in(variants, value_set=pa.array(near_variants))
        a = sources[matches.is_valid().to_numpy(zero_copy_only=False)]
        b = centers[matches.drop_null().to_numpy()]
        is_edge = (a > b) & (
            np.bitwise_count((a ^ b).view(np.uint64)) <= self.max_distance
        )
        if is_edge.any():
            nodes, endpoints = np.unique(
                np.concatenate([a[is_edge], b[is_edge]]), return_inverse=True
            )
            roots = nodes[label_components_local(len(nodes), *np.split(endpoints, 2))]
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )

    @staticmethod
    def _unfold(
        ball: tuple, bundle_ids: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        masks, offsets = ball
        sizes = np.diff(offsets)[bundle_ids]
        sources = np.repeat(fingerprints, sizes)
        return sources ^ masks[concat_ranges(offsets[bundle_ids], sizes)], sources


def fingerprint_edges(
    distinct_df: DataFrame, n_distinct: int, max_distance: int = 3
) -> DataFrame:
    """Return edges (`a`, `b`) between values of the `fingerprint` column.

    The edges form the same connected components as linking every pair within Hamming distance `max_distance`.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(
            "Ball hashing suits distances from 0 to 6; beyond, a ball has over 600,000 variants"
        )
    n_variants = n_distinct * sum(
        comb(64, n_flips) for n_flips in range((max_distance + 1) // 2 + 1)
    )
    ball = Ball(
        max_distance,
        max(MIN_ROUTE_BITS, (n_variants // VARIANTS_PER_ROUTE).bit_length()),
    )
    route_changes = F.array(
        *(F.lit(change).cast("long") for change in ball.route_changes)
    )
    # Each fingerprint explodes into many rows, so the scan's input splits would give too little parallelism.
    n_partitions = max(
        distinct_df.sparkSession.sparkContext.defaultParallelism,
        n_distinct * len(ball.route_changes) >> 24,
    )
    return (
        distinct_df.select("fingerprint")
        .repartition(n_partitions)
        .select("fingerprint", F.posexplode(route_changes).alias("bundle", "change"))
        .select(
            ball.route(F.col("fingerprint")).bitwiseXOR(F.col("change")).alias("route"),
            "bundle",
            "fingerprint",
        )
        .repartition("route")
        .sortWithinPartitions("route", "fingerprint")
        .mapInArrow(ball.meet, "a long, b long")
    )


def _fingerprint_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: doc_id and fingerprint per row, and least_fingerprint and component_id per fingerprint."""
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    distinct_df = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("least_id")
    )
    distinct_df, metrics = materialize_with_metrics(distinct_df, n=F.count("*"))
    edges = fingerprint_edges(distinct_df, metrics["n"], max_distance)
    components = materialize(
        with_components(distinct_df, edges, [], "fingerprint", "least_fingerprint")
    )
    return fingerprints, with_group_totals(
        components, ["least_fingerprint"], component_id=F.min("least_id")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's doc_id, fingerprint (a long) and component_id, the minimum doc_id in its connected component.

    Null, empty and blank texts have fingerprint zero and therefore form one group. Duplicate input rows produce
    duplicate output rows. Rows with a null doc_id are grouped like any other, and a group of only such rows has a null
    component_id. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints, groups = _fingerprint_groups(docs, shingle_words, max_distance)
    return lookup_join(fingerprints, groups, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row with the minimum doc_id from each of the `near_duplicate_groups`, preserving all columns."""
    fingerprints, groups = _fingerprint_groups(docs, shingle_words, max_distance)
    is_min_id = F.col("doc_id").eqNullSafe(F.col("component_id"))
    by_id = lookup_join(fingerprints, groups, ["fingerprint"]).groupBy("doc_id")
    id_flags = by_id.agg(
        F.bool_or(is_min_id).alias("stays"), (F.count("*") > 1).alias("is_shared")
    )
    flagged_ids, metrics = materialize_with_metrics(
        id_flags.filter(F.col("is_shared") | ~F.col("stays")),
        any_shared=F.bool_or("is_shared"),
    )
    join_condition = docs["doc_id"].eqNullSafe(flagged_ids["doc_id"])
    deduplicated = docs.join(flagged_ids, join_condition, "left_anti")
    if not metrics["any_shared"]:
        return deduplicated
    # A non-unique doc_id does not identify which row to keep, so resolve these rows by their text.
    shared_id_docs = docs.join(flagged_ids.filter("stays"), join_condition, "left_semi")
    candidates = shared_id_docs.select(
        "doc_id",
        fingerprint("text", shingle_words).alias("fingerprint"),
        F.struct("*").alias("row"),
    )
    by_component = (
        lookup_join(candidates, groups, ["fingerprint"])
        .filter(is_min_id)
        .groupBy("least_fingerprint")
    )
    return deduplicated.union(
        by_component.agg(
            F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        ).select("row.*")
    )
