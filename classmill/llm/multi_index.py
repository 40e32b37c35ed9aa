"""Approximate nearest neighbour search by cosine similarity with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of each unit vector are quantised separately, and the pair of centroids identifies the vector's cell. A
query uses a heap to probe cells in order of summed centroid distance until it has enough candidates, which are then
reranked by exact cosine similarity. The number of candidates is calibrated against a brute-force search.

Cells are concatenated and split into equal-sized shards, so a skewed cell spans several shards. Each query is routed
to the shards that hold its cells. A task keeps one shard in memory, streams the queries, and returns the top k of each.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, takewhile
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    flatten_lists,
)
from classmill.llm.tasks import cache_per_worker
from classmill.plans.lineage import materialize
from classmill.plans.ranking import top_n

ENTRIES_PER_CELL = 8
MAX_CENTROIDS = 1024
SAMPLE_SIZE = 32_768
# The heap visits centroid pairs in `TILE` x `TILE` tiles. Each matrix product reranks `QUERY_BLOCK` queries.
TILE = 8
QUERY_BLOCK = 32
KMEANS_ITERATIONS = 12
# Well above the rounding error between the fast dot products and the exact cosine similarity.
ROUNDING_TOLERANCE = 1e-9
NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double, cell int"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").alias("embedding"),
    )
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    return df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _to_scaled_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    """Zero-pad vectors into rows of at least `width` doubles, each scaled by a power of two (preserving cosines)."""
    values, offsets = flatten_lists(embeddings)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(embeddings), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=-1))


def _normalize_and_split(embeddings: pa.Array, width: int) -> list[np.ndarray]:
    matrix = _to_scaled_matrix(embeddings, width)
    return np.hsplit(matrix[:, :width] / _norms(matrix)[:, None], [width // 2])


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, omitting each point's squared norm since it does not affect the ranking."""
    return (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T


def _kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit k-means centroids, deduplicating the points first so that duplicates cannot bias the result."""
    points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(points)[:n_centroids]
    for _ in range(KMEANS_ITERATIONS):
        blocks = np.array_split(points, len(points) // 4096 + 1)
        labels = np.concatenate(
            [_distances(block, centroids).argmin(axis=1) for block in blocks]
        )
        sums = np.zeros(centroids.shape)
        sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(sizes > 0, sums / sizes.clip(1), centroids)
    return centroids


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of the vectors."""

    first: np.ndarray
    second: np.ndarray

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def distances(self, embeddings: pa.Array) -> list[np.ndarray]:
        """Return the vector-to-centroid distance matrix for each half."""
        return list(
            map(
                _distances,
                _normalize_and_split(embeddings, self.width),
                (self.first, self.second),
            )
        )

    def cells(self, embeddings: pa.Array) -> pa.Array:
        """Return the cell id of each vector."""
        first, second = self.distances(embeddings)
        return pa.array(
            first.argmin(axis=1) * len(self.second) + second.argmin(axis=1), pa.int32()
        )


def cells_by_distance(
    first_dists: np.ndarray, second_dists: np.ndarray
) -> Iterator[int]:
    """Yield all cells in order of summed centroid distance. The heap holds only the frontier of the sorted grid."""
    rows = np.argsort(first_dists, kind="stable")
    columns = np.argsort(second_dists, kind="stable")
    row_dists = first_dists[rows].tolist()
    column_dists = second_dists[columns].tolist()
    rows = (rows * len(columns)).tolist()
    columns = columns.tolist()
    frontier = [(row_dists[0] + column_dists[0], 0, 0)]
    while frontier:
        _, row, column = heapq.heappop(frontier)
        yield rows[row] + columns[column]
        if column + 1 < len(columns):
            heapq.heappush(
                frontier, (row_dists[row] + column_dists[column + 1], row, column + 1)
            )
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(frontier, (row_dists[row + 1] + column_dists[0], row + 1, 0))


def nearest_cells(
    first_dists: np.ndarray, second_dists: np.ndarray, sizes: np.ndarray, n_entries: int
) -> np.ndarray:
    """Return the nearest non-empty cells by summed distance that together hold `n_entries`, or all if they hold fewer.

    The heap visits tiles of the sorted grid in order of their nearest corner. Once it has enough entries, it continues
    while a tile could still hold a cell nearer than those selected, so the result matches a cell-by-cell traversal.
    """
    rows, columns = (
        np.argsort(dists, kind="stable") for dists in (first_dists, second_dists)
    )
    row_corners = first_dists[rows[::TILE]]
    column_corners = second_dists[columns[::TILE]]
    tiles = (
        divmod(tile, len(column_corners))
        for tile in cells_by_distance(row_corners, column_corners)
    )

    def get_tile_cells(row: int, column: int) -> np.ndarray:
        return np.add.outer(
            rows[row * TILE :][:TILE] * len(second_dists),
            columns[column * TILE :][:TILE],
        ).ravel()

    def get_cell_distances(cells: np.ndarray) -> np.ndarray:
        return (
            first_dists[cells // len(second_dists)]
            + second_dists[cells % len(second_dists)]
        )

    def select_nearest(cell_groups: list[np.ndarray]) -> np.ndarray:
        cells = np.concatenate(cell_groups)
        non_empty = cells[sizes[cells] > 0]
        ordered = non_empty[np.argsort(get_cell_distances(non_empty))]
        return ordered[: np.searchsorted(np.cumsum(sizes[ordered]), n_entries) + 1]

    visited, n_visited_entries = [], 0
    for tile in tiles:
        visited.append(get_tile_cells(*tile))
        if (
            n_visited_entries := n_visited_entries + sizes[visited[-1]].sum()
        ) >= n_entries:
            break
    selected = select_nearest(visited)
    max_distance = get_cell_distances(selected[-1])
    candidate_tiles = takewhile(
        lambda tile: row_corners[tile[0]] + column_corners[tile[1]] < max_distance,
        tiles,
    )
    return select_nearest(
        [selected, *(get_tile_cells(*tile) for tile in candidate_tiles)]
    )


class _Entries:
    """Index entries that a task holds in memory for reranking."""

    def __init__(self, rows: pa.RecordBatch, width: int):
        self.ids = rows["vec_id"].to_numpy()
        self.cells = rows["cell"].to_numpy()
        self.vectors = _to_scaled_matrix(rows["embedding"], width)
        self.norms = _norms(self.vectors)

    def best(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return each query's top k entries within its `cells`, or among all entries if that column is absent."""
        blocks = (
            queries[start : start + QUERY_BLOCK]
            for start in range(0, len(queries), QUERY_BLOCK)
        )
        results = [
            columns for block in blocks for columns in self._best_of_block(block, k)
        ]
        return pa.record_batch(
            list(map(np.concatenate, zip(*results))),
            names=["query_id", "vec_id", "score", "cell"],
        )

    def _is_candidate(self, queries: pa.RecordBatch) -> np.ndarray:
        is_not_self = queries["vec_id"].to_numpy()[:, None] != self.ids
        if "cells" not in queries.column_names:
            return is_not_self
        (cells, offsets), is_probed = flatten_lists(queries["cells"]), np.zeros(
            is_not_self.shape, bool
        )
        starts = np.searchsorted(self.cells, cells)
        sizes = np.searchsorted(self.cells, cells, "right") - starts
        is_probed[
            offsets_to_row_indices(lengths_to_offsets(row_sums(sizes, offsets))),
            concat_ranges(starts, sizes),
        ] = True
        return is_probed & is_not_self

    def _best_of_block(
        self, queries: pa.RecordBatch, k: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        width = self.vectors.shape[1]
        is_candidate = self._is_candidate(queries)
        candidates = np.flatnonzero(is_candidate.any(axis=0))
        query_vectors = _to_scaled_matrix(queries["embedding"], width)
        products = (
            query_vectors[:, :width]
            @ self.vectors[candidates].T
            / self.norms[candidates]
        )
        for query_id, query, mask, approx_scores in zip(
            queries["vec_id"].to_numpy(), query_vectors, is_candidate, products
        ):
            indices = np.flatnonzero(mask[candidates])
            rows = candidates[indices]
            approx_scores = approx_scores[indices]
            if len(rows) > k:
                rows = rows[
                    approx_scores
                    >= np.partition(approx_scores, -k)[-k] - ROUNDING_TOLERANCE
                ]
            # Unlike a matrix product, this rounds equal vectors identically at any position, which preserves ties.
            scores = (self.vectors[rows] * query[:width]).sum(axis=1) / (
                self.norms[rows] * _norms(query)
            )
            top = np.lexsort((self.ids[rows], -scores))[:k]
            yield np.full(len(top), query_id), self.ids[rows[top]], scores[
                top
            ], self.cells[rows[top]]


class MultiIndex:
    """An index over the valid rows of `vectors`, which must have vec_id and embedding; other columns are ignored.

    A row is skipped, both as an entry and as a query, if its vec_id is null or its vector is null, empty, all zeros or
    has a null or non-finite component. Shorter vectors are zero-padded. Duplicate rows are indexed separately.
    The codebooks are trained on at most `sample_size` rows, sampled by id hash. Each grows with the table up to
    `max_centroids`, whose square bounds the broadcast table of cell sizes. The default suits eight million rows;
    beyond that, cells hold more entries, so each search reranks more candidates.
    """

    def __init__(
        self,
        vectors: DataFrame,
        sample_size: int = SAMPLE_SIZE,
        shard_size: int = 16_384,
        max_centroids: int = MAX_CENTROIDS,
    ):
        valid_vectors = _filter_valid_vectors(vectors)
        self._spark = vectors.sparkSession
        self._shard_size = shard_size
        self.size, width = valid_vectors.agg(
            F.count("*"), F.greatest(F.max(F.size("embedding")), F.lit(2))
        ).first()
        halves = _normalize_and_split(
            _sample(valid_vectors, self.size, sample_size)["embedding"], width
        )
        n_centroids = min(ceil(sqrt(self.size / ENTRIES_PER_CELL)), max_centroids)
        self.codebooks = codebooks = Codebooks(
            *(_kmeans(half, n_centroids) if self.size else half for half in halves)
        )
        get_codebooks = cache_per_worker(self._spark, lambda: codebooks)

        @F.arrow_udf("int")
        def assign_cell(embeddings: pa.Array) -> pa.Array:
            return get_codebooks().cells(embeddings)

        self.entries = materialize(
            valid_vectors.withColumn("cell", assign_cell("embedding"))
        )
        counts = self.entries.groupBy("cell").count().toArrow()
        self.cell_sizes = np.zeros(
            len(codebooks.first) * len(codebooks.second), np.int64
        )
        self.cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()

    def search(self, queries: DataFrame, k: int, n_candidates: int) -> DataFrame:
        """Return each query's k approximate nearest neighbours: query_id, rank (1-based), vec_id, score (exact cosine).

        Whole cells are probed until they cover `n_candidates` entries. A query never matches its own vec_id, and the
        smaller vec_id wins ties. Queries are deduplicated by vec_id. An empty query set or index produces empty output.
        """
        codebooks = self.codebooks
        sizes = self.cell_sizes
        shard_size = self._shard_size
        get_layout = cache_per_worker(
            self._spark, lambda: _ShardLayout(codebooks, sizes, shard_size)
        )
        min_candidates = max(n_candidates, k + 1)
        width = codebooks.width

        @F.arrow_udf("long")
        def assign_shard(cells: pa.Array, salts: pa.Array) -> pa.Array:
            return pa.array(get_layout().shards(cells.to_numpy(), salts.to_numpy()))

        def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                probes
                for batch in batches
                for probes in get_layout().probes(batch, min_candidates)
            )

        entries = self.entries.withColumn(
            "shard", assign_shard("cell", F.xxhash64("vec_id"))
        )
        valid_queries = self._asking(queries)
        probes = valid_queries.mapInArrow(
            build_probes,
            f"{valid_queries.schema.toDDL()}, shard long, cells array<int>",
        )
        sharded = entries.unionByName(probes, allowMissingColumns=True).repartition(
            "shard"
        )
        sharded = sharded.sortWithinPartitions("shard", F.col("cell").asc_nulls_last())
        neighbours = sharded.mapInArrow(
            lambda batches: _search_shards(batches, width, k), NEIGHBOUR_SCHEMA
        )
        return _rank_top_k(neighbours, k).select("query_id", "rank", "vec_id", "score")

    def candidates_for_recall(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 256
    ) -> int:
        """Return the smallest `n_candidates` that reaches `recall` on a sample of at most `sample_size` queries.

        The ground-truth neighbours come from a single brute-force pass over all entries.
        """
        valid_queries = self._asking(queries)
        sample = _sample(valid_queries, valid_queries.count(), sample_size)
        width = self.codebooks.width
        if not sample.num_rows:
            return 0

        def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (_Entries(batch, width).best(sample, k) for batch in batches)

        ground_truth = _rank_top_k(
            self.entries.mapInArrow(brute_force, NEIGHBOUR_SCHEMA), k
        )
        true_cells = dict(
            ground_truth.groupBy("query_id").agg(F.collect_list("cell")).collect()
        )
        depths = [0]
        for query_id, *distances in zip(
            sample["vec_id"].to_pylist(), *self.codebooks.distances(sample["embedding"])
        ):
            cell_dists = np.add.outer(*distances).ravel()
            depths += [
                self.cell_sizes[cell_dists <= cell_dists[cell]].sum()
                for cell in true_cells.get(query_id, [])
            ]
        return int(np.quantile(depths, recall, method="higher"))

    def _asking(self, queries: DataFrame) -> DataFrame:
        return (
            _filter_valid_vectors(queries)
            .filter(F.lit(self.size > 0))
            .groupBy("vec_id")
            .agg(F.min("embedding").alias("embedding"))
        )


class _ShardLayout:
    """Maps cells to the shards that store them."""

    def __init__(self, codebooks: Codebooks, cell_sizes: np.ndarray, shard_size: int):
        self._codebooks = codebooks
        self._shard_size = shard_size
        self._sizes = cell_sizes
        self._starts = lengths_to_offsets(cell_sizes)

    def shards(self, cells: np.ndarray, salts: np.ndarray) -> np.ndarray:
        starts = self._starts[cells]
        return (starts + salts % (self._starts[cells + 1] - starts)) // self._shard_size

    def probes(
        self, queries: pa.RecordBatch, n_candidates: int
    ) -> Iterator[pa.RecordBatch]:
        """Replicate each query once per target shard, with the cells to probe in that shard."""
        for row, distances in enumerate(
            zip(*self._codebooks.distances(queries["embedding"]))
        ):
            cells = np.sort(nearest_cells(*distances, self._sizes, n_candidates))
            first = self._starts[cells] // self._shard_size
            last = (self._starts[cells + 1] - 1) // self._shard_size
            shards, n_cells = np.unique(
                concat_ranges(first, last - first + 1), return_counts=True
            )
            cells = np.repeat(cells, last - first + 1).astype(np.int32)
            cells_by_shard = pa.ListArray.from_arrays(
                lengths_to_offsets(n_cells).astype(np.int32), cells
            )
            replicas = queries.take(np.full(len(shards), row))
            yield replicas.append_column("shard", pa.array(shards)).append_column(
                "cells", cells_by_shard
            )


def _search_shards(
    batches: Iterator[pa.RecordBatch], width: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top k entries per query and shard. A shard's entries must arrive sorted by cell, before its queries."""
    shard, entry_batches, entries = None, [], None
    for batch in batches:
        keys = 2 * batch["shard"].to_numpy() + batch["cell"].is_null().to_numpy(
            zero_copy_only=False
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
        ):
            rows, (next_shard, are_queries) = batch[start:end], divmod(keys[start], 2)
            if next_shard != shard:
                shard = next_shard
                entry_batches = []
                entries = None
            if not are_queries:
                entry_batches.append(rows)
            elif entry_batches:
                entries = entries or _Entries(pa.concat_batches(entry_batches), width)
                yield entries.best(rows, k)


def _rank_top_k(neighbours: DataFrame, k: int) -> DataFrame:
    return top_n(neighbours, ["query_id"], [F.col("score").desc(), "vec_id"], k, "rank")


def _sample(rows: DataFrame, n_rows: int, size: int) -> pa.RecordBatch:
    """Sample at most `size` rows by id hash. Filtering first prevents every task from sending `size` rows."""
    bucket = F.pmod(F.xxhash64("vec_id"), F.lit(max(n_rows, 1)))
    table = rows.filter(bucket < size).orderBy(bucket, "vec_id").limit(size).toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], names=table.column_names
    )
