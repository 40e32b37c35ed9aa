import math

import numpy as np
import pyarrow as pa
import pytest

from classmill.llm.multi_index import MultiIndex, cells_by_distance, nearest_cells
from tests.llm.corpus import collect_sorted_tuples, add_conflicting_columns

K = 5


def brute_force(vectors, query_ids):
    """Return each query's top K neighbours by cosine similarity, given a mapping of IDs to valid vectors."""
    normalized = {
        vec_id: np.array(vector, float) / math.hypot(*vector)
        for vec_id, vector in vectors.items()
    }
    ranked = []
    for query_id in query_ids:
        candidates = [
            (-round(float(vec @ normalized[query_id]), 12), vec_id)
            for vec_id, vec in normalized.items()
        ]
        nearest = sorted(pair for pair in candidates if pair[1] != query_id)[:K]
        ranked += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(nearest, start=1)
        ]
    return sorted(ranked)


def embeddings(spark, rows):
    ids, vectors = zip(*rows)
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
        }
    )
    return add_conflicting_columns(
        spark.createDataFrame(table), "cell", "shard", "score"
    ).repartition(3)


@pytest.fixture(scope="module")
def vectors():
    """Generate clustered vectors with widely varying norms, with one vector duplicated in a third of the rows."""
    rng = np.random.default_rng(4)
    points = rng.normal(size=(30, 15))[rng.integers(30, size=1200)] + 0.4 * rng.normal(
        size=(1200, 15)
    )
    points *= 10.0 ** rng.integers(-200, 200, size=(1200, 1))
    points[::3] = points[0]
    return dict(enumerate(points.tolist()))


@pytest.fixture(scope="module")
def index_and_queries(scattered, vectors):
    invalid = [
        None,
        [],
        [0.0] * 15,
        [None, *vectors[1][1:]],
        [math.nan] * 15,
        [-math.inf, *vectors[1][1:]],
    ]
    df = embeddings(
        scattered,
        [*vectors.items(), *zip(range(2000, 3000, 20), invalid), (None, vectors[1])],
    )
    return MultiIndex(df, sample_size=600, shard_size=100), df.filter("vec_id % 20 = 0")


def test_heap_traversal_orders_all_cells_by_summed_distance():
    row_dists = np.random.default_rng(1).random(7)
    col_dists = np.random.default_rng(2).random(5)
    assert (
        list(cells_by_distance(row_dists, col_dists))
        == np.argsort(np.add.outer(row_dists, col_dists).ravel()).tolist()
    )


@pytest.mark.parametrize("shape", [(1, 1), (3, 20), (16, 16), (45, 37)])
def test_tiled_traversal_matches_cell_by_cell_traversal(shape):
    rng = np.random.default_rng(shape)
    row_dists = rng.random(shape[0])
    col_dists = 5 * rng.random(shape[1])
    sizes = rng.poisson(1, math.prod(shape))
    sizes[0] = 300
    nonempty = [cell for cell in cells_by_distance(row_dists, col_dists) if sizes[cell]]
    for n_entries in (1, 7, 64, 301, 900, 10_000):
        expected = [
            cell
            for cell, end in zip(nonempty, np.cumsum(sizes[nonempty]))
            if end - sizes[cell] < n_entries
        ]
        assert (
            nearest_cells(row_dists, col_dists, sizes, n_entries).tolist() == expected
        )


def test_centroid_limit_preserves_all_entries(spark, vectors):
    index = MultiIndex(embeddings(spark, vectors.items()), max_centroids=3)
    assert len(index.cell_sizes) == 9 and index.cell_sizes.sum() == len(vectors)


def test_exhaustive_search_matches_brute_force(index_and_queries, vectors):
    index, queries = index_and_queries
    actual = sorted(collect_sorted_tuples(index.search(queries, K, index.size)))
    expected = brute_force(vectors, range(0, 1200, 20))
    assert index.size == index.cell_sizes.sum() == 1200
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-11
    )


def test_calibrated_candidate_count_gives_high_recall_without_full_scan(
    index_and_queries, vectors
):
    index, queries = index_and_queries
    n_candidates = index.candidates_for_recall(queries, K, 0.97, sample_size=30)
    actual = set(
        collect_sorted_tuples(
            index.search(queries, K, n_candidates), "query_id", "vec_id"
        )
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force(vectors, range(0, 1200, 20))
    }
    assert (
        n_candidates < index.size / 2
        and len(actual) == len(expected)
        and len(actual & expected) >= 0.9 * len(expected)
    )


def test_returns_all_mixed_dimension_candidates_when_fewer_than_k(spark):
    df = embeddings(
        spark, [(0, [1.0]), (0, [1.0]), (1, [3.0, 4.0]), (2, [-2.0]), (2, [-2.0])]
    )
    actual = collect_sorted_tuples(MultiIndex(df).search(df.filter("vec_id = 0"), K, 1))
    assert actual == [(0, 1, 1, 0.6), (0, 2, 2, -1.0), (0, 3, 2, -1.0)]
