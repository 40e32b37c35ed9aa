"""Connected components for graphs of any size and diameter.

Edges are rewritten, preserving connectivity, until each component is a star centered on its minimum node.
Each task first contracts its own edges, similar to a map-side combine. Components that span partitions are
resolved by the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). Each step is an aggregation and a join, so a node's edges never have to fit in a single task.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.plans.lineage import materialize, materialize_with_metrics
from classmill.plans.skew import with_group_totals

# A task contracts and flushes its buffer once it holds more than this many edges.
MAX_LOCAL_LINKS = 500_000


def with_components(
    nodes: DataFrame,
    edges: DataFrame,
    scope_cols: Sequence[str],
    node_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the minimum node in the connected component of `node_col`, which may be the node itself.

    `edges` must contain `scope_cols` and the endpoints `a` and `b`. Nodes in different scopes are never connected.
    """
    oriented_edges = edges.select(
        *scope_cols, F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")
    )
    stars = _contract_to_stars(
        oriented_edges.filter(F.col("node") != F.col("to")).distinct(), scope_cols
    )
    labels = stars.select(
        *scope_cols, F.col("node").alias(node_col), F.col("to").alias(output_col)
    )
    return nodes.join(labels, [*scope_cols, node_col], "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def label_components_local(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each zero-indexed node with the minimum node in its component, given edges from `src` to `dst`."""
    labels = np.arange(n_nodes)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
    return labels


def _contract_to_stars(edges: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    while True:
        edges, metrics = materialize_with_metrics(edges, n_links=F.count("*"))
        if metrics["n_links"] <= MAX_LOCAL_LINKS:
            return materialize(
                edges.coalesce(1).mapInArrow(_contract_partition, edges.schema)
            )
        # Range partitioning keeps a small scope in one partition and splits a large one across several.
        edges = materialize(
            edges.repartitionByRange(*scope_cols, "to", "node").mapInArrow(
                _contract_partition, edges.schema
            )
        )
        if _is_star_forest(edges, scope_cols):
            return edges
        edges = _small_star(materialize(_large_star(edges, scope_cols)), scope_cols)


def _symmetrize_edges(edges: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    reversed_edge = F.struct(F.col("to").alias("node"), F.col("node").alias("to"))
    return edges.select(
        *scope_cols, F.inline(F.array(F.struct("node", "to"), reversed_edge))
    )


def _is_star_forest(edges: DataFrame, scope_cols: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbor has exactly one neighbor."""
    neighbor_stats = (
        _symmetrize_edges(edges, scope_cols)
        .groupBy(*scope_cols, "node")
        .agg(F.min("to").alias("least"), F.count("*").alias("n"))
    )
    return neighbor_stats.filter(
        (F.col("least") < F.col("node")) & (F.col("n") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbors to the minimum node in its neighborhood."""
    edges_with_min = with_group_totals(
        _symmetrize_edges(edges, scope_cols), [*scope_cols, "node"], least=F.min("to")
    )
    larger_neighbors = edges_with_min.filter(F.col("to") > F.col("node"))
    return larger_neighbors.select(
        *scope_cols, F.col("to").alias("node"), F.least("node", "least").alias("to")
    )


def _small_star(edges: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum node among them."""
    edges_with_min = with_group_totals(edges, [*scope_cols, "node"], least=F.min("to"))
    new_src = F.when(F.col("to") == F.col("least"), F.col("node")).otherwise(
        F.col("to")
    )
    return edges_with_min.select(
        *scope_cols, new_src.alias("node"), F.col("least").alias("to")
    ).distinct()


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered > MAX_LOCAL_LINKS:
            yield from _contract_to_stars_local(
                pa.Table.from_batches(buffer)
            ).to_batches()
            buffer, n_buffered = [], 0
    if n_buffered:
        yield from _contract_to_stars_local(pa.Table.from_batches(buffer)).to_batches()


def _contract_to_stars_local(edges: pa.Table) -> pa.Table:
    sources = edges.drop_columns("to")
    endpoints = pa.concat_tables(
        [sources, pa.table(edges.drop_columns("node").columns, schema=sources.schema)]
    )
    codes = np.zeros(endpoints.num_rows, np.int64)
    for column in endpoints.columns:
        ranks = pc.rank(column, tiebreaker="dense").to_numpy().astype(np.int64)
        _, first_indices, codes = np.unique(
            codes * (endpoints.num_rows + 1) + ranks,
            return_index=True,
            return_inverse=True,
        )
    labels = label_components_local(len(first_indices), *np.split(codes, 2))
    leaves = np.flatnonzero(labels != np.arange(len(labels)))
    centers = endpoints["node"].take(first_indices[labels[leaves]])
    return pa.table(
        [*endpoints.take(first_indices[leaves]).columns, centers], schema=edges.schema
    )
