"""A k-d tree with weight-balanced leaves, fitted without sorting or shuffling the input points.

Each node represents a range of leaves. It is split along the axis with the widest spread, at the weighted median, or
at the adjacent quantile if it has an odd number of leaves. All nodes of a level are split together: each pass over
the points builds a histogram per node and narrows the search to the bin containing the split, until one point
remains. The medians are therefore exact, and the data collected to the driver depends only on the number of leaves.

Each point has a `weight`, an array of `keys` built by `point_key`, and `units`: 1, or 0 if its keys duplicate those of
another point that is already counted.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COORDINATE_BITS, TIE_BITS = 20, 43
# Bin budget per pass, divided among the nodes. Each node gets at least `LEAST_BINS`.
HISTOGRAM_BINS, LEAST_BINS = 1 << 15, 16
# Bounds the size of the histograms and of the tree sent to tasks.
MAX_LEAVES = 1 << 18


def point_key(share: Column, tie_breaker: Column) -> Column:
    """Build a sort key for one axis: the coordinate (0 to 1) in the high bits, a tie-breaking hash in the low bits."""
    coordinate = (share * ((1 << COORDINATE_BITS) - 1)).cast("long")
    return F.shiftleft(coordinate, TIE_BITS).bitwiseOR(
        F.shiftrightunsigned(tie_breaker, 64 - TIE_BITS)
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


class KdTree(NamedTuple):
    """The first `depth` levels of splits. Entry i separates leaf i - 1 from leaf i: keys >= `cuts[i]` go right."""

    axes: np.ndarray
    cuts: np.ndarray
    depth: int

    def locate(self, keys: np.ndarray) -> np.ndarray:
        """Return the node containing each row of keys, identified by the index of its first leaf."""
        start = np.zeros(len(keys), np.int64)
        end = np.full(len(keys), len(self.cuts))
        for _ in range(self.depth):
            mid = (start + end) // 2
            goes_left = (mid > start) & (
                keys[np.arange(len(keys)), self.axes[mid]] < self.cuts[mid]
            )
            start = np.where(goes_left, start, mid)
            end = np.where(goes_left, mid, end)
        return start

    def node(self) -> Column:
        """Return a column expression that applies `locate` to the `keys` column."""

        @F.arrow_udf("int")
        def locate_node(keys: pa.Array) -> pa.Array:
            return pa.array(self.locate(_to_matrix(keys)), pa.int32())

        return locate_node("keys")


class _SplitSearch:
    """Search state for one node's split. The search covers keys from `low` to `high` and ends when they are equal.

    Each side gets at least as many units as it has leaves, so a heavily weighted point cannot cause empty leaves.
    """

    def __init__(self, stats: dict, n_left: int, n_right: int):
        lows = np.array(stats["lows"])
        highs = np.array(stats["highs"])
        self.axis = int(np.argmax((highs >> TIE_BITS) - (lows >> TIE_BITS)))
        self.low, self.high = stats["lows"][self.axis], stats["highs"][self.axis]
        self.cut = self.low
        # The target weight and both unit bounds are relative to `low`.
        self._weight_wanted = stats["weight"] * n_left / (n_left + n_right)
        self._least_units = min(n_left, stats["units"])
        self._most_units = stats["units"] - n_right

    def narrow(
        self,
        lows: np.ndarray,
        highs: np.ndarray,
        weights: np.ndarray,
        units: np.ndarray,
    ) -> None:
        """Narrow to the first bin that meets the left side's target, and provisionally split at its nearer edge."""
        cum_weight = np.cumsum(weights)
        cum_units = np.cumsum(units)
        is_full = (cum_units >= self._least_units) & (
            (cum_weight >= self._weight_wanted) | (cum_units >= self._most_units)
        )
        bin_idx = int(np.argmax(is_full))
        self.low, self.high = int(lows[bin_idx]), int(highs[bin_idx])
        self._weight_wanted -= cum_weight[bin_idx] - weights[bin_idx]
        self._least_units -= cum_units[bin_idx] - units[bin_idx]
        self._most_units -= cum_units[bin_idx] - units[bin_idx]
        goes_left = self._least_units > 0 or 2 * self._weight_wanted >= weights[bin_idx]
        self.cut = min(self.high + 1, np.iinfo(np.int64).max) if goes_left else self.low


def fit_tree(points_df: DataFrame, n_leaves: int) -> KdTree:
    """Fit a tree that partitions the points into `n_leaves`. Materialize the input first: it is scanned repeatedly."""
    if not 1 <= n_leaves <= MAX_LEAVES:
        raise ValueError(f"A tree has 1 to {MAX_LEAVES} leaves, not {n_leaves}")
    tree = KdTree(np.zeros(n_leaves, np.int64), np.zeros(n_leaves, np.int64), depth=0)
    n_axes = next((len(row["keys"]) for row in points_df.select("keys").take(1)), 0)
    ends = {0: n_leaves}
    while n_axes and len(ends) < n_leaves:
        midpoints = {
            start: (start + end) // 2 for start, end in ends.items() if end - start > 1
        }
        searches = {
            node: _SplitSearch(
                stats, midpoints[node] - node, ends[node] - midpoints[node]
            )
            for stats in _compute_node_stats(points_df, tree, n_axes)
            if (node := stats["node"]) in midpoints
        }
        while pending := {
            node: search
            for node, search in searches.items()
            if search.low < search.high
        }:
            _refine_splits(points_df, tree, pending)
        tree = KdTree(tree.axes.copy(), tree.cuts.copy(), tree.depth + 1)
        for node, search in searches.items():
            tree.axes[midpoints[node]], tree.cuts[midpoints[node]] = (
                search.axis,
                search.cut,
            )
        ends |= {mid: ends[start] for start, mid in midpoints.items()} | midpoints
    return tree


def _compute_node_stats(points_df: DataFrame, tree: KdTree, n_axes: int) -> list[dict]:
    """Collect each node's total weight and units, and its minimum and maximum key on every axis."""
    keys = [F.col("keys")[axis] for axis in range(n_axes)]
    bounds = F.array(*map(F.min, keys)).alias("lows"), F.array(*map(F.max, keys)).alias(
        "highs"
    )
    return (
        points_df.withColumn("node", tree.node())
        .groupBy("node")
        .agg(*bounds, *_totals())
        .toArrow()
        .to_pylist()
    )


def _totals() -> list[Column]:
    return [F.sum("weight").alias("weight"), F.sum("units").alias("units")]


def _refine_splits(
    points_df: DataFrame, tree: KdTree, searches: dict[int, _SplitSearch]
) -> None:
    """Advance every split search by one step, using a single pass over the points."""
    n_bins = max(HISTOGRAM_BINS // len(searches), LEAST_BINS)
    ranges = np.tile([0, 0, -1], (len(tree.cuts), 1))
    ranges[list(searches)] = [
        (search.axis, search.low, search.high) for search in searches.values()
    ]

    def assign_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _to_matrix(batch["keys"])
            nodes = tree.locate(keys)
            axis, low, high = ranges[nodes].T
            key = keys[np.arange(len(keys)), axis]
            bins = (key - low) // (np.maximum(high - low, 0) // n_bins + 1)
            columns = {
                "node": nodes,
                "bin": bins,
                "key": key,
                "weight": batch["weight"],
                "units": batch["units"],
            }
            yield pa.record_batch(columns).filter((low <= key) & (key <= high))

    histograms = (
        points_df.select("keys", "weight", "units")
        .mapInArrow(
            assign_bins, "node long, bin long, key long, weight long, units long"
        )
        .groupBy("node", "bin")
        .agg(F.min("key").alias("low"), F.max("key").alias("high"), *_totals())
        .toArrow()
        .sort_by([("node", "ascending"), ("bin", "ascending")])
    )
    nodes, starts = np.unique(histograms["node"], return_index=True)
    bins = np.stack(
        [histograms[name].to_numpy() for name in ("low", "high", "weight", "units")]
    )
    for node, node_bins in zip(nodes.tolist(), np.split(bins, starts[1:], axis=1)):
        searches[node].narrow(*node_bins)
