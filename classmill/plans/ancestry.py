"""Longest paths and first-parent chains in commit graphs of any size.

Each history is partitioned into blocks of consecutive commits, and a task processes many complete blocks at once with
NumPy. Nearly every history fits in a single block. For a longer one, each block is first reduced to spans: the
distances from its entry commits to its exits. That small graph is solved by repeated squaring, in a number of joins
that is logarithmic in the number of blocks, and provides the boundary values for each block.
"""

from collections.abc import Iterator
from graphlib import TopologicalSorter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.plans.groups import map_whole_groups
from classmill.plans.lineage import materialize, materialize_with_metrics
from classmill.plans.skew import lookup_join

BLOCK_SIZE = 20_000
HEAD = 0
# Sentinel parent for root commits. It is outside the range of `seq`, and its generation is 0.
NO_PARENT = 1 << 40

Links = list[dict]


def compute_generations(links: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Compute each commit's `generation` (1-based, along its longest ancestor path) and `on_mainline` flag.

    `links` has at least one row per commit: `repo`, `sha`, its position `seq`, a `parent`'s position or null, and
    whether that parent `is_first`. The mainline follows first parents from position 0.
    """
    block = F.floor(F.col("seq") / block_size)
    leaves_block = F.coalesce(
        F.floor(F.col("parent") / block_size) != block, F.lit(False)
    )
    links, metrics = materialize_with_metrics(
        links.withColumns(
            {
                "block": block,
                "leaves_block": leaves_block,
                "parent": F.coalesce("parent", F.lit(NO_PARENT)),
            }
        ),
        n_leaving=F.count_if("leaves_block"),
    )
    if metrics["n_leaving"]:
        links = _with_boundary_values(links)
    else:
        links = links.withColumns(
            {"parent_generation": F.lit(0), "enters_mainline": F.col("seq") == HEAD}
        )
    schema = "repo string, sha string, generation int, on_mainline boolean"
    return map_whole_groups(
        links.drop("leaves_block"),
        ["repo", "block"],
        _compute_block_generations,
        schema,
    )


def _with_boundary_values(links: DataFrame) -> DataFrame:
    """Add the generation of parents in other blocks, and flag where the mainline enters each block."""
    entries = links.where("leaves_block").select(
        "repo", F.col("parent").alias("seq"), F.lit(True).alias("is_entry")
    )
    flagged_links = links.join(entries.distinct(), ["repo", "seq"], "left").withColumn(
        "is_entry", F.isnotnull("is_entry") | (F.col("seq") == HEAD)
    )
    spans = materialize(_compute_spans(flagged_links))
    mainline = spans.where(F.col("seq") == HEAD).select("repo", "seq").distinct()
    is_unresolved = F.col("exit") != NO_PARENT
    n_unresolved = True
    while n_unresolved:
        mainline_spans = spans.where(is_unresolved & F.col("is_first")).join(
            mainline, ["repo", "seq"], "left_semi"
        )
        mainline = materialize(mainline.union(mainline_spans.select("repo", "exit")))
        spans, metrics = materialize_with_metrics(
            _double_spans(spans), n_open=F.count_if(is_unresolved)
        )
        n_unresolved = metrics["n_open"]
    generations = spans.select(
        "repo",
        F.col("seq").alias("parent"),
        F.col("distance").alias("parent_generation"),
    )
    return (
        links.join(generations, ["repo", "parent"], "left")
        .join(
            mainline.withColumn("enters_mainline", F.lit(True)), ["repo", "seq"], "left"
        )
        .withColumn(
            "enters_mainline", F.isnotnull("enters_mainline") | (F.col("seq") == HEAD)
        )
        .fillna({"parent_generation": 0})
    )


def _double_spans(spans: DataFrame) -> DataFrame:
    """Extend every span that has not reached a root with the spans that start at its exit."""
    next_spans = spans.select(
        "repo",
        F.col("seq").alias("exit"),
        F.struct("exit", "distance", "is_first").alias("onward"),
    )
    return (
        lookup_join(spans, next_spans, ["repo", "exit"], "left")
        .groupBy("repo", "seq", F.coalesce("onward.exit", "exit").alias("exit"))
        .agg(
            F.max(F.col("distance") + F.zeroifnull("onward.distance")).alias(
                "distance"
            ),
            F.bool_or(F.col("is_first") & F.col("onward.is_first")).alias("is_first"),
        )
    )


def _compute_spans(links: DataFrame) -> DataFrame:
    """Apply `_compute_block_spans` to the histories that have more than one block."""

    @F.pandas_udf(
        "array<struct<seq: bigint, exit: bigint, distance: int, is_first: boolean>>"
    )
    def compute_spans_udf(blocks: pd.Series) -> pd.Series:
        return blocks.map(_compute_block_spans)

    multi_block_links = lookup_join(
        links,
        links.where("leaves_block").select("repo").distinct(),
        ["repo"],
        "left_semi",
    )
    link = F.struct("seq", "parent", "is_first", "is_entry")
    blocks = multi_block_links.groupBy("repo", "block").agg(
        F.collect_list(link).alias("links")
    )
    return blocks.select("repo", F.inline_outer(compute_spans_udf("links")))


def _iter_topological_order(links: Links) -> Iterator[tuple[int, Links]]:
    """Yield each commit in a block with its links, in topological order (ancestors first)."""
    by_commit: dict[int, Links] = {}
    for link in links:
        by_commit.setdefault(link["seq"], []).append(link)
    parents = {
        seq: [link["parent"] for link in commit_links if link["parent"] in by_commit]
        for seq, commit_links in by_commit.items()
    }
    return ((seq, by_commit[seq]) for seq in TopologicalSorter(parents).static_order())


def _compute_block_spans(links: Links) -> list[dict]:
    """Compute the longest distance from each block entry to each exit, and flag the exit on the first-parent chain."""
    distances, first_parent_exit, spans = {}, {}, []
    for seq, commit_links in _iter_topological_order(links):
        exit_distances = distances[seq] = {}
        first_parent_exit[seq] = next(
            first_parent_exit.get(link["parent"], link["parent"])
            for link in commit_links
            if link["is_first"]
        )
        for link in commit_links:
            for exit_seq, distance in distances.get(
                link["parent"], {link["parent"]: 0}
            ).items():
                exit_distances[exit_seq] = max(
                    exit_distances.get(exit_seq, 0), distance + 1
                )
        if commit_links[0]["is_entry"]:
            spans += [
                {
                    "seq": seq,
                    "exit": exit_seq,
                    "distance": distance,
                    "is_first": exit_seq == first_parent_exit[seq],
                }
                for exit_seq, distance in exit_distances.items()
            ]
    return spans


def _compute_block_generations(links: pd.DataFrame) -> pd.DataFrame:
    """Compute generations for complete blocks from their boundary values, and trace the mainline from its entry points.

    Each commit selects one parent, initially its first parent. Pointer doubling computes the path lengths, and each
    merge then switches to its highest-generation parent, until convergence. Without merges this takes one iteration.
    """
    commit_idx, commits = pd.MultiIndex.from_frame(
        links[["repo", "block", "seq"]]
    ).factorize()
    boundary_idx = len(commits)
    parent_idx = commits.get_indexer(
        pd.MultiIndex.from_frame(links[["repo", "block", "parent"]])
    ) % (boundary_idx + 1)
    link_weights = 1 + np.where(
        parent_idx == boundary_idx, links["parent_generation"], 0
    )
    first_parent_links = np.flatnonzero(links["is_first"])
    first_parent_links = first_parent_links[np.argsort(commit_idx[first_parent_links])]

    on_mainline = np.append(
        links["enters_mainline"].to_numpy(bool)[first_parent_links], False
    )
    for ancestor_idx in _iter_ancestor_jumps(parent_idx[first_parent_links]):
        on_mainline[ancestor_idx[on_mainline]] = True

    selected_links = first_parent_links.copy()
    while True:
        generation = np.append(link_weights[selected_links], 0)
        for ancestor_idx in _iter_ancestor_jumps(parent_idx[selected_links]):
            generation += generation[ancestor_idx]
        candidate_generation = link_weights + generation[parent_idx]
        improving_links = np.flatnonzero(candidate_generation > generation[commit_idx])
        if not len(improving_links):
            commit_rows = links[["repo", "sha"]].iloc[first_parent_links]
            return commit_rows.assign(
                generation=generation[:boundary_idx],
                on_mainline=on_mainline[:boundary_idx],
            )
        improving_links = improving_links[
            np.argsort(candidate_generation[improving_links])
        ]
        selected_links[commit_idx[improving_links]] = improving_links


def _iter_ancestor_jumps(parent_idx: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the ancestor indices 1, 2, 4, ... steps back, while any is still inside its block.

    The index after the last commit is a sentinel for the block boundary.
    """
    ancestor_idx = np.append(parent_idx, len(parent_idx))
    while (ancestor_idx < len(parent_idx)).any():
        yield ancestor_idx
        ancestor_idx = ancestor_idx[ancestor_idx]
