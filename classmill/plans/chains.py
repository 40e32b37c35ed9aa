"""Resolve parent chains to their ends by pointer doubling: a chain of n hops takes about log2(n) joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.plans.lineage import materialize_with_metrics
from classmill.plans.skew import HotKeys


def resolve_chain_ends(nodes: DataFrame) -> DataFrame:
    """Follow the `parent` pointers from each distinct `node`, and return the chain's `end` and the number of `hops`.

    A chain ends at a node with no parent, or at a parent missing from `nodes`. If it runs into a cycle, both are null.
    """
    n_unresolved = F.count_if(~F.col("done"))
    frontier, metrics = materialize_with_metrics(
        nodes.select(
            "node",
            F.coalesce("parent", "node").alias("end"),
            F.isnotnull("parent").cast("bigint").alias("hops"),
            F.isnull("parent").alias("done"),
        ),
        n_open=n_unresolved,
    )
    chains, prev_n_unresolved = frontier, None
    # Each iteration resolves at least one acyclic chain if any remain. Once progress stops, the rest lead to cycles.
    while metrics["n_open"] not in (0, prev_n_unresolved):
        prev_n_unresolved = metrics["n_open"]
        next_hops = chains.select(
            F.col("node").alias("end"), F.struct("end", "hops", "done").alias("onward")
        )
        unresolved = frontier.filter(~F.col("done"))
        extended = (
            HotKeys(unresolved, ["end"])
            .join(unresolved, next_hops, ["end"], spread_by="node", how="left")
            .select(
                "node",
                F.coalesce("onward.end", "end").alias("end"),
                (F.col("hops") + F.zeroifnull("onward.hops")).alias("hops"),
                F.coalesce("onward.done", F.lit(True)).alias("done"),
            )
        )
        frontier, metrics = materialize_with_metrics(extended, n_open=n_unresolved)
        chains = chains.filter("done").unionByName(frontier)
    return chains.select(
        "node",
        *(F.when(F.col("done"), F.col(name)).alias(name) for name in ("end", "hops"))
    )
