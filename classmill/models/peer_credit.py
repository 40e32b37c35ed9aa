"""Adjust peer ratings for fairness by weighting them by the rater's PageRank or correcting for rater leniency.

Both methods solve one linear system per team. Most teams are small, so Spark groups their ratings and NumPy solves
them in batches. However, a team is a connected component of the review graph, which spans a whole course when raters
are assigned randomly. Above `MAX_LOCAL_TEAM_ROWS` reviews, the same algorithm runs as distributed joins and aggregations.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.operators.peer_reviews import TEAM_KEY
from classmill.plans.components import with_components
from classmill.plans.groups import map_whole_groups
from classmill.plans.lineage import materialize, materialize_with_metrics
from classmill.plans.skew import lookup_join, with_group_totals

# PageRank damping factor: the fraction of a person's standing that comes from their teammates.
DAMPING = 0.85
# Each distributed iteration costs a Spark job, so the distributed solvers use a slightly looser tolerance.
TOLERANCE, JOIN_TOLERANCE = 1e-12, 1e-10
# Maximum number of reviews in a team that is solved within a single task.
MAX_LOCAL_TEAM_ROWS = 20_000

PAGERANK_SCHEMA = "survey_id bigint, username string, team string, standing double"
EFFECTS_SCHEMA = """
    survey_id bigint, role string, username string, n_ratings bigint, mean double, raw_mean double, effect double"""


def _factorize(pdf: pd.DataFrame, *columns: str) -> np.ndarray:
    """Encode distinct combinations of `columns` as zero-based integers, in order of first appearance."""
    return pdf.groupby(list(columns), sort=False).ngroup().to_numpy()


def peer_standing(
    teams: DataFrame, ratings: DataFrame, large_team: int = MAX_LOCAL_TEAM_ROWS
) -> DataFrame:
    """Compute each team member's `standing`, a PageRank score that averages 1 within each team.

    Each member's score is distributed in proportion to the ratings they gave, or uniformly if they gave none.
    """
    edges = ratings.groupBy(
        "survey_id", F.col("rater").alias("username"), "person"
    ).agg(F.sum("rating").alias("points"))
    members = teams.select(*TEAM_KEY, "username").join(
        edges, ["survey_id", "username"], "left"
    )
    small_df, large_df = _split_by_group_size(
        materialize(members), TEAM_KEY, large_team
    )
    ranks = map_whole_groups(small_df, TEAM_KEY, _solve_pagerank_local, PAGERANK_SCHEMA)
    return (
        ranks
        if large_df is None
        else ranks.unionByName(_solve_pagerank_distributed(large_df))
    )


def _split_by_group_size(
    rows: DataFrame, group_key: list[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows in groups of at most `max_rows` rows, and the rows in larger groups (None if there are none)."""
    large_groups = rows.groupBy(*group_key).count().where(F.col("count") > max_rows)
    if large_groups.isEmpty():
        return rows, None
    small_df, large_df = (
        lookup_join(rows, large_groups, group_key, how)
        for how in ("left_anti", "left_semi")
    )
    return small_df, materialize(large_df)


def _solve_pagerank_distributed(rows: DataFrame) -> DataFrame:
    """Run power iteration until the bound on the total remaining change is within the tolerance."""
    person_key = ["survey_id", "username"]
    edges = with_group_totals(
        rows.dropna(subset="person"), person_key, total=F.sum("points")
    )
    edges = materialize(
        edges.select(
            *person_key, "person", (F.col("points") / F.col("total")).alias("share")
        )
    )
    members = rows.groupBy(*TEAM_KEY, "username").agg(
        (F.count("person") == 0).cast("double").alias("is_silent")
    )
    members = materialize(members.withColumn("standing", F.lit(1.0)))
    max_change = 1.0
    while max_change * DAMPING / (1 - DAMPING) > JOIN_TOLERANCE:
        in_edges = lookup_join(edges, members, person_key).groupBy(
            "survey_id", F.col("person").alias("username")
        )
        contributions = in_edges.agg(
            F.sum(F.col("standing") * F.col("share")).alias("received")
        )
        new_rank = 1 - DAMPING + DAMPING * (F.zeroifnull("received") + F.col("even"))
        updated = (
            with_group_totals(
                members, TEAM_KEY, even=F.avg(F.col("standing") * F.col("is_silent"))
            )
            .join(contributions, person_key, "left")
            .withColumns(
                {
                    "standing": new_rank,
                    "change": F.abs(new_rank / F.col("standing") - 1),
                }
            )
        )
        members, metrics = materialize_with_metrics(
            updated.drop("received", "even"), change=F.max("change")
        )
        max_change = metrics["change"]
    return members.select("survey_id", "username", "team", "standing")


def _solve_pagerank_local(rows: pd.DataFrame) -> pd.DataFrame:
    members = rows[["survey_id", "username", "team"]].drop_duplicates()
    index = pd.MultiIndex.from_frame(members[["survey_id", "username"]])
    team_codes = _factorize(members, *TEAM_KEY)
    edges = rows.dropna(subset="person")
    src, dst = (
        index.get_indexer(pd.MultiIndex.from_frame(edges[["survey_id", column]]))
        for column in ("username", "person")
    )
    points = edges["points"].to_numpy(float)
    out_totals = np.bincount(src, points, len(members))
    weights = points / out_totals[src]
    ranks = np.ones(len(members))
    # The L1 error starts below twice the number of members, and each iteration scales it by at most `DAMPING`.
    for _ in range(math.ceil(math.log(TOLERANCE / (2 * len(members)), DAMPING))):
        dangling_share = np.bincount(
            team_codes, ranks * (out_totals == 0)
        ) / np.bincount(team_codes)
        ranks = (
            1
            - DAMPING
            + DAMPING
            * (
                np.bincount(dst, ranks[src] * weights, len(members))
                + dangling_share[team_codes]
            )
        )
    return members.assign(standing=ranks)


def rating_effects(
    ratings: DataFrame, large_team: int = MAX_LOCAL_TEAM_ROWS
) -> DataFrame:
    """Model each rating as the survey `mean` plus an evaluatee `effect` and a rater `effect`.

    Uses least squares with a unit L2 penalty on every effect. Returns one row per survey, `role` (`person` or
    `rater`) and `username`, with the number of ratings in that role and their `raw_mean`.
    """
    agg_exprs = F.count("*").alias("n_ratings"), F.sum("rating").alias("points")
    pairs = materialize(ratings.groupBy("survey_id", "rater", "person").agg(*agg_exprs))
    pairs = with_group_totals(
        pairs, ["survey_id"], mean=F.sum("points") / F.sum("n_ratings")
    )
    # Teams are independent given the survey mean, but finding connected components only pays off for large surveys.
    local_pairs, large_df = _split_by_group_size(pairs, ["survey_id"], large_team)
    local_pairs = local_pairs.withColumn("team", F.lit(""))
    if large_df is not None:
        edges = large_df.withColumnsRenamed({"rater": "a", "person": "b"})
        team_pairs = materialize(
            with_components(large_df, edges, ["survey_id"], "rater", "team")
        )
        small_df, large_df = _split_by_group_size(team_pairs, TEAM_KEY, large_team)
        local_pairs = local_pairs.unionByName(small_df)
    effects = map_whole_groups(
        local_pairs, TEAM_KEY, _solve_effects_local, EFFECTS_SCHEMA
    )
    return (
        effects
        if large_df is None
        else effects.unionByName(_solve_effects_distributed(large_df))
    )


def _solve_effects_distributed(pairs: DataFrame) -> DataFrame:
    """Run conjugate gradient as in `_solve_effects_local`, with one join, aggregation and table write per iteration."""

    def make_edge(src_role: str, dst_role: str) -> Column:
        src, dst = (
            F.struct(F.lit(role).alias("role"), F.col(role).alias("username"))
            for role in (src_role, dst_role)
        )
        return F.struct(src.alias("unknown"), dst.alias("linked"))

    key = ["survey_id", "unknown"]
    edge_pair = F.array(make_edge("person", "rater"), make_edge("rater", "person"))
    edges = pairs.select(
        "survey_id", "mean", "n_ratings", "points", F.inline(edge_pair)
    )
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    diagonal = F.col("n_ratings") + 1
    totals = edges.groupBy(*key, "mean").agg(
        F.sum("n_ratings").alias("n_ratings"), F.sum("points").alias("points")
    )
    state = materialize(totals).withColumn(
        "residual", F.col("points") - F.col("n_ratings") * F.col("mean")
    )
    state = state.withColumns({"direction": residual / diagonal, "effect": F.lit(0.0)})
    while True:
        messages = lookup_join(edges, state.select(*key, "direction"), key).withColumn(
            "unknown", F.col("linked")
        )
        neighbor_sums = messages.groupBy(*key).agg(
            F.sum(F.col("n_ratings") * direction).alias("pull")
        )
        state, metrics = materialize_with_metrics(
            state.join(neighbor_sums, key)
            .withColumn("image", diagonal * direction + F.col("pull"))
            .drop("pull"),
            worst=F.max(F.abs(residual)),
            size=F.sum(residual * residual / diagonal),
            curvature=F.sum(direction * matvec),
            mixed=F.sum(residual * matvec / diagonal),
            image_size=F.sum(matvec * matvec / diagonal),
        )
        if metrics["worst"] <= JOIN_TOLERANCE:
            raw_mean = (F.col("points") / F.col("n_ratings")).alias("raw_mean")
            return state.select(
                "survey_id", "unknown.*", "n_ratings", "mean", raw_mean, "effect"
            )
        alpha = metrics["size"] / metrics["curvature"]
        beta = (
            1
            + (alpha * alpha * metrics["image_size"] - 2 * alpha * metrics["mixed"])
            / metrics["size"]
        )
        state = state.withColumns(
            {
                "effect": F.col("effect") + alpha * direction,
                "residual": residual - alpha * matvec,
            }
        )
        state = state.withColumn("direction", residual / diagonal + beta * direction)


def _solve_effects_local(pairs: pd.DataFrame) -> pd.DataFrame:
    edges = pairs.melt(
        ["survey_id", "n_ratings", "points", "mean"],
        ["person", "rater"],
        "role",
        "username",
    )
    effects = edges.groupby(
        ["survey_id", "role", "username", "mean"], sort=False, as_index=False
    ).sum()
    src = _factorize(edges, "survey_id", "role", "username")
    dst = np.roll(src, len(pairs))
    weights = edges["n_ratings"].to_numpy(float)
    diagonal = effects["n_ratings"].to_numpy() + 1.0

    # Solve the normal equations by conjugate gradient with a Jacobi (diagonal) preconditioner.
    residual = (effects["points"] - effects["n_ratings"] * effects["mean"]).to_numpy()
    solution = np.zeros(len(effects))
    direction = residual / diagonal
    while np.abs(residual).max() > TOLERANCE:
        matvec = diagonal * direction + np.bincount(src, weights * direction[dst])
        residual_norm_sq = residual @ (residual / diagonal)
        alpha = residual_norm_sq / (direction @ matvec)
        solution = solution + alpha * direction
        residual = residual - alpha * matvec
        direction = (
            residual / diagonal
            + direction * (residual @ (residual / diagonal)) / residual_norm_sq
        )
    return effects.assign(
        raw_mean=effects["points"] / effects["n_ratings"], effect=solution
    ).drop(columns="points")


def compute_adjusted_ratings(effects: DataFrame) -> DataFrame:
    """Return each person's expected rating from a rater with zero leniency."""
    return effects.where(F.col("role") == "person").select(
        "survey_id",
        F.col("username").alias("person"),
        "n_ratings",
        "raw_mean",
        (F.col("mean") + F.col("effect")).alias("adjusted"),
    )


def compute_rater_leniency(effects: DataFrame) -> DataFrame:
    """Return each rater's `leniency`: how much higher they rate the same people than other raters do."""
    return effects.where(F.col("role") == "rater").select(
        "survey_id",
        F.col("username").alias("rater"),
        "n_ratings",
        F.col("effect").alias("leniency"),
    )
