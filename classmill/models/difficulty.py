"""Estimate exercise difficulty, controlling for ability, using a Rasch model with a unit L2 penalty on all parameters.

A student answers with probability `1 / (1 + exp(difficulty - ability))`. Abilities are independent given the
difficulties and vice versa, so the fit alternates between the two. Observations are partitioned by student into blocks
that stay on the executors. In each iteration, every block updates its own abilities, then the per-prompt sums from all
blocks update the difficulties; no parameters are collected to the driver. The fit is warm-started by fitting each block
independently, so it needs few iterations when courses do not overlap.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from classmill.operators.answers import ANSWER_KEY, PROMPT_KEY, is_required
from classmill.plans.blocks import map_blocks, pinned, join_block_parameters
from classmill.plans.lineage import materialize, materialize_with_metrics

# The fit has converged when no Newton step exceeds this magnitude.
TOLERANCE = 1e-7
MAX_SWEEPS = 500
RETUNE_EVERY = 10
# Limits for a single task's local fit: the approximate number of observations, and the number of iterations.
MAX_LOCAL_OBSERVATIONS = 1_000_000
MAX_LOCAL_SWEEPS = 300
# Maximum factor by which blocks are split further to use idle cores.
MAX_SPLIT = 10

# The log-odds of an answer are a student's `ability` plus a prompt's `ease` (negated difficulty). For each of the two,
# a block stores a parameter array and an index array that maps every observation to its parameter.
PARAMETER_INDEX_COLUMNS = {"ability": "student", "ease": "prompt"}
PARAMETER_SCHEMA = """block int, ability array<double>, ease array<double>,
    assignment_id array<bigint>, path array<string>, prompt_idx array<int>"""
BLOCK_SCHEMA = f"""{PARAMETER_SCHEMA}, n array<bigint>, login array<string>,
    student array<int>, prompt array<int>, outcome array<tinyint>"""
BLOCK_UPDATE_SCHEMA = f"""{PARAMETER_SCHEMA}, surplus array<double>, weight array<double>,
    step double, coupled_weight double, total_weight double"""


class DifficultyFit(NamedTuple):
    """The fitted `ability` of each login, and the `answer_chance` of each prompt at ability 0."""

    abilities: DataFrame
    prompts: DataFrame


def fit_difficulties(
    answers: DataFrame,
    tolerance: float = TOLERANCE,
    block_observations: int = MAX_LOCAL_OBSERVATIONS,
) -> DifficultyFit:
    """Fit the model to whether required prompts were answered. `block_observations` only affects partitioning."""
    outcome = F.isnotnull("answer_text").cast("int").alias("outcome")
    observations = answers.where(is_required()).select(*ANSWER_KEY, outcome)
    observations, metrics = materialize_with_metrics(observations, n=F.count("*"))
    n_full_blocks = metrics["n"] / block_observations
    n_cores = answers.sparkSession.sparkContext.defaultParallelism
    n_blocks = math.ceil(max(1, n_full_blocks, min(n_cores, MAX_SPLIT * n_full_blocks)))
    blocks = materialize(_fit_blocks(observations, n_blocks))
    with pinned(
        blocks.select(
            "block", *PROMPT_KEY, *PARAMETER_INDEX_COLUMNS.values(), "outcome"
        ),
        ["block"],
        n_blocks,
    ) as pinned_blocks:
        abilities, eases = _minimize(pinned_blocks, blocks, tolerance)
    abilities = join_block_parameters(
        blocks.select("block", "login"), ["block"], abilities
    )
    abilities = abilities.select(F.inline(F.arrays_zip("login", "ability")))

    def with_counts(
        estimates: DataFrame, join_key: list[str], count_col: str
    ) -> DataFrame:
        counts = observations.groupBy(*join_key).agg(
            F.count("*").alias(count_col), F.sum("outcome").alias("n_answered")
        )
        return counts.join(estimates.hint("merge"), join_key)

    probs = eases.select(
        *PROMPT_KEY, (1 / (1 + F.exp(-F.col("ease")))).alias("answer_chance")
    )
    return DifficultyFit(
        with_counts(abilities, ["login"], "n_prompts"),
        with_counts(probs, PROMPT_KEY, "n_students"),
    )


def _minimize(
    blocks: DataFrame, initial_fits: DataFrame, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Fit each block's `ability` array and each prompt's `ease`, which starts at the weighted mean of block fits."""
    weighted_mean = F.sum(F.col("ease") * F.col("n")) / F.sum("n")
    eases = _group_by_prompt(initial_fits, "n").agg(
        weighted_mean.alias("ease"), _collect_prompt_positions()
    )
    abilities = initial_fits.select("block", "ability")
    relaxation = 1.0
    step_history = []
    for iteration in range(MAX_SWEEPS):
        block_updates, ability_metrics = _update_abilities(
            join_block_parameters(
                blocks, ["block"], abilities, _collect_eases_by_block(eases)
            ),
            relaxation,
        )
        eases, ease_metrics = _update_eases(block_updates, relaxation)
        abilities = block_updates.select("block", "ability")
        step_history.append(
            max(ability_metrics["step"] or 0, ease_metrics["step"] or 0)
        )
        if step_history[-1] <= tolerance:
            return abilities, eases
        if iteration == 0:
            relaxation = _optimal_relaxation(
                ability_metrics["coupling"] * ease_metrics["coupling"]
            )
        elif iteration % RETUNE_EVERY == 0:
            rate = (step_history[-1] / step_history[-1 - RETUNE_EVERY]) ** (
                1 / RETUNE_EVERY
            )
            if relaxation - 1 < rate < 1:
                relaxation = _optimal_relaxation(
                    (rate + relaxation - 1) ** 2 / (rate * relaxation**2)
                )
    raise RuntimeError(
        f"The difficulty model has not converged after {MAX_SWEEPS} sweeps"
    )


def _optimal_relaxation(coupling: float) -> float:
    """Return the relaxation factor, given that each unrelaxed iteration scales the error by `coupling`.

    Uses Young's formula for successive over-relaxation. The coupling is first estimated from the weight of the data
    relative to the penalty, and later from the observed convergence rate.
    """
    return min(1.9, 2 / (1 + math.sqrt(1 - coupling)))


def _update_abilities(blocks: DataFrame, relaxation: float) -> tuple[DataFrame, dict]:
    """Apply a Newton step to all abilities and compute each block's per-prompt sums from the updated values."""
    block_updates = map_blocks(
        blocks, partial(_update_block, relaxation=relaxation), BLOCK_UPDATE_SCHEMA
    )
    coupling = F.try_divide(F.sum("coupled_weight"), F.sum("total_weight"))
    return materialize_with_metrics(
        block_updates, step=F.max("step"), coupling=coupling
    )


def _update_eases(
    block_updates: DataFrame, relaxation: float
) -> tuple[DataFrame, dict]:
    """Apply the `_newton_step` update to all eases, using sums aggregated across blocks."""
    weight = F.col("weight")
    step_limit = F.lit(2 - relaxation)
    updated = (
        _group_by_prompt(block_updates, "surplus", "weight")
        .agg(
            F.max("ease").alias("ease"),
            F.sum("surplus").alias("surplus"),
            F.sum(weight).alias("weight"),
            _collect_prompt_positions(),
        )
        .withColumn("step", (F.col("surplus") - F.col("ease")) / (weight + 1))
        .withColumn(
            "ease",
            F.col("ease")
            + F.greatest(-step_limit, F.least(step_limit, F.col("step") * relaxation)),
        )
        .drop("surplus")
    )
    return materialize_with_metrics(
        updated,
        step=F.max(F.abs("step")),
        coupling=F.try_divide(F.sum(weight * weight / (weight + 1)), F.sum(weight)),
    )


def _group_by_prompt(blocks: DataFrame, *array_cols: str) -> GroupedData:
    """Explode each block's `ease` and `array_cols` arrays and group the elements by prompt."""
    exploded = blocks.select(
        "block",
        F.posexplode(F.arrays_zip(*PROMPT_KEY, "ease", *array_cols)).alias(
            "code", "part"
        ),
    )
    return exploded.select("block", "code", "part.*").groupBy(*PROMPT_KEY)


def _collect_prompt_positions() -> Column:
    """Return an aggregate for `_group_by_prompt` that collects the prompt's (block, array index) pairs."""
    return F.collect_list(F.struct("block", "code")).alias("places")


def _collect_eases_by_block(eases: DataFrame) -> DataFrame:
    """Rebuild each block's `ease` array from the per-prompt values."""
    ordered_eases = F.sort_array(F.collect_list(F.struct("code", "ease")))["ease"]
    return (
        eases.select(F.inline("places"), "ease")
        .groupBy("block")
        .agg(ordered_eases.alias("ease"))
    )


def _fit_blocks(observations: DataFrame, n_blocks: int) -> DataFrame:
    """Partition by student, co-locating those with the same first assignment, and fit each block independently."""
    keyed = observations.withColumn(
        "first", F.min("assignment_id").over(Window.partitionBy("login"))
    )
    return (
        keyed.repartitionByRange(n_blocks, "first", "login")
        .drop("first")
        .mapInPandas(_fit_partition, BLOCK_SCHEMA)
    )


def _fit_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    if not (batches := list(batches)):
        return
    pdf = pd.concat(batches)
    student_codes, logins = pd.factorize(pdf["login"])
    prompt_codes = pdf.groupby(PROMPT_KEY, sort=False).ngroup().to_numpy()
    keys = pdf[PROMPT_KEY].drop_duplicates()
    block = {
        "block": TaskContext.get().partitionId(),
        "ability": np.zeros(len(logins)),
        "ease": np.zeros(len(keys)),
    }
    block |= {
        **keys.to_dict("list"),
        "n": np.bincount(prompt_codes),
        "login": logins.to_numpy(),
    }
    block |= {
        "student": student_codes,
        "prompt": prompt_codes,
        "outcome": pdf["outcome"].to_numpy(),
    }
    for _ in range(MAX_LOCAL_SWEEPS):
        if (
            max(
                _newton_step(block, param_name, 1.5)[0]
                for param_name in PARAMETER_INDEX_COLUMNS
            )
            <= TOLERANCE / 1000
        ):
            break
    yield pd.DataFrame([block])


def _update_block(block: dict, relaxation: float) -> dict:
    step, ability_weight = _newton_step(block, "ability", relaxation)
    ease_residual, ease_weight = _residual_and_variance_sums(block, "ease")
    update = {
        name: block[name] for name in ["block", *PARAMETER_INDEX_COLUMNS, *PROMPT_KEY]
    } | {"surplus": ease_residual, "weight": ease_weight}
    return update | {
        "step": step,
        "coupled_weight": (
            ability_weight * ability_weight / (ability_weight + 1)
        ).sum(),
        "total_weight": ability_weight.sum(),
    }


def _residual_and_variance_sums(
    block: dict, param_name: str
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the residuals (observed minus expected) and the variances for each parameter in `block[param_name]`."""
    probs = 1 / (
        1 + np.exp(-block["ability"][block["student"]] - block["ease"][block["prompt"]])
    )
    codes = block[PARAMETER_INDEX_COLUMNS[param_name]]
    return np.bincount(codes, block["outcome"] - probs), np.bincount(
        codes, probs * (1 - probs)
    )


def _newton_step(
    block: dict, param_name: str, relaxation: float
) -> tuple[float, np.ndarray]:
    """Update `block[param_name]` with a Newton step. Return the largest absolute step and the parameter weights.

    Clipping the step magnitude to `2 - relaxation` guarantees that the loss decreases.
    """
    residual, weight = _residual_and_variance_sums(block, param_name)
    step = (residual - block[param_name]) / (weight + 1)
    block[param_name] = block[param_name] + (relaxation * step).clip(
        relaxation - 2, 2 - relaxation
    )
    return np.abs(step).max(), weight
