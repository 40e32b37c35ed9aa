"""Execution status of code answers, based on saved notebook outputs. No code is executed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions.text import strip
from classmill.operators.answers import (
    ANSWER_KEY,
    PROMPT_KEY,
    slice_answer_cells,
    answered,
)
from classmill.plans.lineage import materialize, with_column_evaluated_once
from classmill.plans.skew import HotKeys

ERROR_KEY = [*PROMPT_KEY, "error_name"]


def _is_nonempty_code_cell(run: Column, offset: Column) -> Column:
    pos = F.col("start_pos") + offset + 1
    return (F.get("cell_types", pos) == "code") & (strip(F.get("texts", pos)) != "")


def code_answer_errors(answers: DataFrame) -> DataFrame:
    """Return the first error and status of each code answer: `failed`, `not_run` (any cell unexecuted) or `ran`.

    `n_same_error` counts the answers to the same prompt whose first error has the same name, which highlights common
    mistakes in a class. `answers` must come from notebooks parsed with the `runs` column.
    """
    errors = F.array_compact(F.col("code.error"))
    n_unrun = F.array_size(
        F.filter("code", lambda run: F.isnull(run["error"]) & ~run["was_run"])
    )
    status = (
        F.when(F.array_size(errors) > 0, "failed")
        .when(n_unrun > 0, "not_run")
        .otherwise("ran")
    )
    classified = materialize(
        with_column_evaluated_once(
            answered(answers),
            "code",
            F.filter(slice_answer_cells("runs"), _is_nonempty_code_cell),
        )
        .filter(F.array_size("code") > 0)
        .select(
            *ANSWER_KEY,
            status.alias("status"),
            F.array_size("code").alias("n_code"),
            F.array_size(errors).alias("n_failed"),
            n_unrun.alias("n_unrun"),
            F.get(errors, 0)["name"].alias("error_name"),
            F.get(errors, 0)["text"].alias("error_text"),
        )
    )
    has_error_name = F.isnotnull("error_name")
    failures = classified.filter(has_error_name)
    error_counts = failures.groupBy(*ERROR_KEY).agg(F.count("*").alias("n_same_error"))
    with_counts = HotKeys(failures, ERROR_KEY).join(
        failures, error_counts, ERROR_KEY, spread_by="login"
    )
    return (
        classified.filter(~has_error_name)
        .withColumn("n_same_error", F.lit(0).cast("bigint"))
        .unionByName(with_counts)
    )
