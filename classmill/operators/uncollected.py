"""Find student-written notebook cells that do not appear in any combined notebook."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions.hashes import digest
from classmill.functions.text import strip
from classmill.operators.notebooks import (
    TEMPLATE_KEY,
    notebook_cells,
    filter_student_rows,
    filter_template_rows,
)
from classmill.operators.trees import FILE_KEY
from classmill.plans.lineage import materialize
from classmill.plans.skew import lookup_join


def _is_in_answer(status: str) -> Column:
    def contains_cell(match: Column) -> Column:
        return (match["status"] == status) & (
            F.col("pos") - match["start_pos"]
        ).between(1, match["n_cells"])

    return F.exists("matches", contains_cell)


def find_uncollected_cells(notebooks: DataFrame, answers: DataFrame) -> DataFrame:
    """Return student-written cells that are neither a matched prompt nor part of a collected answer.

    `reason` is `judged_blank` for a cell in an answer classified as blank, `unmatched_question` for a question that
    matches no prompt, and `outside_answer` otherwise. `after_prompt` is the nearest matched prompt preceding the
    cell. `answers` must be derived from `notebooks`, which is scanned several times.
    """
    cells = (
        notebook_cells(notebooks)
        .filter(strip("text") != "")
        .withColumn("digest", digest(strip("text")))
    )
    template_digests = materialize(
        filter_template_rows(cells).select(*TEMPLATE_KEY, "digest").distinct()
    )
    authored_cells = lookup_join(
        filter_student_rows(cells),
        template_digests,
        template_digests.columns,
        "left_anti",
    )
    # The collected array is bounded: a notebook has at most one match per template prompt.
    prompt_match = F.when(
        F.isnotnull("start_pos"),
        F.struct("start_pos", "prompt_idx", "n_cells", "status"),
    )
    matches = answers.groupBy(*FILE_KEY).agg(
        F.collect_list(prompt_match).alias("matches")
    )
    preceding = F.filter("matches", lambda match: match["start_pos"] < F.col("pos"))
    nearest_match = F.array_min(
        F.transform(
            preceding, lambda match: match.withField("start_pos", -match["start_pos"])
        )
    )
    reason = F.when(_is_in_answer("blank"), "judged_blank").when(
        F.col("is_question"), "unmatched_question"
    )
    return (
        authored_cells.join(matches, FILE_KEY)
        .filter(
            ~F.array_contains("matches.start_pos", F.col("pos"))
            & ~_is_in_answer("answered")
        )
        .select(
            *TEMPLATE_KEY,
            "login",
            "pos",
            reason.otherwise("outside_answer").alias("reason"),
            nearest_match["prompt_idx"].alias("after_prompt"),
            "cell_type",
            "text",
        )
    )
