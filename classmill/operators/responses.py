"""Build combined notebooks that list each template question followed by the students' answers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions.hashes import digest
from classmill.functions.text import concat, strip
from classmill.operators.answer_stats import dedupe_by_digest, polls, with_student_names
from classmill.operators.answers import (
    ANSWER_KEY,
    PROMPT_KEY,
    slice_answer_cells,
    answered,
)
from classmill.operators.notebooks import SUFFIX, TEMPLATE_KEY, filter_template_rows
from classmill.operators.quarantine import filter_accepted
from classmill.plans.lineage import materialize
from classmill.plans.ranking import with_running_sums

# Suffixes appended to the template's name for the two kinds of combined notebook.
DISTINCT = "_responses"
NAMED = "_responses_with_names"

COLUMNS = [
    *TEMPLATE_KEY,
    "cell_no",
    "out_name",
    "prompt_idx",
    "role",
    "login",
    "cell_type",
    "text",
]


def notebook_stem() -> Column:
    """Return the row's `path` without the notebook extension."""
    return F.left("path", F.length("path") - len(SUFFIX))


def out_name(name_suffix: str) -> Column:
    """Return the combined notebook's output path for the template at the row's `path`."""
    return concat(notebook_stem(), name_suffix + SUFFIX).alias("out_name")


def _cell_struct(role: str, cell_type: Column, text: Column, json: Column) -> Column:
    return F.struct(
        F.lit(role).alias("role"),
        cell_type.alias("cell_type"),
        text.alias("text"),
        json.alias("json"),
    )


def _source_cell(role: str, pos: Column) -> Column:
    return _cell_struct(
        role, F.get("cell_types", pos), F.get("texts", pos), F.get("cell_json", pos)
    )


def build_answer_blocks(answers: DataFrame) -> DataFrame:
    """Materialize each answer's `cells`, with the `digest` and `size` used for deduplication and cell numbering.

    To write notebook files, `answers` must come from notebooks that were parsed `with_json`.
    """
    cells = F.transform(
        slice_answer_cells("texts"),
        lambda _, offset: _source_cell("answer", F.col("start_pos") + offset + 1),
    )
    block_columns = (
        digest("answer_text").alias("digest"),
        F.col("n_cells").alias("size"),
        cells.alias("cells"),
    )
    return materialize(
        answered(answers).select(
            *ANSWER_KEY, "prompt_pos", "prompt_name", "is_poll", *block_columns
        )
    )


def extract_poll_responses(blocks: DataFrame) -> DataFrame:
    """Return the same rows as `answer_stats.get_poll_responses`, from the output of `build_answer_blocks`."""
    return polls(blocks).select(
        *ANSWER_KEY, "slug", strip(F.array_join("cells.text", "")).alias("response")
    )


def collate_distinct_responses(blocks: DataFrame, notebooks: DataFrame) -> DataFrame:
    """Build the combined notebooks' cells with answers deduplicated and student names omitted."""
    deduplicated = dedupe_by_digest(blocks, "prompt_pos", "size")
    return _collate(
        deduplicated.select(*ANSWER_KEY, "prompt_pos", "size"),
        blocks,
        notebooks,
        DISTINCT,
        F.col("cells"),
    )


def collate_named_responses(
    blocks: DataFrame, notebooks: DataFrame, assignments: DataFrame, names: DataFrame
) -> DataFrame:
    """Build the combined notebooks' cells with every answer listed under its student's name."""
    markdown, heading = F.lit("markdown"), concat("#### ", F.col("student"))
    fields = F.struct(
        markdown.alias("cell_type"),
        F.parse_json(F.lit("{}")).alias("metadata"),
        heading.alias("source"),
    )
    with_names = with_student_names(blocks, assignments, names)
    with_names = with_names.select(
        *ANSWER_KEY, "prompt_pos", (F.col("size") + 1).alias("size"), "student"
    )
    answer_cells = F.concat(
        F.array(_cell_struct("name", markdown, heading, F.to_json(fields))), "cells"
    )
    return _collate(with_names, blocks, notebooks, NAMED, answer_cells)


def _collate(
    selected: DataFrame,
    blocks: DataFrame,
    notebooks: DataFrame,
    name_suffix: str,
    answer_cells: Column,
) -> DataFrame:
    """Insert each prompt's question before its `selected` answers, and number the cells within each notebook.

    Positions are computed from keys and sizes. The cells are joined last, so they are shuffled at most once.
    """
    questions = blocks.select(
        *PROMPT_KEY, "prompt_pos", F.lit(1).alias("size")
    ).distinct()
    block_sizes = selected.unionByName(questions, allowMissingColumns=True)
    # Questions have a null login, so they sort before their answers.
    positions = with_running_sums(
        block_sizes, TEMPLATE_KEY, ["prompt_idx", "login"], end=F.col("size")
    )
    columns = [*ANSWER_KEY, (F.col("end") - F.col("size")).alias("first_no")]
    question_cells = F.array(_source_cell("question", F.col("prompt_pos")))
    question_rows = positions.filter(F.isnull("login")).join(
        filter_template_rows(filter_accepted(notebooks)).drop("login"), TEMPLATE_KEY
    )
    answer_rows = blocks.select(*ANSWER_KEY, "cells").join(positions, ANSWER_KEY)
    combined = answer_rows.select(*columns, answer_cells.alias("cells")).union(
        question_rows.select(*columns, question_cells)
    )
    return combined.select("*", F.posexplode("cells").alias("offset", "cell")).select(
        *ANSWER_KEY,
        (F.col("first_no") + F.col("offset")).cast("int").alias("cell_no"),
        out_name(name_suffix),
        "cell.*"
    )
