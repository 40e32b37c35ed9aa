"""Jobs that extract and analyze prompts and answers in student notebooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.coursework import Coursework
from classmill.functions.paths import join_path
from classmill.operators import (
    answer_stats,
    answers,
    code_answers,
    notebooks,
    uncollected,
)
from classmill.operators.answers import ANSWER_KEY, MAX_DISTANCE
from classmill.operators.quarantine import build_quarantine
from classmill.operators.trees import FILE_KEY
from classmill.plans.lineage import materialize
from classmill.reports import sheets
from classmill.sinks.output import Output


def notebook_cells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folders: str | None = None,
) -> DataFrame:
    """Parse all stored notebooks into cells and tag questions and polls. Writes the `cells` and `quarantine` tables.

    If `folders` is set, reads the notebooks in chunks from that directory, laid out as
    `<assignment id>/<login>/<path>`.
    """
    parsed = materialize(Coursework(spark, data_dir, folders=folders).notebooks)
    cells = notebooks.notebook_cells(parsed).select(
        *FILE_KEY, "pos", "cell_type", "text", "is_question", "is_poll"
    )
    return Output(spark, out_dir).write(
        tables={"cells": cells, "quarantine": build_quarantine(parsed)}
    )["cells"]


def clear_notebook_outputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folders: str | None = None,
    as_folders: bool = False,
) -> DataFrame:
    """Strip cell outputs from all notebooks, so that they are small enough to store and share.

    Writes the `cleaned` and `quarantine` tables; `as_folders` also saves each notebook as a file under `folders`.
    If the `folders` option is set, reads the notebooks in chunks from that directory, laid out as
    `<assignment id>/<login>/<path>`.
    """
    output = Output(spark, out_dir)
    files = Coursework(spark, data_dir, folders=folders).notebook_files
    parsed = materialize(notebooks.parse_notebooks(files, with_json=True, columns=()))
    tables = {
        "cleaned": notebooks.clear_outputs(parsed),
        "quarantine": build_quarantine(parsed),
    }
    cleaned = output.write(tables=tables)["cleaned"]
    if as_folders:
        file_rows = cleaned.select(
            join_path(*FILE_KEY).alias("file"),
            F.col("cleaned").cast("binary").alias("content"),
        )
        output.write(files={"folders": file_rows})
    return cleaned


def notebook_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each starter notebook's prompts with their names, flags and answer end boundaries."""
    return Coursework(spark, data_dir).prompts.drop("prompt_pos")


def match_prompts(
    spark: SparkSession, data_dir: str, *, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Locate each prompt in each student's notebook, using fuzzy matching to tolerate small edits."""
    data = Coursework(spark, data_dir)
    matches = answers.match_prompts(data.notebook_texts, data.prompts, max_distance)
    return matches.filter(F.isnotnull("start_pos")).select(
        *ANSWER_KEY, "start_pos", "distance"
    )


def match_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prompts that match, and those that match more than once, at each edit distance threshold."""
    data = Coursework(spark, data_dir)
    return answers.sweep_thresholds(data.notebook_texts, data.prompts)


def answer_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cells that make up each student's answer to each prompt."""
    return answers.answer_cells(Coursework(spark, data_dir).answers)


def answer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answer status for each student and prompt: answered, blank or missed."""
    return Coursework(spark, data_dir).answers.select(answers.STATUS_COLUMNS)


def code_answer_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use saved cell outputs to report failed or unexecuted code answers and errors shared across a class."""
    data = Coursework(spark, data_dir)
    parsed = notebooks.parse_notebooks(
        data.notebook_files, columns=[*notebooks.TEXT_COLUMNS, "runs"]
    )
    return code_answers.code_answer_errors(
        answers.extract_answers(parsed, data.prompts)
    )


def uncollected_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find student-authored cells omitted from the combined notebooks, so that graders do not miss any work."""
    parsed = materialize(Coursework(spark, data_dir).notebooks)
    return uncollected.find_uncollected_cells(
        parsed, answers.extract_answers(parsed, answers.build_prompts(parsed))
    )


def prompt_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many students answered each exercise, left it blank or missed it."""
    data = Coursework(spark, data_dir)
    return answer_stats.prompt_completion(data.answers, data.prompts)


def answer_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag the prompts each student answered, with prompt and student totals. Writes a CSV per notebook to `sheets`."""
    data = Coursework(spark, data_dir)
    counts = materialize(
        answer_stats.answer_counts(data.answers, data.assignments, data.names)
    )
    Output(spark, out_dir).write(
        documents={"sheets": sheets.render_answer_count_matrix(counts)}
    )
    return counts


def missing_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the students who have not answered a required exercise."""
    return answer_stats.find_missing_answers(Coursework(spark, data_dir).answers)


def answers_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each prompt's distinct answers, shortest first, with a student count for each."""
    return answer_stats.rank_answers_by_length(Coursework(spark, data_dir).answers)


def similar_answer_pairs(
    spark: SparkSession, data_dir: str, *, min_chars: int = 80, max_distance: int = 10
) -> DataFrame:
    """Find long, near-duplicate answers to an exercise by edit distance, to flag possible plagiarism."""
    return answer_stats.find_similar_answer_pairs(
        Coursework(spark, data_dir).answers, min_chars, max_distance
    )


def answer_review_sample(
    spark: SparkSession, data_dir: str, *, size: int = 5, seed: int = 0
) -> DataFrame:
    """Draw an unbiased, reproducible sample of each prompt's answers for spot grading."""
    return answer_stats.sample_answers_for_review(
        Coursework(spark, data_dir).answers, size, seed
    )


def top_poll_responses(
    spark: SparkSession, data_dir: str, *, places: int = 5
) -> DataFrame:
    """Return the most common responses to each poll, with their counts."""
    return answer_stats.get_top_poll_responses(
        Coursework(spark, data_dir).answers, places
    )
