"""Jobs that consolidate student answers into combined notebooks, web pages and poll sheets."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.coursework import Coursework
from classmill.operators import answer_stats, responses
from classmill.operators.answers import build_prompts, extract_answers
from classmill.operators.json_inputs import PIECE_BYTES
from classmill.operators.notebooks import SUFFIX, parse_notebooks, without_template
from classmill.operators.quarantine import build_quarantine
from classmill.plans.lineage import materialize, run_concurrently
from classmill.reports import pages, sheets, texts
from classmill.sinks.output import Output
from classmill.sources.folders import scan_submissions


class _Extraction(NamedTuple):
    """Notebooks parsed once for all outputs of a job, with their extracted prompts and answer blocks."""

    notebooks: DataFrame
    prompts: DataFrame
    blocks: DataFrame

    def problems(self) -> dict[str, DataFrame]:
        return {
            "quarantine": build_quarantine(self.notebooks),
            "without_template": without_template(self.notebooks),
        }


def _select_files(
    data: Coursework,
    assignment_id: int | None,
    notebook: str | None,
    folders: str | None,
) -> DataFrame:
    files = (
        scan_submissions(data.spark, folders, SUFFIX, PIECE_BYTES)
        if folders
        else data.notebook_files
    )
    if assignment_id is not None:
        files = files.filter(F.col("assignment_id") == assignment_id)
    return files if notebook is None else files.filter(F.col("path") == notebook)


def _extract(files: DataFrame, with_json: bool) -> _Extraction:
    notebooks = materialize(parse_notebooks(files, with_json))
    prompts = build_prompts(notebooks)
    return _Extraction(
        notebooks,
        prompts,
        responses.build_answer_blocks(extract_answers(notebooks, prompts)),
    )


def _write_notebooks(
    cells: DataFrame, extraction: _Extraction, name_suffix: str, output: Output
) -> DataFrame:
    cells = materialize(cells)
    files = texts.collate_notebook(cells, extraction.notebooks, name_suffix)
    output.write(tables=extraction.problems(), documents={"notebooks": files})
    return cells.select(responses.COLUMNS)


def _write_polls(
    poll_responses: DataFrame, prompts: DataFrame, data: Coursework, output: Output
) -> DataFrame:
    results = materialize(
        answer_stats.poll_results(poll_responses, data.assignments, data.names)
    )
    output.write(documents={"polls": sheets.build_poll_sheets(results, prompts)})
    return results


def poll_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export every student's response to each poll, with a CSV per poll under `polls`."""
    data = Coursework(spark, data_dir)
    return _write_polls(
        answer_stats.get_poll_responses(data.answers),
        data.prompts,
        data,
        Output(spark, out_dir),
    )


def responses_notebook(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    assignment_id: int | None = None,
    notebook: str | None = None,
    folders: str | None = None,
) -> DataFrame:
    """Combine student notebooks into one per template, with each question followed by its distinct answers.

    Returns the combined cells. Writes files under `notebooks` and `polls`, and the `quarantine` and
    `without_template` tables. `assignment_id` and the `notebook` path filter the input. If `folders` is set, reads
    the notebooks from that download directory.
    """
    data = Coursework(spark, data_dir)
    output = Output(spark, out_dir)
    extraction = _extract(
        _select_files(data, assignment_id, notebook, folders), with_json=True
    )

    def write_combined() -> DataFrame:
        cells = responses.collate_distinct_responses(
            extraction.blocks, extraction.notebooks
        )
        return _write_notebooks(cells, extraction, responses.DISTINCT, output)

    polls = responses.extract_poll_responses(extraction.blocks)
    combined, _ = run_concurrently(
        spark,
        write_combined,
        lambda: _write_polls(polls, extraction.prompts, data, output),
    )
    return combined


def named_responses_notebook(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    assignment_id: int | None = None,
    notebook: str | None = None,
    folders: str | None = None,
) -> DataFrame:
    """Combine student notebooks for graders, labeling each answer with the student's name.

    Options and outputs match `responses_notebook`, except that polls are not written.
    """
    data = Coursework(spark, data_dir)
    extraction = _extract(
        _select_files(data, assignment_id, notebook, folders), with_json=True
    )
    cells = responses.collate_named_responses(
        extraction.blocks, extraction.notebooks, data.assignments, data.names
    )
    return _write_notebooks(cells, extraction, responses.NAMED, Output(spark, out_dir))


def responses_html_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    assignment_id: int | None = None,
    notebook: str | None = None,
    folders: str | None = None,
) -> DataFrame:
    """Render every combined responses notebook as a web page under `pages`.

    Returns the HTML of each cell. Options and output tables match `responses_notebook`.
    """
    extraction = _extract(
        _select_files(Coursework(spark, data_dir), assignment_id, notebook, folders),
        with_json=False,
    )
    rendered = materialize(
        pages.render_cells(
            responses.collate_distinct_responses(
                extraction.blocks, extraction.notebooks
            )
        )
    )
    Output(spark, out_dir).write(
        tables=extraction.problems(),
        documents={"pages": pages.render_notebook_pages(rendered)},
    )
    return rendered
