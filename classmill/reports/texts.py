"""Markdown, plain text and notebook documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.functions.paths import join_path
from classmill.functions.text import concat
from classmill.operators.lateness import ON_TIME, WARNINGS
from classmill.operators.notebooks import (
    OPENING_JSON,
    closing_json,
    filter_template_rows,
)
from classmill.operators.quarantine import filter_accepted
from classmill.operators.responses import out_name
from classmill.plans.skew import with_group_totals
from classmill.reports.fragments import union_fragments, build_row_fragments

# Appended to every section of a README digest.
SECTION_SEPARATOR = "\n\n---\n\n"


def collate_readmes(sections: DataFrame) -> DataFrame:
    """Combine each assignment's README sections into one Markdown document."""
    file = concat(F.col("assignment_id"), ".md")
    return build_row_fragments(
        sections, file, (["section_no"], concat(F.col("markdown"), SECTION_SEPARATOR))
    )


def build_late_work_texts(statuses: DataFrame, late_times: DataFrame) -> DataFrame:
    """Build a late-work report for each assignment.

    It has one line of logins per warning, then each student's late commits, and is empty if there are neither.
    """
    file = concat(F.col("assignment_id"), ".txt")
    login = F.col("login")
    status = F.col("status")
    student = F.struct("login", "repo")
    with_bounds = with_group_totals(
        statuses, ["assignment_id", "status"], first=F.min(student), last=F.max(student)
    )
    warning_entry = concat(
        F.when(student == F.col("first"), concat(status, ": ")).otherwise(", "),
        login,
        F.when(student == F.col("last"), "\n").otherwise(""),
    )
    details_pos = len(WARNINGS) + 1
    return union_fragments(
        build_row_fragments(
            with_bounds,
            file,
            (
                [F.array_position(F.lit(WARNINGS), status), student],
                F.when(status != ON_TIME, warning_entry).otherwise(""),
            ),
            (
                [details_pos, student],
                F.when(F.col("n_late") > 0, concat("  ", login, ":\n")).otherwise(""),
            ),
        ),
        build_row_fragments(
            late_times,
            file,
            (
                [details_pos, student, "authored_at"],
                concat("    ", F.col("label"), "\n"),
            ),
        ),
    )


def collate_notebook(
    cells: DataFrame, notebooks: DataFrame, name_suffix: str
) -> DataFrame:
    """Build a notebook file for each template from its top-level fields and its combined cells, if any."""
    file = join_path("assignment_id", out_name(name_suffix))
    separator = F.when(F.col("cell_no") == 0, "\n").otherwise(",\n")
    return union_fragments(
        build_row_fragments(
            filter_template_rows(filter_accepted(notebooks)),
            file,
            ([0], OPENING_JSON),
            ([2], concat("\n", closing_json(), "\n")),
        ),
        build_row_fragments(
            cells, file, ([1, "cell_no"], concat(separator, F.col("json")))
        ),
    )
