"""Course-level jobs: rosters, the gradebook, student sites and input validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.coursework import Coursework
from classmill.functions.text import concat
from classmill.operators import rosters, sites, surveys
from classmill.operators.gradebook import gradebook
from classmill.operators.quarantine import build_quarantine
from classmill.reports.sheets import render_table_sheet
from classmill.sinks.output import Output
from classmill.sources.folders import scan_course_files


def _load_course_files(
    spark: SparkSession, data_dir: str, csv_dir: str | None, kind: str
) -> DataFrame:
    return (
        scan_course_files(spark, csv_dir, kind)
        if csv_dir
        else Coursework(spark, data_dir)["course_files"]
    )


def roster_names(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Merge roster files into the `names` table. Files with an unrecognized schema go to the `quarantine` table.

    If `csv_dir` is set, rosters are read from that directory, which has one subdirectory per course.
    """
    parsed_df = rosters.parse_rosters(
        _load_course_files(spark, data_dir, csv_dir, "roster")
    )
    tables = {
        "names": rosters.roster_names(parsed_df),
        "quarantine": build_quarantine(parsed_df),
    }
    return Output(spark, out_dir).write(tables=tables)["names"]


def roster_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile rosters with submissions to find students without a repo and repos without a student."""
    data = Coursework(spark, data_dir)
    return rosters.reconcile_with_roster(data.submissions, data.names, data.assignments)


def student_gradebook(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate repos, commits, late work and answered exercises per student and course.

    Writes the `gradebook` table and one CSV per course under `sheets`.
    """
    data = Coursework(spark, data_dir)
    output = Output(spark, out_dir)
    gradebook_df = output.table("gradebook").replace(
        gradebook(data.submissions, data.own_commits, data.answers, data.names)
    )
    columns = {name: F.col(name) for name in gradebook_df.columns if name != "org"}
    output.write(
        documents={
            "sheets": render_table_sheet(
                gradebook_df, concat(F.url_encode("org"), ".csv"), ["login"], columns
            )
        }
    )
    return gradebook_df


def site_capture_worklist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    csv_dir: str | None = None,
    extra_name: str | None = None,
    extra_url: str = sites.DEFAULT_URL,
) -> DataFrame:
    """Build the `worklist` table of screenshots to capture from the lists of student web apps. No pages are fetched.

    Lists without a URL column go to the `quarantine` table. If `csv_dir` is set, the lists are read from that
    directory.
    """
    site_lists_df = sites.parse_site_lists(
        _load_course_files(spark, data_dir, csv_dir, "sites")
    )
    worklist_df = sites.build_screenshot_worklist(
        sites.extract_sites(site_lists_df), extra_name, extra_url
    )
    return Output(spark, out_dir).write(
        tables={"worklist": worklist_df, "quarantine": build_quarantine(site_lists_df)}
    )["worklist"]


def rejected_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate all raw files and responses, and list the rejected inputs with their rejection reasons.

    Writes the `quarantine` table, which also includes the raw content.
    """
    data = Coursework(spark, data_dir)
    rejected_df = build_quarantine(
        data.listings,
        data.notebooks,
        data.rosters,
        sites.parse_site_lists(data["course_files"]),
        surveys.validate_exports(data["survey_exports"]),
        data.class_lists,
    )
    return (
        Output(spark, out_dir)
        .table("quarantine")
        .replace(rejected_df)
        .filter(F.col("part") == 0)
        .drop("part", "raw")
    )
