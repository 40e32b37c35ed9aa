"""Jobs that analyze template-generated repos using saved API listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.coursework import Coursework
from classmill.operators import lateness, listings, readmes
from classmill.operators.quarantine import build_quarantine
from classmill.operators.rosters import attach_names
from classmill.plans.lineage import materialize, materialize_all
from classmill.reports import texts
from classmill.sinks.output import Output


def repo_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    json_dir: str | None = None,
) -> DataFrame:
    """Flatten the listings and keep the latest record per repo. Writes the `catalog` and `quarantine` tables.

    If `json_dir` is set, reads the listings in chunks from the JSON files in that folder.
    """
    pages = materialize(Coursework(spark, data_dir, json_dir=json_dir).listings)
    catalog = listings.repo_catalog(pages).select(listings.CATALOG_COLUMNS)
    return Output(spark, out_dir).write(
        tables={"catalog": catalog, "quarantine": build_quarantine(pages)}
    )["catalog"]


def listing_commit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the commit history in each repo's latest listing into a commit table."""
    return listings.build_commit_log(
        listings.repo_catalog(Coursework(spark, data_dir).listings)
    )


def template_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which student owns each template-generated repo from repo names and rosters."""
    data = Coursework(spark, data_dir)
    with_names = attach_names(data.template_submissions, data.names)
    return with_names.select(
        "assignment_id", "repo", "login", "display_name", "own_commits"
    )


def normalize_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each README's headings and demote them to nest under a document title."""
    catalog = listings.repo_catalog(Coursework(spark, data_dir).listings)
    normalized = readmes.normalize_headings(
        catalog.filter(F.isnotnull("readme")), "readme"
    )
    return normalized.select("repo", "markdown", "demoted")


def readme_digest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    template: str | None = None,
    name_prefix: str | None = None,
    json_dir: str | None = None,
) -> DataFrame:
    """Combine the active students' READMEs into one Markdown document per assignment, under `digests`.

    Returns the sections. Also writes the `quarantine` and `unlisted_templates` tables. Logins are derived by stripping
    `name_prefix` from repo names; it defaults to the common prefix of the assignment's repo names. If `json_dir` is
    set, reads the listings from the JSON files in that folder.
    """
    data = Coursework(spark, data_dir, origin_repo=template, json_dir=json_dir)
    pages, names = materialize_all(data.listings, data.names)
    catalog = listings.repo_catalog(pages)
    active = listings.filter_active_submissions(
        listings.template_submissions(data.assignments, catalog, name_prefix)
    )
    sections = materialize(
        readmes.build_readme_sections(
            attach_names(active, names), listings.extract_repo_observations(pages)
        )
    )
    Output(spark, out_dir).write(
        tables={
            "quarantine": build_quarantine(pages),
            "unlisted_templates": listings.unlisted_templates(
                data.assignments, catalog
            ),
        },
        documents={"digests": texts.collate_readmes(sections)},
    )
    return sections


def late_work_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    template: str | None = None,
    name_prefix: str | None = None,
    json_dir: str | None = None,
) -> DataFrame:
    """Classify the work in each template-generated repo as on time, late or missing.

    Writes a text report per assignment under `reports`, and the `quarantine` table. If `json_dir` is set, reads the
    listings from the JSON files in that folder.
    """
    data = Coursework(spark, data_dir, origin_repo=template, json_dir=json_dir)
    pages = materialize(data.listings)
    catalog = listings.repo_catalog(pages)
    repos = materialize(
        listings.template_submissions(data.assignments, catalog, name_prefix).drop(
            "readme"
        )
    )
    statuses = lateness.lateness(repos)
    Output(spark, out_dir).write(
        tables={"quarantine": build_quarantine(pages)},
        documents={
            "reports": texts.build_late_work_texts(
                statuses, lateness.late_commit_times(repos)
            )
        },
    )
    return statuses


def lateness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List, per assignment, the students with no commits, with only late commits and with some late commits."""
    return lateness.lateness_summary(
        lateness.lateness(Coursework(spark, data_dir).template_submissions)
    )


def late_commit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the timestamps of each student's late commits in the course's time zone."""
    return lateness.late_commit_times(Coursework(spark, data_dir).template_submissions)
