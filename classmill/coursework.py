"""Input tables and the derived DataFrames shared across jobs."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.operators import (
    answers,
    class_lists,
    commits,
    downloads,
    json_inputs,
    listings,
    notebooks,
    rosters,
    submissions,
    surveys,
    trees,
)
from classmill.operators.quarantine import filter_accepted
from classmill.plans.lineage import materialize
from classmill.plans.skew import ensure_parallelism
from classmill.sources.folders import scan_listing_pages, scan_submissions
from classmill.sources.tables import Tables


class Coursework(Tables):
    """DataFrames derived from the tables in `data_dir`, optionally scoped to the assignments of one `origin_repo`.

    If `folders` is set, notebooks are read from that download directory. If `json_dir` is set, listing pages are read
    from the files in it.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        origin_repo: str | None = None,
        folders: str | None = None,
        json_dir: str | None = None,
    ):
        super().__init__(spark, data_dir)
        self.origin_repo = origin_repo
        self._folders = folders
        self._json_dir = json_dir

    @cached_property
    def assignments(self) -> DataFrame:
        """The assignments, filtered by `origin_repo` if it is set."""
        df = self["assignments"]
        return (
            df
            if self.origin_repo is None
            else df.filter(F.col("origin_repo") == self.origin_repo)
        )

    @cached_property
    def submissions(self) -> DataFrame:
        """Each student's repo for the fork and prefix assignments."""
        return submissions.student_submissions(
            self.assignments, self["repos"], self["team_members"]
        )

    @cached_property
    def own_commits(self) -> DataFrame:
        """The non-merge commits that students authored in their own submissions."""
        return commits.student_commits(self["repo_commits"], self.submissions)

    def with_origins(self, submissions_df: DataFrame) -> DataFrame:
        """Return the given submissions plus rows for the starter repos that exist."""
        return submissions.add_origin_rows(
            submissions_df,
            submissions.filter_known_origins(self.assignments, self["repos"]),
        )

    def novel_files(self, repos_df: DataFrame) -> DataFrame:
        """Return the new or modified files in the given submissions, plus the files of any starter repos included."""
        starter_hashes_df = trees.get_starter_hashes(
            self["tree_entries"], self.assignments
        )
        return trees.novel_files(
            repos_df, starter_hashes_df, self["repo_commits"], self["tree_entries"]
        )

    @cached_property
    def store(self) -> DataFrame:
        """The stored files with their hash, size and destination path within the assignment directory."""
        return downloads.to_store_rows(
            downloads.with_file_destinations(self["stored_files"])
        )

    @cached_property
    def in_scope(self) -> Column:
        """A pushdown predicate covering the ID range of the assignments in scope. It may also match others."""
        if self.origin_repo is None:
            return F.lit(True)
        min_id, max_id = self.assignments.agg(
            F.min("assignment_id"), F.max("assignment_id")
        ).first()
        return F.col("assignment_id").between(F.lit(min_id), F.lit(max_id))

    @cached_property
    def listings(self) -> DataFrame:
        """The parsed listing pages."""
        if self._json_dir:
            return listings.parse_listings(
                scan_listing_pages(self.spark, self._json_dir, json_inputs.PIECE_BYTES)
            )
        return listings.parse_listings(ensure_parallelism(self["listing_pages"]))

    @cached_property
    def template_submissions(self) -> DataFrame:
        """The repos created from an assignment's template."""
        return listings.template_submissions(
            self.assignments, listings.repo_catalog(materialize(self.listings))
        )

    @cached_property
    def rosters(self) -> DataFrame:
        """The parsed roster files."""
        return rosters.parse_rosters(ensure_parallelism(self["course_files"]))

    @cached_property
    def names(self) -> DataFrame:
        """Student names from the rosters, keyed by course and login."""
        return rosters.roster_names(self.rosters)

    @cached_property
    def notebook_files(self) -> DataFrame:
        """The stored notebook files. Files from `folders` are chunked and must not be shuffled before parsing."""
        if self._folders:
            return scan_submissions(
                self.spark, self._folders, notebooks.SUFFIX, json_inputs.PIECE_BYTES
            )
        return ensure_parallelism(notebooks.notebook_files(self["stored_files"]))

    @cached_property
    def notebooks(self) -> DataFrame:
        """The parsed notebooks."""
        return notebooks.parse_notebooks(self.notebook_files)

    @cached_property
    def notebook_texts(self) -> DataFrame:
        """The notebooks, parsed with only the columns needed for answer extraction."""
        return notebooks.parse_notebooks(
            self.notebook_files, columns=notebooks.TEXT_COLUMNS
        )

    @cached_property
    def prompts(self) -> DataFrame:
        """The prompts extracted from the starter notebooks."""
        return answers.build_prompts(notebooks.parse_notebooks(self["stored_files"]))

    @cached_property
    def answers(self) -> DataFrame:
        """Each student's answer to each prompt, including rows for unanswered prompts."""
        return answers.extract_answers(self.notebook_texts, self.prompts)

    @cached_property
    def survey_records(self) -> DataFrame:
        """The valid peer review and self-review records."""
        return surveys.survey_records(surveys.parse_exports(self["survey_exports"]))

    @cached_property
    def saved_pages(self) -> DataFrame:
        """The raw class list pages."""
        return ensure_parallelism(self["enrollment_pages"])

    @cached_property
    def class_lists(self) -> DataFrame:
        """The parsed class list pages."""
        return class_lists.parse_pages(self.saved_pages)

    @cached_property
    def enrolled(self) -> DataFrame:
        """The enrolled students from all class lists."""
        return filter_accepted(class_lists.parse_students(self.class_lists))
