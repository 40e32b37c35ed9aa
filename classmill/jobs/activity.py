"""Jobs that analyze commit timing and authorship."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.coursework import Coursework
from classmill.operators import (
    authorship,
    commits,
    deadlines,
    graphs,
    store,
    submissions,
)
from classmill.plans.lineage import materialize
from classmill.plans.skew import lookup_join
from classmill.reports.sheets import render_mod_time_matrix
from classmill.sinks.output import Output


def file_times_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    origin_repo: str | None = None
) -> DataFrame:
    """Report file modification times per student for fork assignments, with one CSV per assignment under `sheets`."""
    data = Coursework(spark, data_dir, origin_repo)
    assignments_df = data.assignments.filter(F.col("mode") == "fork")
    forks_df = submissions.discover_submissions(assignments_df, data["repos"])
    students_df = materialize(
        submissions.exclude_instructors_and_dropped(
            forks_df, assignments_df, data["team_members"]
        )
    )
    mod_times_df = commits.compute_file_mod_times(data["repo_commits"], students_df)
    changed_df = materialize(
        commits.filter_changed_files(
            mod_times_df, students_df, data["repo_commits"], data["tree_entries"]
        )
    )
    report_df = materialize(
        lookup_join(
            changed_df,
            store.rank_paths_naturally(changed_df, "column_no"),
            store.PATH_KEY,
        )
    )
    Output(spark, out_dir).write(
        documents={"sheets": render_mod_time_matrix(report_df)}
    )
    return report_df.select(
        "assignment_id", "repo", "login", "path", "column_no", "mod_time", "first_time"
    )


def student_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-merge commits that each student authored in their own submission."""
    commits_df = Coursework(spark, data_dir).own_commits
    return commits_df.select(
        "assignment_id",
        "login",
        "repo",
        "seq",
        "authored_at",
        "committed_at",
        "pushed_at",
    )


def uncredited_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits in student repos that are not credited to the student, and identify the actual author.

    The author may be the student using another account or email address, a staff member, or a classmate.
    """
    data = Coursework(spark, data_dir)
    return authorship.uncredited_commits(
        data.submissions, data.assignments, data["team_members"], data["repo_commits"]
    )


def commit_at_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the commit to grade for each student repo, as of the deadline."""
    data = Coursework(spark, data_dir)
    return deadlines.commit_at_deadline(data.submissions, data["repo_commits"])


def pushed_after_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits dated before the deadline but pushed after it."""
    return deadlines.find_late_pushes(Coursework(spark, data_dir).own_commits)


def deadline_activity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly cumulative counts of commits and finished students around each deadline."""
    data = Coursework(spark, data_dir)
    return deadlines.compute_activity_curve(data.own_commits, data.submissions)


def approx_commit_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of commit time relative to the deadline for each assignment."""
    return deadlines.compute_commit_time_quantiles(
        Coursework(spark, data_dir).own_commits
    )


def approx_active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct author, repo and commit counts by month, by year and overall."""
    return commits.estimate_active_authors(Coursework(spark, data_dir)["repo_commits"])


def fork_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace forks transitively to their starter repo, to find submissions that a one-hop search misses."""
    data = Coursework(spark, data_dir)
    return graphs.fork_lineage(data["repos"], data.assignments)


def commit_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order each repo's commits topologically, so that clock skew has no effect, and flag mainline commits."""
    return graphs.compute_commit_generations(
        Coursework(spark, data_dir)["repo_commits"]
    )


def author_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the accounts and email addresses that belong to the same commit author."""
    return graphs.summarize_author_identities(
        Coursework(spark, data_dir)["repo_commits"]
    )


def copy_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of students in a course who are connected by identical non-starter files."""
    data = Coursework(spark, data_dir)
    return graphs.find_copy_rings(data.novel_files(data.submissions), data.assignments)
