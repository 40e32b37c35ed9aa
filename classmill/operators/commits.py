"""Student commits and file modification times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions.columns import ColumnOrName, as_column
from classmill.functions.times import format_instant
from classmill.operators.trees import join_head_entries, get_head_tree
from classmill.plans.lineage import materialize
from classmill.plans.skew import lookup_join, bloom_lookup_join

# Build artifacts, images and temporary files excluded from the file times report. Case-sensitive.
IGNORED_FILES = (
    r"\.(bak|csv|exe|jff|jpe?g|JE?PG|png|pyc|svg)|~|\A(\.gitignore|FETCH_HEAD)"
)

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def is_merge() -> Column:
    """Return whether a commit has more than one parent."""
    return F.array_size("parents") > 1


def is_student_email(email: ColumnOrName) -> Column:
    """Return whether the email is absent from the row's `excluded_emails`. A null email counts as the student's."""
    return ~F.coalesce(
        F.array_contains("excluded_emails", as_column(email)), F.lit(False)
    )


def commits_of(commits: DataFrame, submissions: DataFrame) -> DataFrame:
    """Join each submission to all commits in its repo, without deduplicating."""
    return bloom_lookup_join(commits, submissions, ["repo"], spread_by="seq")


def get_authored_commits(commits: DataFrame, submissions: DataFrame) -> DataFrame:
    """Join each submission to the commits its login authored in its repo, without deduplicating."""
    return bloom_lookup_join(
        commits.withColumnRenamed("author_login", "login"),
        submissions,
        ["repo", "login"],
        "seq",
    )


def student_commits(commits: DataFrame, submissions: DataFrame) -> DataFrame:
    """Return the distinct non-merge commits authored by each submission's login."""
    non_merges = commits.filter(~is_merge()).select(
        "repo", "seq", "author_login", "authored_at", "committed_at", "pushed_at"
    )
    return get_authored_commits(
        non_merges, submissions.select("assignment_id", "login", "repo", "deadline")
    ).distinct()


def compute_file_mod_times(
    commits: DataFrame, submissions: DataFrame, ignore_pattern: str = IGNORED_FILES
) -> DataFrame:
    """Compute when each student last (`mod_time`) and first (`first_time`) modified each path, by commit order."""
    return (
        get_authored_commits(commits.filter(~is_merge()), submissions)
        .withColumn("path", F.explode("files"))
        .filter(~F.col("path").rlike(ignore_pattern))
        .groupBy("assignment_id", "origin_repo", "repo", "login", "path")
        .agg(
            F.min_by("committed_at", "seq").alias("mod_time"),
            F.max_by("committed_at", "seq").alias("first_time"),
        )
    )


def filter_changed_files(
    touched_files: DataFrame,
    students: DataFrame,
    commits: DataFrame,
    entries: DataFrame,
) -> DataFrame:
    """Drop files that are identical to the starter repo's at HEAD. Deleted files are kept.

    Only the tree entries at the HEAD of a starter repo or a repo in `students` are shuffled.
    """
    origin_repos = students.select(F.col("origin_repo").alias("repo")).distinct()
    starter_entries = get_head_tree(
        commits.join(origin_repos, "repo", "left_semi"), entries
    )
    starter_entries = materialize(
        starter_entries.select(
            F.col("repo").alias("origin_repo"), "path", "sha"
        ).distinct()
    )
    student_entries = join_head_entries(
        students.select("repo", "origin_repo"), commits, entries
    )
    unchanged = lookup_join(
        student_entries, starter_entries, starter_entries.columns, "left_semi"
    )
    return touched_files.join(unchanged, ["repo", "path"], "left_anti").select(
        touched_files.columns
    )


def estimate_active_authors(commits: DataFrame) -> DataFrame:
    """Estimate distinct author, repo and commit counts per UTC month, per year and overall.

    A single scan builds monthly HyperLogLog sketches, which are then merged for the longer periods.
    """
    metric_columns = {
        "n_authors": "author_login",
        "n_repos": "repo",
        "n_commits": "sha",
    }
    periods = F.array(
        "month", F.left("month", F.length("month") - len("-MM")), F.lit("all")
    )
    return (
        commits.groupBy(format_instant("committed_at", "yyyy-MM").alias("month"))
        .agg(
            *(
                F.hll_sketch_agg(column, SKETCH_BITS).alias(name)
                for name, column in metric_columns.items()
            )
        )
        .withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in metric_columns
            )
        )
    )
