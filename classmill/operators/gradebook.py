"""Repo, commit and answer totals per course and student."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.functions.columns import alias_columns
from classmill.operators.answers import is_required
from classmill.operators.rosters import attach_names
from classmill.operators.submissions import SUBMISSION_KEY


def gradebook(
    submissions: DataFrame,
    authored_commits: DataFrame,
    answers: DataFrame,
    names: DataFrame,
) -> DataFrame:
    """Return one row per course and student. Commits and answers are aggregated per submission before joining."""
    commit_stats = authored_commits.groupBy(*SUBMISSION_KEY).agg(
        F.count("*").alias("n_commits"), F.max("authored_at").alias("last_authored_at")
    )
    answer_stats = (
        answers.filter(is_required())
        .groupBy(*SUBMISSION_KEY)
        .agg(
            F.count("*").alias("n_required"), F.count("answer_text").alias("n_answered")
        )
    )
    totals = {
        "n_repos": F.count("*"),
        "n_commits": F.zeroifnull(F.sum("n_commits")),
        "n_idle": F.count_if(F.isnull("n_commits")),
        "n_late": F.count_if(F.col("last_authored_at") > F.col("deadline")),
        "n_required": F.zeroifnull(F.sum("n_required")),
        "n_answered": F.zeroifnull(F.sum("n_answered")),
    }
    student_totals = (
        submissions.join(commit_stats, SUBMISSION_KEY, "left")
        .join(answer_stats, SUBMISSION_KEY, "left")
        .groupBy("org", "login")
        .agg(*alias_columns(totals))
    )
    completion = F.try_divide("n_answered", "n_required").alias("completion")
    return attach_names(student_totals, names).select(
        "org", "login", "display_name", *totals, completion
    )
