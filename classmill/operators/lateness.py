"""Classify submissions as on time, late or missing. A commit is late if authored strictly after the deadline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions.times import format_instant, zone_or_utc

NO_COMMITS = "No commits"
LATE = "Late"
SOME_LATE = "Some late commits"
ON_TIME = "On time"
# Statuses reported to staff as warnings, in report order.
WARNINGS = [NO_COMMITS, LATE, SOME_LATE]
# Display format for late commit timestamps, e.g. `04:00 Mon, Sep 9`.
TIME_LABEL = "HH:mm EEE, MMM d"


def lateness_status() -> Column:
    """Derive the lateness status from `n_commits` and `n_late`."""
    n_commits = F.col("n_commits")
    n_late = F.col("n_late")
    return (
        F.when(n_commits == 0, NO_COMMITS)
        .when(n_late == n_commits, LATE)
        .when(n_late > 0, SOME_LATE)
        .otherwise(ON_TIME)
        .alias("status")
    )


def _late_commit_times() -> Column:
    return F.filter("own_times", lambda authored_at: authored_at > F.col("deadline"))


def lateness(submissions: DataFrame) -> DataFrame:
    """Return the status of each template submission, with the student's total and late commit counts."""
    counts = {
        "n_commits": F.col("own_commits"),
        "n_late": F.array_size(_late_commit_times()).cast("bigint"),
    }
    return submissions.withColumns(counts).select(
        "assignment_id", "repo", "login", lateness_status(), *counts
    )


def lateness_summary(statuses: DataFrame) -> DataFrame:
    """Aggregate logins into one string per assignment and warning status. The string grows with the group size."""
    return (
        statuses.filter(F.col("status") != ON_TIME)
        .groupBy("assignment_id", "status")
        .agg(
            F.count("*").alias("n_repos"),
            F.array_join(F.sort_array(F.collect_list("login")), ", ").alias("logins"),
        )
    )


def late_commit_times(submissions: DataFrame) -> DataFrame:
    """Return each template submission's distinct late commit timestamps, with labels in the course's time zone."""
    late_times = submissions.select(
        "assignment_id",
        "repo",
        "login",
        zone_or_utc(F.col("time_zone")).alias("zone"),
        F.array_distinct(_late_commit_times()).alias("times"),
    ).withColumn("authored_at", F.explode("times"))
    label = format_instant("authored_at", TIME_LABEL, F.col("zone"))
    return late_times.select(
        "assignment_id", "repo", "authored_at", "login", label.alias("label")
    )
