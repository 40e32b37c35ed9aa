"""Commit timing relative to the deadline for fork and prefix submissions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classmill.functions.times import (
    MICROS_PER_HOUR,
    floor_units,
    micros_between,
    seconds_between,
)
from classmill.operators.commits import commits_of
from classmill.operators.submissions import SUBMISSION_KEY
from classmill.plans.lineage import materialize
from classmill.plans.skew import HotKeys

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def commit_at_deadline(submissions: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each submission's latest commit that reached the host by the deadline, and the number of newer commits.

    Arrival time is the push time, falling back to the commit time if the push time is unknown.
    """
    arrivals = commits.select(
        "repo",
        "seq",
        "sha",
        F.coalesce("pushed_at", "committed_at").alias("arrived_at"),
    )
    is_on_time = F.isnull("deadline") | (F.col("arrived_at") <= F.col("deadline"))
    history = materialize(
        commits_of(arrivals, submissions)
        .select(*SUBMISSION_KEY, *arrivals.columns, is_on_time.alias("in_time"))
        .distinct()
    )
    is_cutoff_commit = F.col("seq") == F.col("chosen")
    cutoffs = history.groupBy(*SUBMISSION_KEY).agg(
        F.min(F.when(F.col("in_time"), F.col("seq"))).alias("chosen")
    )
    per_student = (
        HotKeys(history, SUBMISSION_KEY)
        .join(history, cutoffs, SUBMISSION_KEY, spread_by="seq")
        .groupBy(*SUBMISSION_KEY)
        .agg(
            *(
                F.max(F.when(is_cutoff_commit, F.col(name))).alias(name)
                for name in ("sha", "seq", "arrived_at")
            ),
            F.count_if(F.isnull("chosen") | (F.col("seq") < F.col("chosen"))).alias(
                "n_newer"
            ),
        )
    )
    return (
        submissions.select(*SUBMISSION_KEY)
        .join(per_student, SUBMISSION_KEY, "left")
        .fillna({"n_newer": 0})
    )


def find_late_pushes(authored_commits: DataFrame) -> DataFrame:
    """Find submissions with commits whose author date meets the deadline but that were pushed after it."""
    is_authored_on_time = F.col("authored_at") <= F.col("deadline")
    is_suspect = is_authored_on_time & (F.col("pushed_at") > F.col("deadline"))
    return (
        authored_commits.groupBy(*SUBMISSION_KEY, "deadline")
        .agg(
            F.count_if(is_suspect).alias("n_suspect"),
            F.max(F.when(is_suspect, F.col("pushed_at"))).alias("last_push"),
            F.bool_and(is_authored_on_time).alias("looks_on_time"),
        )
        .filter(F.col("n_suspect") > 0)
        .select(
            *SUBMISSION_KEY,
            "n_suspect",
            "last_push",
            seconds_between("deadline", "last_push").alias("seconds_over"),
            "looks_on_time",
        )
    )


def compute_activity_curve(
    authored_commits: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Count commits, active students and finished students per hour, where hour 0 ends at the deadline.

    A student counts as finished from the hour of their last commit. Commits are pre-aggregated by student and hour,
    then by hour, so each window partition has at most one row per hour of the course.
    """
    hour_offset = -floor_units(
        micros_between("authored_at", "deadline"), MICROS_PER_HOUR
    )
    hourly = (
        authored_commits.filter(F.isnotnull("deadline"))
        .groupBy(*SUBMISSION_KEY, hour_offset.alias("hour_offset"))
        .agg(F.count("*").alias("n_commits"))
        .withColumn(
            "last_hour", F.max("hour_offset").over(Window.partitionBy(*SUBMISSION_KEY))
        )
        .groupBy("assignment_id", "hour_offset")
        .agg(
            F.sum("n_commits").alias("n_commits"),
            F.count("*").alias("n_students"),
            F.count_if(F.col("hour_offset") == F.col("last_hour")).alias("n_finished"),
        )
    )
    class_sizes = submissions.groupBy("assignment_id").agg(
        F.count("*").alias("class_size")
    )
    cumulative_window = Window.partitionBy("assignment_id").orderBy("hour_offset")
    return (
        hourly.withColumn("n_finished", F.sum("n_finished").over(cumulative_window))
        .join(class_sizes, "assignment_id")
        .withColumn("finished_share", F.col("n_finished") / F.col("class_size"))
        .drop("class_size")
    )


def compute_commit_time_quantiles(
    authored_commits: DataFrame, percents: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute approximate commit time quantiles per assignment, in seconds after the deadline."""
    quantiles = F.percentile_approx(
        seconds_between("deadline", "authored_at"),
        [percent / 100 for percent in percents],
        QUANTILE_ACCURACY,
    )
    return (
        authored_commits.filter(F.isnotnull("deadline"))
        .groupBy("assignment_id")
        .agg(F.count("*").alias("n_commits"), quantiles.alias("quantiles"))
        .select(
            "assignment_id",
            "n_commits",
            F.posexplode("quantiles").alias("place", "seconds_after"),
        )
        .select(
            "assignment_id",
            F.get(F.lit(list(percents)), "place").alias("percent"),
            "n_commits",
            "seconds_after",
        )
    )
