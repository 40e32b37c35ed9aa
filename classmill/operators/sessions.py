"""Sessionize each author's commits in a repo by inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classmill.functions.times import MICROS_PER_MINUTE, floor_units, micros_between
from classmill.plans.skew import lookup_join

AUTHOR_KEY = ["repo", "author_login"]
SESSION_KEY = [*AUTHOR_KEY, "started_at"]


def sessionize_commits(commits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group deduplicated commits into sessions. Only a gap longer than `gap_minutes` starts a new session.

    Commits in the same `gap_minutes` time bucket always share a session, so the window runs over non-empty buckets.
    Its size is bounded by the time range, regardless of how many commits an author makes.
    """
    gap_micros = gap_minutes * MICROS_PER_MINUTE
    bucketed = commits.withColumn(
        "slot", floor_units(F.unix_micros("authored_at"), gap_micros)
    )
    author_window = Window.partitionBy(*AUTHOR_KEY).orderBy("slot")
    is_same_session = (
        micros_between(F.lag("last_at").over(author_window), "first_at") <= gap_micros
    )
    buckets = (
        bucketed.groupBy(*AUTHOR_KEY, "slot")
        .agg(
            F.min("authored_at").alias("first_at"),
            F.max("authored_at").alias("last_at"),
        )
        .withColumn(
            "opens_at", F.when(is_same_session, None).otherwise(F.col("first_at"))
        )
        .select(
            *AUTHOR_KEY,
            "slot",
            F.max("opens_at").over(author_window).alias("started_at")
        )
    )
    return (
        lookup_join(bucketed, buckets, [*AUTHOR_KEY, "slot"])
        .select(
            *SESSION_KEY,
            "authored_at",
            F.posexplode_outer("files").alias("file_no", "path")
        )
        .groupBy(*SESSION_KEY)
        .agg(
            F.max("authored_at").alias("ended_at"),
            F.count_if(F.zeroifnull("file_no") == 0).alias("n_commits"),
            F.count_distinct("path").alias("n_paths"),
        )
    )
