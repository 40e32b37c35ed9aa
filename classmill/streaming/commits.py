"""Streaming jobs that maintain tables derived from commits.

Spark does not split skewed keys in a stream-static join, and a single push may contain a huge history. The streams
therefore only prefilter commits with a Bloom filter, and use state keys that no single repo can skew. The exact
join runs afterwards on each micro-batch's changed rows and spreads that batch's hot repos across partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.coursework import Coursework
from classmill.functions.times import truncate_to_utc_hour
from classmill.operators.commits import commits_of, is_merge, is_student_email
from classmill.operators.lateness import lateness_status
from classmill.operators.sessions import AUTHOR_KEY, SESSION_KEY, sessionize_commits
from classmill.operators.submissions import SUBMISSION_KEY
from classmill.plans.bloom import build_bloom_filter, apply_bloom_filter
from classmill.plans.lineage import materialize
from classmill.plans.skew import bloom_lookup_join
from classmill.sinks.output import Output
from classmill.streaming.runner import create_empty_df, run_stream, save_stateful_batch

STUDENT_HOURS_SCHEMA = "assignment_id bigint, hour_start timestamp, login string, n_commits bigint, n_merges bigint"


def _deduplicate_commits(commits: DataFrame) -> DataFrame:
    """Deduplicate commits without a watermark. Filter beforehand, as each distinct commit grows the state store."""
    return commits.dropDuplicates(["repo", "seq"])


def _select_candidate_commits(
    commits: DataFrame, static_df: DataFrame, join_key: Sequence[str]
) -> DataFrame:
    """Prefilter commits with a Bloom filter on `static_df` and deduplicate them. May include false positives."""
    return _deduplicate_commits(
        apply_bloom_filter(
            commits, materialize(build_bloom_filter(static_df, join_key)), join_key
        )
    )


def stream_file_times(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain the `file_times` table: when each fork's owner first and last modified each file."""
    data = Coursework(spark, data_dir)
    output = Output(spark, out_dir)
    forks = (
        data["repos"]
        .filter(F.isnotnull("fork_of"))
        .select("repo", F.col("owner_login").alias("author_login"))
    )
    forks = materialize(forks)
    commits = data.stream("repo_commits", files_per_batch).filter(~is_merge())
    file_times = (
        _select_candidate_commits(
            commits.select(*AUTHOR_KEY, "seq", "committed_at", "files"),
            forks,
            AUTHOR_KEY,
        )
        .withColumn("path", F.explode(F.array_distinct("files")))
        .groupBy(*AUTHOR_KEY, "path")
        .agg(
            F.min("committed_at").alias("first_time"),
            F.max("committed_at").alias("mod_time"),
            F.count("*").alias("n_commits"),
        )
    )
    table = output.table(
        "file_times",
        ["repo", "path"],
        create_empty_df(spark, file_times.drop("author_login").schema),
    )

    def write_batch(batch: DataFrame, version: int) -> None:
        owner_file_times = bloom_lookup_join(
            materialize(batch), forks, AUTHOR_KEY, "path", "left_semi"
        )
        table.upsert(owner_file_times.drop("author_login"), version=version)

    run_stream(file_times, write_batch, output, every_seconds)
    return table.read()


def stream_lateness(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain the `lateness` table: on-time, late and missing submissions for fork and prefix assignments."""
    data = Coursework(spark, data_dir)
    output = Output(spark, out_dir)
    staff = data.assignments.select("assignment_id", "excluded_emails")
    students = materialize(
        data.submissions.select(*SUBMISSION_KEY, "repo", "deadline").join(
            staff, "assignment_id"
        )
    )

    def with_status(counts: DataFrame) -> DataFrame:
        return counts.select(*SUBMISSION_KEY, lateness_status(), "n_commits", "n_late")

    table = output.table("lateness", SUBMISSION_KEY)
    zero = F.lit(0).cast("bigint")
    table.replace(
        with_status(students.withColumns({"n_commits": zero, "n_late": zero})),
        version=0,
    )

    def write_batch(batch: DataFrame, version: int) -> None:
        student_commits = commits_of(materialize(batch), students).filter(
            is_student_email("author_email")
        )
        n_late = F.count_if(F.col("authored_at") > F.col("deadline"))
        delta = materialize(
            student_commits.groupBy(*SUBMISSION_KEY).agg(
                F.count("*").alias("n_commits"), n_late.alias("n_late")
            )
        )
        existing = table.read(
            before=version, matching=delta.select(SUBMISSION_KEY)
        ).drop("status")
        sums = (F.sum(name).alias(name) for name in ("n_commits", "n_late"))
        table.upsert(
            with_status(
                existing.unionByName(delta).groupBy(*SUBMISSION_KEY).agg(*sums)
            ),
            version=version,
        )

    commits = data.stream("repo_commits", files_per_batch).select(
        "repo", "seq", "author_email", "authored_at"
    )
    run_stream(
        _select_candidate_commits(commits, students, ["repo"]),
        write_batch,
        output,
        every_seconds,
    )
    return table.read()


def stream_commit_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain the `hourly_activity` table: commit and active student counts per assignment and UTC hour.

    Streaming aggregations do not support distinct counts, so the state has one row per student and hour, stored in
    `student_hours`. Each micro-batch re-aggregates the affected hours.
    """
    data = Coursework(spark, data_dir)
    output = Output(spark, out_dir)
    hour_key = ["assignment_id", "hour_start"]
    commits = data.stream("repo_commits", files_per_batch).select(
        "repo",
        "seq",
        "author_login",
        truncate_to_utc_hour("committed_at").alias("hour_start"),
        is_merge().alias("is_merge"),
    )
    students = materialize(
        data.submissions.select(
            *SUBMISSION_KEY, "repo", F.col("login").alias("author_login")
        )
    )
    author_counts = (
        _select_candidate_commits(commits, students, AUTHOR_KEY)
        .groupBy(*AUTHOR_KEY, "hour_start")
        .agg(F.count("*").alias("n_commits"), F.count_if("is_merge").alias("n_merges"))
    )

    def join_students(df: DataFrame) -> DataFrame:
        return bloom_lookup_join(df, students, AUTHOR_KEY, "hour_start").select(
            *hour_key, "login", "n_commits", "n_merges"
        )

    def aggregate_by_hour(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("n_commits", "n_merges"))
        return df.groupBy(*hour_key).agg(*sums, F.count("*").alias("n_students"))

    student_hours = output.table(
        "student_hours",
        [*hour_key, "login"],
        create_empty_df(spark, STUDENT_HOURS_SCHEMA),
    )
    activity = output.table(
        "hourly_activity", hour_key, aggregate_by_hour(student_hours.base)
    )

    def write_batch(batch: DataFrame, version: int) -> None:
        student_hours.upsert(join_students(materialize(batch)), version=version)
        activity.upsert(
            aggregate_by_hour(
                student_hours.groups_changed_since(version - 1, hour_key)
            ),
            version=version,
        )

    run_stream(author_counts, write_batch, output, every_seconds)
    return activity.read()


def stream_work_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain the `sessions` table: commits sessionized per author and repo, splitting on gaps over 30 minutes.

    A late-arriving commit can merge two existing sessions, so commits are stored in the `commits` table and each
    micro-batch recomputes sessions for the affected authors. Both tables are bucketed by author to limit the scan.
    """
    data = Coursework(spark, data_dir)
    output = Output(spark, out_dir)
    commit_stream = data.stream("repo_commits", files_per_batch).filter(
        F.isnotnull("author_login")
    )
    deduplicated = _deduplicate_commits(
        commit_stream.select(*AUTHOR_KEY, "seq", "authored_at", "files")
    )
    commits = output.table(
        "commits",
        base=create_empty_df(spark, deduplicated.schema),
        bucket_by=AUTHOR_KEY,
    )
    sessions = output.table(
        "sessions", SESSION_KEY, sessionize_commits(commits.base), bucket_by=AUTHOR_KEY
    )

    def write_batch(batch: DataFrame, version: int) -> None:
        save_stateful_batch(commits, batch, version)
        affected_commits = commits.groups_changed_since(version - 1, AUTHOR_KEY)
        sessions.replace_groups(
            commits.written_since(version - 1).select(AUTHOR_KEY),
            sessionize_commits(affected_commits),
            version,
        )

    run_stream(deduplicated, write_batch, output, every_seconds)
    return sessions.read()
