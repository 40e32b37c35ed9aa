"""Tests for joins on repo when nothing is small enough to broadcast and one hot key holds half of all rows."""

import pytest
from pyspark.sql import functions as F

from classmill.cli import get_coursework_jobs
from classmill.operators import commits, trees
from classmill.plans import skew
from classmill.plans.bloom import build_bloom_filter, apply_bloom_filter
from classmill.plans.lineage import materialize, run_concurrently
from classmill.session import apply_defaults
from classmill.streaming.commits import stream_lateness
from tests.samples.repos import DEADLINE
from tests.support import assert_same_rows, collect_rows, write_part, write_tables

SPLIT_JOBS = [
    *(
        "head_trees",
        "novel_files",
        "outdated_starter_files",
        "student_commits",
        "commit_at_deadline",
    ),
    *("file_times_report", "uncredited_commits", "code_answer_errors"),
    *("stream_file_times", "stream_lateness", "stream_commit_activity"),
]
N_ROWS = 40_000


def session_without_broadcasts(spark):
    session = apply_defaults(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def wide(spark, monkeypatch):
    """Return a session with 24 shuffle partitions and AQE disabled, so Spark neither coalesces nor splits them."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    session = session_without_broadcasts(spark)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    return session


def make_skewed_df(session, *columns):
    """Return a single-partition DataFrame in which the first half of the rows belong to repo `0`."""
    repo = (
        F.when(F.col("id") < N_ROWS / 2, 0).otherwise(F.col("id") % 2000).cast("string")
    )
    return (
        session.range(N_ROWS, numPartitions=1)
        .withColumn("repo", repo)
        .selectExpr("repo", *columns)
    )


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def test_undersized_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr("classmill.plans.bloom.MAX_WORDS", 500)
    df = spark.range(60_000).selectExpr(
        "id", "string(id % 300) AS repo", "string(id DIV 300) AS sha"
    )
    filtered_df = apply_bloom_filter(
        df,
        build_bloom_filter(df.filter("id % 20 = 0"), ["repo", "sha"]),
        ["repo", "sha"],
    )
    counts = dict(filtered_df.groupBy(F.col("id") % 20 == 0).count().collect())
    assert counts[True] == 3000 and counts[False] < 0.03 * 57_000


def test_head_tree_join_balances_skewed_partitions(wide):
    entries_df = make_skewed_df(
        wide, "IF(id % 7 = 0, 'older', 'head') AS commit_sha", "string(id) AS path"
    )
    heads_df = wide.range(2000).selectExpr(
        "string(id) AS repo", "0 AS seq", "'head' AS sha"
    )
    counts = count_rows_per_partition(trees.get_head_tree(heads_df, entries_df))
    assert sum(counts) == sum(i % 7 > 0 for i in range(N_ROWS)) and max(
        counts
    ) < 0.1 * sum(counts)


def test_authored_commits_join_balances_skewed_partitions(wide):
    commits_df = make_skewed_df(wide, "'ada' AS author_login", "int(id) AS seq")
    submissions_df = wide.range(2000).selectExpr("string(id) AS repo", "'ada' AS login")
    counts = count_rows_per_partition(
        commits.get_authored_commits(commits_df, submissions_df)
    )
    assert sum(counts) == N_ROWS and max(counts) < 0.1 * N_ROWS


def test_stream_salts_repo_that_becomes_hot_in_later_batch(wide, tmp_path, monkeypatch):
    def make_commits(login, seqs):
        return [
            dict(repo=f"{login}/hw", seq=seq, authored_at=DEADLINE, parents=[])
            for seq in seqs
        ]

    def spy_join(batch_df, students_df):
        joined_df = commits.commits_of(batch_df, students_df)
        batch_counts.append(count_rows_per_partition(joined_df))
        return joined_df

    logins = [f"s{i}" for i in range(500)]
    batch_counts = []
    data_dir = write_tables(
        tmp_path,
        assignments=[dict(assignment_id=1, org="u", origin_repo="u/hw", mode="fork")],
        repos=[
            dict(repo="u/hw"),
            *(
                dict(repo=f"{login}/hw", owner_login=login, fork_of="u/hw")
                for login in logins
            ),
        ],
        repo_commits=[
            commit for login in logins for commit in make_commits(login, range(4))
        ],
    )
    write_part(data_dir, "repo_commits", make_commits("s0", range(N_ROWS)))
    monkeypatch.setattr("classmill.streaming.commits.commits_of", spy_join)
    actual = {
        row.login: row.n_commits
        for row in collect_rows(stream_lateness(wide, data_dir, files_per_batch=1))
    }
    assert actual == dict.fromkeys(logins, 4) | {"s0": N_ROWS}
    assert len(batch_counts) == 2 and all(
        max(counts) < 0.1 * sum(counts) for counts in batch_counts
    )


def test_bloom_filtering_and_salting_preserve_job_results(spark, awkward, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 3)
    monkeypatch.setattr("classmill.plans.bloom.MAX_WORDS", 3)
    session = session_without_broadcasts(spark)
    jobs = get_coursework_jobs()
    actions = (
        lambda job=jobs[name]: materialize(job(session, awkward.data_dir))
        for name in SPLIT_JOBS
    )
    for name, result_df in zip(SPLIT_JOBS, run_concurrently(session, *actions)):
        assert_same_rows(result_df, awkward.expected(name))
