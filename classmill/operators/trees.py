"""Compare the files in student repos with the starter repo and with each other by content hash."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.operators.submissions import ORIGIN, SUBMISSION_KEY
from classmill.plans.skew import lookup_join, bloom_semi_join, bloom_lookup_join

FILE_KEY = [*SUBMISSION_KEY, "path"]
TREE_KEY = ["repo", "commit_sha"]


def filter_file_entries(entries: DataFrame) -> DataFrame:
    """Return the tree entries that are files, excluding directories and submodules."""
    return entries.filter(F.col("entry_type") == "blob")


def _get_head_commits(commits: DataFrame) -> DataFrame:
    return (
        commits.filter(F.col("seq") == 0)
        .select("repo", F.col("sha").alias("commit_sha"))
        .distinct()
    )


def get_head_tree(commits: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the tree entries of each repo's head commit. Deduplication is deferred until fewer rows remain."""
    return bloom_lookup_join(
        entries, _get_head_commits(commits), TREE_KEY, "path", "left_semi"
    ).drop("commit_sha")


def join_head_entries(
    submissions: DataFrame, commits: DataFrame, entries: DataFrame
) -> DataFrame:
    """Join each submission to its head tree entries. `entries`, the largest table, is joined only once."""
    return bloom_lookup_join(
        entries,
        submissions.join(_get_head_commits(commits), "repo"),
        TREE_KEY,
        spread_by="path",
    )


def _join_head_files(
    submissions: DataFrame, commits: DataFrame, entries: DataFrame
) -> DataFrame:
    return join_head_entries(
        submissions.select(*SUBMISSION_KEY, "repo", "origin_repo"),
        commits,
        filter_file_entries(entries),
    )


def filter_origin_repos(df: DataFrame, assignments: DataFrame) -> DataFrame:
    """Keep the rows whose `repo` is a starter repo, and rename that column to `origin_repo`."""
    return bloom_semi_join(
        df.withColumnRenamed("repo", "origin_repo"), assignments, "origin_repo"
    )


def get_starter_hashes(entries: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the distinct `sha` values of each `origin_repo`, across all paths and commits."""
    return (
        filter_origin_repos(entries, assignments)
        .select("origin_repo", "sha")
        .distinct()
    )


def novel_files(
    submissions: DataFrame,
    starter_hashes: DataFrame,
    commits: DataFrame,
    entries: DataFrame,
) -> DataFrame:
    """Return the files at each submission's head whose hash is not in `get_starter_hashes` for its assignment.

    This also excludes renamed and outdated starter files. The login `origin`, if present, keeps all its files.
    """
    starter_hashes = starter_hashes.withColumn("is_student", F.lit(True))
    head_files = _join_head_files(submissions, commits, entries).withColumn(
        "is_student", F.col("login") != ORIGIN
    )
    unmatched_files = lookup_join(
        head_files, starter_hashes, starter_hashes.columns, "left_anti"
    )
    # Include the join keys so that `distinct` can reuse the join's partitioning.
    return (
        unmatched_files.select(*starter_hashes.columns, *FILE_KEY, "n_bytes")
        .distinct()
        .select(*FILE_KEY, "sha", "n_bytes")
    )


def outdated_starter_files(
    submissions: DataFrame,
    assignments: DataFrame,
    commits: DataFrame,
    entries: DataFrame,
) -> DataFrame:
    """Find student files that are unmodified copies of a superseded version of a starter file."""
    origin_commits = (
        filter_origin_repos(commits, assignments)
        .select("origin_repo", "sha", "seq")
        .toDF(*TREE_KEY, "seq")
    )
    versions = (
        bloom_lookup_join(entries, origin_commits, TREE_KEY, spread_by="path")
        .groupBy(F.col("repo").alias("origin_repo"), "path", "sha")
        .agg(F.min("seq").alias("commits_behind"))
    )
    is_current = F.col("commits_behind") == 0
    current = versions.filter(is_current).select(
        "origin_repo", "path", F.col("sha").alias("current_sha")
    )
    superseded = versions.filter(~is_current).join(current, ["origin_repo", "path"])
    return (
        _join_head_files(submissions, commits, entries)
        .join(superseded, ["origin_repo", "path", "sha"])
        .select(
            *FILE_KEY, F.col("sha").alias("held_sha"), "current_sha", "commits_behind"
        )
        .distinct()
    )


def get_content_submitters(novel_files_df: DataFrame) -> DataFrame:
    """Return one row per assignment, content hash and submitting student, ignoring empty files."""
    return (
        novel_files_df.filter(~F.col("n_bytes").eqNullSafe(0))
        .groupBy("assignment_id", "sha", "login")
        .agg(F.count("*").alias("n_files"), F.min("path").alias("first_path"))
    )


def shared_student_files(novel_files_df: DataFrame) -> DataFrame:
    """Find contents submitted by two or more students for the same assignment, with the submitters' logins.

    The logins are collected into one array that grows with the group; `get_content_submitters` returns the same data
    as one row per student.
    """
    return (
        get_content_submitters(novel_files_df)
        .groupBy("assignment_id", "sha")
        .agg(
            F.count("*").alias("n_students"),
            F.sum("n_files").alias("n_files"),
            F.min("first_path").alias("first_path"),
            F.sort_array(F.collect_list("login")).alias("logins"),
        )
        .filter(F.col("n_students") >= 2)
    )


def find_frequent_contents(entries: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return the content hashes that make up at least a `min_support` fraction of all file entries, with their counts.

    A fixed-size frequent items sketch finds a superset, and a second pass counts only those candidates, so the
    full set of distinct hashes is never shuffled.
    """
    shas = filter_file_entries(entries).select("sha")
    # The sketch returns at most 2 / min_support candidates, regardless of table size.
    candidates = shas.freqItems(["sha"], min_support / 2).select(
        F.explode("sha_freqItems").alias("candidate")
    )
    candidate_counts = (
        shas.join(F.broadcast(candidates), F.col("sha") == F.col("candidate"), "left")
        .groupBy(F.col("candidate").alias("sha"))
        .agg(F.count("*").alias("n_entries"))
        .agg(
            F.collect_list(F.struct("sha", "n_entries")).alias("counts"),
            F.sum("n_entries").alias("total"),
        )
    )
    return (
        candidate_counts.select(F.inline("counts"), "total")
        .filter(
            F.isnotnull("sha") & (F.col("n_entries") / F.col("total") >= min_support)
        )
        .drop("total")
    )
