"""Incremental downloads: compare hashes first, then read content only for new or changed files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions.hashes import git_blob_hash
from classmill.functions.paths import extension, join_path
from classmill.functions.text import concat
from classmill.operators.submissions import ORIGIN, SUBMISSION_KEY
from classmill.operators.trees import FILE_KEY, get_head_tree, get_starter_hashes
from classmill.plans.lineage import materialize
from classmill.plans.skew import HotKeys, lookup_join, with_group_totals

# Matches image files by extension.
IMAGE_PATTERN = r"(?i)\.(gif|jpe?g|png)\z"

# `dst` is relative to the assignment folder: `<login>/<path>`, or `<login><extension>` for a flattened file.
STORE_KEY = [*SUBMISSION_KEY, "dst"]
STORE_BUCKET_KEY = ["assignment_id"]


def exclude_images(files: DataFrame) -> DataFrame:
    """Filter out image files."""
    return files.filter(~F.col("path").rlike(IMAGE_PATTERN))


def with_file_destinations(files: DataFrame, flatten: bool = False) -> DataFrame:
    """Add `dst`. With `flatten`, a single-file submission goes directly in the assignment folder, named by login."""
    dst = join_path("login", "path")
    if not flatten:
        return files.withColumn("dst", dst)
    with_counts = with_group_totals(
        materialize(files), SUBMISSION_KEY, n_files=F.count("*")
    )
    flat_dst = F.when(F.col("n_files") == 1, F.concat("login", extension("path")))
    return with_counts.withColumn("dst", F.coalesce(flat_dst, dst)).drop("n_files")


def to_store_rows(files: DataFrame) -> DataFrame:
    """Project files with a `dst` to the store schema. Storing hash and size lets later runs skip reading content."""
    return files.select(
        *FILE_KEY,
        "saved_at",
        "content",
        "dst",
        git_blob_hash("content").alias("sha"),
        F.octet_length("content").cast("bigint").alias("n_bytes"),
    )


def compare_with_store(
    source_files: DataFrame, store: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each source file to the hash and size of the file stored at its `dst`.

    With `how="full"`, stored files with no matching source file are also returned, with a null `sha`.
    """
    stored = store.select(
        *STORE_KEY,
        F.col("sha").alias("stored_sha"),
        F.col("n_bytes").alias("stored_bytes"),
    )
    return source_files.select(*STORE_KEY, "path", "sha").join(stored, STORE_KEY, how)


def _needs_sync() -> Column:
    return F.isnotnull("sha") & ~F.equal_null("sha", "stored_sha")


def plan_sync(comparison: DataFrame) -> DataFrame:
    """Return the source files that are missing from the store (`new`) or differ from the stored copy (`changed`)."""
    reason = F.when(F.isnull("stored_sha"), "new").otherwise("changed")
    return comparison.filter(_needs_sync()).select(
        *FILE_KEY, "dst", "sha", reason.alias("reason")
    )


def sync_status(repos: DataFrame, comparison: DataFrame) -> DataFrame:
    """Return each repo's sync status (`no files`, `no new files` or `updated`) and the paths to download."""
    per_repo = comparison.groupBy(*SUBMISSION_KEY).agg(
        F.count("sha").alias("n_wanted"),
        F.sort_array(F.collect_list(F.when(_needs_sync(), F.col("path")))).alias(
            "due_paths"
        ),
    )
    status = F.when(F.array_size("due_paths") > 0, "updated").when(
        F.col("n_wanted") > 0, "no new files"
    )
    return repos.join(per_repo, SUBMISSION_KEY, "left").select(
        *SUBMISSION_KEY,
        status.otherwise("no files").alias("status"),
        F.zeroifnull("n_wanted").alias("n_wanted"),
        F.coalesce("due_paths", F.array()).alias("due_paths"),
    )


def decode_payloads(blobs: DataFrame) -> DataFrame:
    """Decode base64 payloads into `content` and deduplicate by `sha`."""
    return blobs.select(
        "sha", F.unbase64("content_b64").alias("content")
    ).dropDuplicates(["sha"])


def materialize_files(plan: DataFrame, blobs: DataFrame) -> DataFrame:
    """Build store rows, including content, for the planned files whose payload is available."""
    payloads = decode_payloads(
        blobs.join(plan.select("sha").distinct(), "sha", "left_semi")
    )
    return to_store_rows(
        lookup_join(plan, payloads, ["sha"]).withColumn(
            "saved_at", F.current_timestamp()
        )
    )


def find_missing_payloads(plan: DataFrame, blobs: DataFrame) -> DataFrame:
    """Find the planned files that must be deferred because their payload has not been fetched."""
    return lookup_join(
        plan, blobs.select("sha").distinct(), ["sha"], "left_anti"
    ).select(plan.columns)


def build_store_inventory(comparison: DataFrame, fetched_files: DataFrame) -> DataFrame:
    """List every file in the store after a download as `added`, `updated` or `kept`.

    `comparison` is the full outer comparison from before the download, so unchanged files are not rehashed. `path` is
    relative to the login's folder, so it starts with `../` for a flattened file.
    """
    upserts = fetched_files.select(
        *STORE_KEY, F.col("sha").alias("new_sha"), F.col("n_bytes").alias("new_bytes")
    )
    is_kept = F.isnull("new_sha")
    suffix = F.substr("dst", F.length("login") + 1)
    return (
        comparison.join(upserts, STORE_KEY, "left")
        .filter(~is_kept | F.isnotnull("stored_sha"))
        .select(
            *SUBMISSION_KEY,
            F.when(suffix.startswith("/"), F.substr(suffix, F.lit(2)))
            .otherwise(concat("../", F.col("dst")))
            .alias("path"),
            F.when(is_kept, "kept")
            .when(F.isnull("stored_sha"), "added")
            .otherwise("updated")
            .alias("action"),
            F.coalesce("new_bytes", "stored_bytes").alias("n_bytes"),
            F.coalesce("new_sha", "stored_sha").alias("sha"),
        )
    )


def orphaned_store_files(
    stored_files: DataFrame,
    assignments: DataFrame,
    repos: DataFrame,
    commits: DataFrame,
    entries: DataFrame,
) -> DataFrame:
    """Find the stored files of `assignments` that a download of `repos` would not fetch, with the reason for each.

    HEAD trees are built once, and only for repos that have stored files.
    """
    file_sizes = materialize(
        stored_files.select(
            *FILE_KEY, F.octet_length("content").cast("bigint").alias("n_bytes")
        )
    )
    folders = materialize(
        file_sizes.select(*SUBMISSION_KEY)
        .distinct()
        .join(assignments.select("assignment_id", "origin_repo"), "assignment_id")
        .join(repos.select(*SUBMISSION_KEY, "repo"), SUBMISSION_KEY, "left")
    )
    blob_sha = F.when(F.col("entry_type") == "blob", F.col("sha"))
    head_entries = get_head_tree(
        commits.join(folders.select("repo").distinct(), "repo", "left_semi"), entries
    )
    head_hashes = materialize(
        head_entries.groupBy("repo", "path").agg(F.max(blob_sha).alias("sha"))
    )
    repos_with_tree = head_hashes.select(
        "repo", F.lit(True).alias("has_tree")
    ).distinct()
    starter_hashes = get_starter_hashes(entries, assignments).withColumn(
        "is_starter", F.lit(True)
    )
    reason = (
        F.when(F.isnull("repo"), "not_a_student")
        .when(F.isnull("has_tree"), "no_tree")
        .when(F.isnull("sha"), "deleted")
        .when(F.col("is_starter") & (F.col("login") != ORIGIN), "starter")
    )
    folder_metadata = lookup_join(folders, repos_with_tree, ["repo"], "left")
    with_repos = HotKeys(file_sizes, SUBMISSION_KEY).join(
        file_sizes, folder_metadata, SUBMISSION_KEY, spread_by="path"
    )
    with_hashes = lookup_join(with_repos, head_hashes, ["repo", "path"], "left")
    with_starter_flag = lookup_join(
        with_hashes, starter_hashes, ["origin_repo", "sha"], "left"
    )
    return with_starter_flag.select(
        *FILE_KEY, reason.alias("reason"), "n_bytes"
    ).filter(F.isnotnull("reason"))
