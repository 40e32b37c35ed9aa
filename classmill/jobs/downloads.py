"""Jobs that discover student repos and download their files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from classmill.coursework import Coursework
from classmill.functions.paths import join_path
from classmill.operators import downloads, submissions, trees
from classmill.plans.bloom import build_bloom_filter, apply_bloom_filter
from classmill.plans.lineage import materialize, run_concurrently
from classmill.plans.skew import is_small
from classmill.sinks.output import Output
from classmill.sinks.tables import VersionedTable


def student_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each assignment's student repos among forks and prefixed repos, excluding staff repos."""
    return Coursework(spark, data_dir).submissions.select(
        "assignment_id", "login", "repo", "display_name"
    )


def select_submissions(
    spark: SparkSession, data_dir: str, *, match: str = "a", limit: int = 10
) -> DataFrame:
    """Select repos for a trial download or clone: the starter repo and the first students whose login contains `match`.

    An empty `match` disables the login filter, and a `limit` of 0 means no limit.
    """
    data = Coursework(spark, data_dir)
    selected = data.with_origins(
        submissions.select_submissions(data.submissions, match, limit)
    )
    return selected.fillna({"pick_no": 0}).select(
        "assignment_id", "pick_no", "login", "repo", "folder"
    )


def head_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files, folders and submodules in each repo at its latest commit."""
    data = Coursework(spark, data_dir)
    return trees.get_head_tree(data["repo_commits"], data["tree_entries"]).distinct()


def novel_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List student-authored files, excluding starter files even if renamed or outdated."""
    data = Coursework(spark, data_dir)
    return data.novel_files(data.submissions)


def outdated_starter_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students with an unmodified copy of a starter file that has since been revised."""
    data = Coursework(spark, data_dir)
    return trees.outdated_starter_files(
        data.submissions, data.assignments, data["repo_commits"], data["tree_entries"]
    )


def shared_student_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag identical student-authored files submitted by multiple students for the same assignment."""
    return trees.shared_student_files(novel_files(spark, data_dir))


def approx_common_contents(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent file contents across all repos, so boilerplate can be fetched once or skipped."""
    return trees.find_frequent_contents(
        Coursework(spark, data_dir)["tree_entries"], min_share
    )


def _diff_against_store(
    data: Coursework,
    repos: DataFrame,
    store: DataFrame,
    flatten: bool = False,
    ignore_images: bool = False,
    how: str = "left",
) -> DataFrame:
    source_files = data.novel_files(repos)
    if ignore_images:
        source_files = downloads.exclude_images(source_files)
    return downloads.compare_with_store(
        downloads.with_file_destinations(source_files, flatten), store, how
    )


def sync_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each repo's sync status: no files, up to date, or the paths a download would update."""
    data = Coursework(spark, data_dir)
    repos = data.with_origins(data.submissions)
    return downloads.sync_status(repos, _diff_against_store(data, repos, data.store))


def download_flat_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a download that skips images and flattens single-file repos, without modifying the store."""
    data = Coursework(spark, data_dir)
    repos = data.with_origins(data.submissions)
    return downloads.plan_sync(
        _diff_against_store(data, repos, data.store, flatten=True, ignore_images=True)
    )


def orphaned_store_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored files that a fresh download would no longer fetch. The store never deletes files."""
    data = Coursework(spark, data_dir)
    repos = data.with_origins(data.submissions)
    assignments = submissions.filter_known_origins(data.assignments, data["repos"])
    return downloads.orphaned_store_files(
        data["stored_files"],
        assignments,
        repos,
        data["repo_commits"],
        data["tree_entries"],
    )


def open_output_store(data: Coursework, output: Output) -> VersionedTable:
    """Open the output folder's store: the input `stored_files` overlaid with the files downloaded there.

    The table is bucketed so that a single-assignment run scans only a few folders. Downloads of only a few
    megabytes are not bucketed, to avoid creating many small files.
    """
    bucket_by = [] if is_small(data["git_blobs"]) else downloads.STORE_BUCKET_KEY
    return output.table("store", downloads.STORE_KEY, data.store, bucket_by)


def _load_cached_hashes(given: DataFrame, output: Output) -> DataFrame:
    """Return the input store without `content`, which is read only for files not yet cached in `given_hashes`."""
    hash_cache = output.table("given_hashes", trees.FILE_KEY)
    hashes = given.drop("content")
    if hash_cache.version is None:
        hash_cache.upsert(hashes)
        return hash_cache.read()
    file_versions = given.select(*trees.FILE_KEY, "saved_at")
    uncached = materialize(
        file_versions.join(
            hash_cache.read(), file_versions.columns, "left_anti"
        ).select(trees.FILE_KEY)
    )
    if not uncached.isEmpty():
        # The Bloom filter avoids shuffling content. False positives are harmless: they recompute the same hash.
        hash_cache.upsert(
            apply_bloom_filter(
                hashes, build_bloom_filter(uncached, trees.FILE_KEY), trees.FILE_KEY
            )
        )
    return hash_cache.read(matching=file_versions.select(trees.FILE_KEY))


def download_changed_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    origin_repo: str | None = None,
    match: str = "",
    limit: int = 0,
    flatten: bool = False,
    ignore_images: bool = False,
    dry_run: bool = False,
    as_folders: bool = False,
) -> DataFrame:
    """Incrementally sync starter files and student-authored files to the download store.

    Upserts new and changed files into the `store` table and returns every stored file with its sync outcome. Also
    writes the `status`, `waiting_for_payload` and `unknown_origins` tables. A `dry_run` writes only those three
    tables and returns the pending files. `as_folders` also saves the fetched files under `folders`.

    `origin_repo`, `match` and `limit` restrict both processing and results to the selected repos. Each input file is
    hashed once per `saved_at`, and the hash is cached in the `given_hashes` table.
    """
    data = Coursework(spark, data_dir, origin_repo)
    output = Output(spark, out_dir)
    store = open_output_store(data, output)
    selected = submissions.filter_by_login(data.submissions, match)
    repos = data.with_origins(
        submissions.select_submissions(selected, limit=limit) if limit else selected
    )
    if origin_repo or match or limit:
        repos = materialize(repos)
        scope = repos.select(submissions.SUBMISSION_KEY)
        base_hashes = _load_cached_hashes(
            data.store.filter(data.in_scope).join(scope, scope.columns, "left_semi"),
            output,
        )
    else:
        repos, base_hashes = run_concurrently(
            spark,
            partial(materialize, repos),
            partial(_load_cached_hashes, data.store, output),
        )
        scope = None
    stored = output.table(
        "store", downloads.STORE_KEY, base_hashes, downloads.STORE_BUCKET_KEY
    ).read(matching=scope)
    diff = materialize(
        _diff_against_store(data, repos, stored, flatten, ignore_images, how="full")
    )
    plan = downloads.plan_sync(diff)
    reports = {
        "status": downloads.sync_status(repos, diff),
        "waiting_for_payload": downloads.find_missing_payloads(plan, data["git_blobs"]),
        "unknown_origins": submissions.unknown_origins(data.assignments, data["repos"]),
    }
    if dry_run:
        output.write(tables=reports)
        return plan

    fetched = downloads.materialize_files(plan, data["git_blobs"])
    if as_folders:
        # Write before the upsert: afterwards these files are no longer pending, so a restart would skip them.
        output.write(
            files={
                "folders": fetched.select(
                    join_path("assignment_id", "dst").alias("file"), "content"
                )
            }
        )
    previous_version = store.version or 0
    run_concurrently(
        spark, partial(store.upsert, fetched), partial(output.write, tables=reports)
    )
    return downloads.build_store_inventory(diff, store.written_since(previous_version))
