"""Report and export jobs for the download store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.functions.hashes import git_blob_hash
from classmill.functions.paths import join_path
from classmill.operators import (
    download_trees,
    downloads,
    line_changes,
    notebooks,
    store,
)
from classmill.operators.submissions import ORIGIN
from classmill.operators.trees import FILE_KEY
from classmill.plans.lineage import materialize
from classmill.plans.skew import ensure_parallelism
from classmill.sinks.output import Output
from classmill.sources.folders import read_files, scan_submissions
from classmill.sources.tables import Tables


def scan_download_folders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folders: str | None = None,
) -> DataFrame:
    """Scan an `<assignment id>/<login>/<path>` directory tree into a table of file sizes and hashes.

    If `folders` is not set, the store is first exported in that layout to a directory named `folders`, and the result
    is the manifest of that export.
    """
    if folders is None:
        output = Output(spark, out_dir)
        files = ensure_parallelism(
            Tables(spark, data_dir)["stored_files"], "assignment_id", "login"
        )
        output.write(
            files={
                "folders": files.select(join_path(*FILE_KEY).alias("file"), "content")
            }
        )
        folders = output.path("folders")
    return store.hash_contents(scan_submissions(spark, folders)).drop("digest")


def download_tree_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    root: str | None = None,
    baseline: str = ORIGIN,
) -> DataFrame:
    """Import an `<org>-<repo>/<login>/<path>` directory tree into the `store` table and classify each file.

    The tree is read from `root` (default: `downloads` in the data directory), and the `baseline` subdirectory holds the
    starter files. Only new or changed files are upserted. The `not_stored` table lists files with no resolvable
    destination, including files outside any subdirectory; the latter are excluded from the returned rows.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, out_dir)
    source_files = read_files(
        spark, root or f"{tables.data_dir}/downloads"
    ).withColumnRenamed("modified_at", "saved_at")
    source_files = materialize(source_files.withColumn("sha", git_blob_hash("content")))
    classified = materialize(
        download_trees.classify_files(source_files, tables["assignments"], baseline)
    )
    store_table = output.table("store", downloads.STORE_KEY)
    # The destination can be derived from the file name, which avoids shuffling file contents in a join with `classified`.
    resolved = download_trees.resolve_file_paths(
        source_files, tables["assignments"], baseline
    )
    updates = downloads.with_file_destinations(resolved.filter(F.isnotnull("login")))
    if store_table.version is not None:
        changed_names = updates.join(
            store_table.read(), [*downloads.STORE_KEY, "sha"], "left_anti"
        ).select("name")
        updates = updates.join(materialize(changed_names), "name", "left_semi")
    store_table.upsert(downloads.to_store_rows(updates))
    output.table("not_stored").replace(
        classified.filter(F.isnull("login")).select(
            "name", F.col("status").alias("reason")
        )
    )
    return classified.filter(F.isnotnull("path")).drop("name")


def starter_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines each student added and removed relative to the starter files, to show where they worked."""
    return line_changes.diff_against_starter(
        ensure_parallelism(Tables(spark, data_dir)["stored_files"])
    )


def natural_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each assignment's file names in natural sort order, with day2 before day10."""
    return store.rank_paths_naturally(Tables(spark, data_dir)["stored_files"])


def identical_starter_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored student files that are unchanged starter files."""
    return store.find_unchanged_starter_files(Tables(spark, data_dir)["stored_files"])


def store_duplicate_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the storage that linking duplicate files would save in each assignment's directory."""
    return store.compute_dedupe_savings(Tables(spark, data_dir)["stored_files"])


def collate_notebook_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    suffix: str = notebooks.SUFFIX,
) -> DataFrame:
    """Export the students' modified copies of each starter notebook to one directory per notebook, under `collated`."""
    files = Tables(spark, data_dir)["stored_files"]
    Output(spark, out_dir).write(
        files={"collated": store.build_collated_copies(files, suffix)}
    )
    return store.collate_files(files, suffix)
