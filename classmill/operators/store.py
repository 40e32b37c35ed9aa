"""Reports on the download store. File contents are hashed during the scan, so they are never shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions.hashes import digest, git_blob_hash
from classmill.functions.paths import join_path, natural_sort_key
from classmill.functions.text import concat
from classmill.operators.submissions import ORIGIN, SUBMISSION_KEY
from classmill.operators.trees import FILE_KEY
from classmill.plans.lineage import materialize
from classmill.plans.ranking import with_row_number
from classmill.plans.skew import lookup_join, ensure_parallelism

PATH_KEY = ["assignment_id", "path"]


def hash_contents(files: DataFrame) -> DataFrame:
    """Replace each file's content with its size and hashes. Hashes that are unused downstream are not computed."""
    return files.select(
        *FILE_KEY,
        (F.col("login") == ORIGIN).alias("is_origin"),
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        git_blob_hash("content").alias("git_sha"),
        F.md5("content").alias("md5"),
        digest("content").alias("digest"),
    )


def _get_starter_digests(hashed_files: DataFrame) -> DataFrame:
    return hashed_files.filter("is_origin").select(
        *PATH_KEY, F.col("digest").alias("starter_digest")
    )


def _flag_identical(hashed_files: DataFrame) -> DataFrame:
    is_identical = ~F.col("is_origin") & F.equal_null("digest", "starter_digest")
    return hashed_files.join(
        _get_starter_digests(hashed_files), PATH_KEY, "left"
    ).withColumn("is_identical", is_identical)


def find_unchanged_starter_files(files: DataFrame) -> DataFrame:
    """Return the student files that are byte-identical to the starter file at the same path."""
    return (
        _flag_identical(hash_contents(files))
        .filter("is_identical")
        .select(*FILE_KEY, "n_bytes", "md5")
    )


def compute_dedupe_savings(files: DataFrame) -> DataFrame:
    """Compute total bytes, bytes after deduplication, and bytes in unchanged starter files for each assignment."""
    return (
        _flag_identical(hash_contents(files))
        .groupBy("assignment_id", "digest", "n_bytes")
        .agg(
            F.count("*").alias("n_copies"),
            F.count_if("is_identical").alias("n_identical"),
        )
        .groupBy("assignment_id")
        .agg(
            F.sum("n_copies").alias("n_files"),
            F.sum(F.col("n_copies") * F.col("n_bytes")).alias("total_bytes"),
            F.count("*").alias("n_contents"),
            F.sum("n_bytes").alias("distinct_bytes"),
            F.sum(F.col("n_identical") * F.col("n_bytes")).alias("starter_bytes"),
        )
    )


def rank_paths_naturally(files: DataFrame, rank_col: str = "path_no") -> DataFrame:
    """Rank each assignment's distinct paths in natural sort order and count the rows per path."""
    paths = (
        files.groupBy(*PATH_KEY)
        .agg(F.count("*").alias("n_copies"))
        .withColumn("key", natural_sort_key("path"))
    )
    return with_row_number(paths, ["assignment_id"], ["key", "path"], rank_col).select(
        *PATH_KEY, rank_col, "n_copies"
    )


def _collated_path(suffix: str) -> Column:
    return concat(
        join_path(F.left("path", F.length("path") - len(suffix)), "login"), suffix
    )


def collate_files(files: DataFrame, suffix: str) -> DataFrame:
    """Classify each student's version of each starter file ending in `suffix` as `missing`, `unchanged` or `copy`.

    For files to copy, the destination `dst` is `<path without suffix>/<login><suffix>`.
    """
    hashed_files = hash_contents(files.filter(F.col("path").endswith(suffix)))
    students = files.filter(F.col("login") != ORIGIN).select(*SUBMISSION_KEY).distinct()
    expected_files = lookup_join(
        students, _get_starter_digests(hashed_files), ["assignment_id"]
    )
    is_changed = F.col("digest") != F.col("starter_digest")
    return expected_files.join(hashed_files, FILE_KEY, "left").select(
        *PATH_KEY,
        "login",
        F.when(is_changed, "copy")
        .when(F.isnull("digest"), "missing")
        .otherwise("unchanged")
        .alias("status"),
        F.when(is_changed, _collated_path(suffix)).alias("dst"),
        F.when(is_changed, F.col("n_bytes")).alias("n_bytes"),
    )


def build_collated_copies(files: DataFrame, suffix: str) -> DataFrame:
    """Return the output `file` and `content` of every file that `collate_files` marks as `copy`.

    Joins against the starter digests instead of the much larger `collate_files` result to avoid shuffling contents.
    """
    candidates = files.filter(F.col("path").endswith(suffix))
    starter_digests = materialize(_get_starter_digests(hash_contents(candidates)))
    copies = ensure_parallelism(candidates).join(starter_digests, PATH_KEY)
    output_path = join_path("assignment_id", _collated_path(suffix)).alias("file")
    return copies.filter(digest("content") != F.col("starter_digest")).select(
        output_path, "content"
    )
