"""Download trees in the standard layout: `<org>-<repo>/<login>/<path>`, with the starter files in one subfolder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.operators.submissions import ORIGIN
from classmill.plans.skew import lookup_join

TREE_KEY = ["folder", "subfolder", "path"]


def get_assignment_folders(assignments: DataFrame) -> DataFrame:
    """Derive a `folder` name from each starter repo. On a name collision, use the smallest `assignment_id`."""
    folder = F.translate("origin_repo", "/", "-").alias("folder")
    return assignments.groupBy(folder).agg(
        F.min("assignment_id").alias("assignment_id")
    )


def resolve_file_paths(
    listing: DataFrame, assignments: DataFrame, baseline: str = ORIGIN
) -> DataFrame:
    """Split each file `name` into segments and add its `assignment_id` and either its store `login` or an `obstacle`.

    `obstacle` is the reason a file has no login and cannot be stored: it is `outside` any subfolder, in an
    `unknown_folder`, or in a subfolder with the `reserved` name `origin` when another subfolder is the baseline.
    """
    segments = F.split("name", "/", len(TREE_KEY))
    files = listing.withColumns(
        {column: F.get(segments, index) for index, column in enumerate(TREE_KEY)}
    )
    is_starter = F.col("subfolder") == baseline
    skip_reason = (
        F.when(F.isnull("path"), "outside")
        .when(F.isnull("assignment_id"), "unknown_folder")
        .when(~is_starter & (F.col("subfolder") == ORIGIN), "reserved")
    )
    login = F.when(
        skip_reason.isNull(), F.when(is_starter, ORIGIN).otherwise(F.col("subfolder"))
    )
    with_assignments = lookup_join(
        files, get_assignment_folders(assignments), ["folder"], "left"
    )
    return with_assignments.withColumns({"login": login, "obstacle": skip_reason})


def classify_files(
    listing: DataFrame, assignments: DataFrame, baseline: str = ORIGIN
) -> DataFrame:
    """Return each file's `name` and `sha` with its path segments, `assignment_id`, store `login` and `status`.

    The status is the `obstacle` from `resolve_file_paths`, if any. Otherwise baseline files are marked `starter`,
    and student files are `new`, `unchanged` or `changed` relative to the baseline.
    """
    files = resolve_file_paths(listing.select("name", "sha"), assignments, baseline)
    is_starter = F.col("subfolder") == baseline
    starter_files = files.filter(is_starter).select(
        "folder", "path", F.col("sha").alias("starter_sha")
    )
    diff_status = (
        F.when(is_starter, "starter")
        .when(F.isnull("starter_sha"), "new")
        .when(F.col("sha") == F.col("starter_sha"), "unchanged")
        .otherwise("changed")
    )
    with_starters = lookup_join(files, starter_files, ["folder", "path"], "left")
    status = F.coalesce("obstacle", diff_status)
    return with_starters.select(
        "name", *TREE_KEY, "assignment_id", "login", status.alias("status"), "sha"
    )
