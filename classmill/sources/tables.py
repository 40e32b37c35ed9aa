"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from classmill import storage
from classmill.session import apply_defaults

SCHEMAS = {
    "assignments": """
        assignment_id bigint, org string, origin_repo string, mode string, deadline timestamp, time_zone string,
        instructors array<string>, dropped array<string>, excluded_emails array<string>""",
    "team_members": "org string, team string, login string",
    "repos": "repo string, name string, owner_login string, owner_name string, fork_of string, created_at timestamp",
    "repo_commits": """
        repo string, seq int, sha string, author_login string, author_name string, author_email string,
        authored_at timestamp, committed_at timestamp, pushed_at timestamp,
        parents array<string>, files array<string>""",
    "tree_entries": "repo string, commit_sha string, path string, entry_type string, sha string, n_bytes bigint",
    "git_blobs": "sha string, content_b64 string",
    "stored_files": "assignment_id bigint, login string, path string, saved_at timestamp, content binary",
    "listing_pages": "listing_id bigint, org string, fetched_at timestamp, body string",
    "course_files": "file_id bigint, org string, kind string, file_name string, saved_at timestamp, content string",
    "survey_exports": "survey_id bigint, org string, file_name string, exported_at timestamp, content binary",
    "enrollment_pages": "page_id bigint, org string, saved_at timestamp, html string",
    "media_files": "page_id bigint, folder string, path string, content binary",
}


class Tables:
    """Reader for input tables stored at `<data_dir>/<name>.parquet`, each a single Parquet file or a directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = apply_defaults(spark)
        self.data_dir = str(data_dir).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's existing and newly added files as a streaming DataFrame."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default Spark ignores a new file whose modification time is a week behind the newest one seen.
        reader = reader.option("maxFileAge", "36500d")
        path = f"{self.data_dir}/{name}.parquet"
        if storage.is_file(self.spark, path):
            # The file stream source requires a directory or a glob, so match the single file with a glob.
            path = f"{self.data_dir}/{{{name}.parquet}}"
        return reader.parquet(path)
