"""Output folder management for a single job."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from classmill.plans.lineage import run_concurrently, make_scratch_path
from classmill.sinks.files import write_documents, write_files
from classmill.sinks.tables import VersionedTable


class Output:
    """A job's output folder. Without `out_dir`, defaults to a new folder in the session's shared scratch space."""

    def __init__(self, spark: SparkSession, out_dir: str | None):
        self.spark = spark
        self.root = (
            str(out_dir).rstrip("/") if out_dir else make_scratch_path(spark, "output")
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        key: Sequence[str] = (),
        base: DataFrame | None = None,
        bucket_by: Sequence[str] = (),
    ) -> VersionedTable:
        """Return the named result table."""
        return VersionedTable(self.spark, self.path(name), key, base, bucket_by)

    def write(
        self,
        tables: Mapping[str, DataFrame] | None = None,
        documents: Mapping[str, DataFrame] | None = None,
        files: Mapping[str, DataFrame] | None = None,
    ) -> dict[str, DataFrame]:
        """Write tables, document fragments and whole files concurrently, each under its output name.

        Returns a scan of every table written. Files whose names had to be sanitized are listed in the
        `renamed_<name>` table.
        """
        tables, documents, files = tables or {}, documents or {}, files or {}
        results = run_concurrently(
            self.spark,
            *(partial(self.table(name).replace, df) for name, df in tables.items()),
            *(
                partial(write_documents, df, self.path(name))
                for name, df in documents.items()
            ),
            *(partial(write_files, df, self.path(name)) for name, df in files.items()),
        )
        rename_reports = list(zip([*documents, *files], results[len(tables) :]))
        for name in {*documents, *files}:
            if renamed := [
                df
                for output_name, df in rename_reports
                if output_name == name and df is not None
            ]:
                self.table(f"renamed_{name}").replace(reduce(DataFrame.union, renamed))
        return dict(zip(tables, results))
