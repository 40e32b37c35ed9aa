"""Versioned Parquet result tables with atomic commits.

Each write goes to a new version folder under the table path and is committed once Spark writes its `_SUCCESS` marker.
A folder holds either a full snapshot or a delta of changed rows. Nothing is overwritten or removed, so readers are
isolated from writes and the cost of an upsert depends only on its changes. Concurrent writers are not supported.
"""

import math
import re
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from classmill import storage
from classmill.plans.buckets import BUCKET, get_bucket_folders, make_bucketed_writer
from classmill.plans.lineage import materialize
from classmill.plans.skew import get_last_per_key, lookup_join

VERSION_FOLDER = re.compile(r"(\d+)-(?:full|last(\d+))-\w+")
# Tiered compaction: deltas are also merged into one folder every 16 versions, every 256, and so on. Reads therefore
# open few folders however long a stream has run, and each row is rewritten only a few times.
MERGE_EVERY = 16
DELETED = "_deleted"
# Marks folders whose version the writer set explicitly, to match a streaming batch or another table's version.
STEP_MARK = "step"


class VersionFolder(NamedTuple):
    """A committed write containing the changes from the last `span` versions up to `version`."""

    version: int
    span: float
    path: str

    @property
    def is_full(self) -> bool:
        """Whether the folder is a full snapshot of the table."""
        return self.span == math.inf

    @property
    def is_step(self) -> bool:
        """Whether the writer set the version explicitly."""
        return self.path.rpartition("-")[2].startswith(STEP_MARK)


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    return changes.filter(~F.col(DELETED)).drop(DELETED)


def _filter_by_keys(rows: DataFrame, matching: DataFrame | None) -> DataFrame:
    return (
        rows
        if matching is None
        else lookup_join(rows, matching, matching.columns, "left_semi").select(
            rows.columns
        )
    )


class VersionedTable:
    """A versioned result table stored at `path`.

    Rows in later versions replace those with the same `key`; without a key they are appended. `base` provides the
    initial contents, and deltas are applied on top of it until a full snapshot exists. Reads that filter on the
    `bucket_by` columns scan only the matching buckets. If there is a key, `bucket_by` must be a subset of it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        base: DataFrame | None = None,
        bucket_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path)
        self.key = list(key)
        self.base = base
        self.bucket_by = list(bucket_by)
        self._schema: StructType | None = None if base is None else base.schema

    @property
    def version(self) -> int | None:
        """The latest committed version, or None if there is none."""
        return next((folder.version for folder in self._folders()), None)

    def read(
        self, before: float = math.inf, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state just before version `before` was written.

        If `matching` is given, rows are semi-joined with it on all its columns. This filter runs before deltas
        are applied, which keeps the rest of a large base out of subsequent joins.
        """
        folders = list(self._folders(before=before))
        can_prune = (
            folders
            and self.bucket_by
            and matching is not None
            and {*self.bucket_by} <= {*matching.columns}
        )
        buckets = get_bucket_folders(matching, self.bucket_by) if can_prune else None
        snapshot = (
            self._scan(folders.pop(), buckets=buckets)
            if folders and folders[-1].is_full
            else self.base
        )
        if not folders:
            if snapshot is None:
                raise FileNotFoundError(f"No table has been written at {self.path}")
            return _filter_by_keys(snapshot, matching)
        changes = self._net_changes(folders, buckets)
        upserted = _filter_by_keys(_drop_tombstones(changes), matching)
        if snapshot is None:
            return upserted
        snapshot = _filter_by_keys(snapshot, matching)
        return upserted.unionByName(
            snapshot.join(changes, self.key, "left_anti") if self.key else snapshot
        )

    def written_since(self, version: int) -> DataFrame:
        """Return the rows written after `version` that are still in the table."""
        folders = list(self._folders(after=version))
        if not folders:
            return self.read().limit(0)
        return (
            self.read()
            if folders[-1].is_full
            else _drop_tombstones(self._net_changes(folders))
        )

    def groups_changed_since(self, version: int, group: Sequence[str]) -> DataFrame:
        """Return all written rows whose `group` columns match a row upserted after `version`."""
        changed = self.written_since(version)
        if not any(self._folders(before=version + 1)):
            return changed
        return self.read(matching=changed.select(*group).distinct())

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Replace the table's contents with `rows` and return a scan of the table. See `upsert` for `version`."""
        self._schema, marker = rows.schema, self._mark(version)
        if (version := self._unwritten(version)) is not None:
            self._write(rows, "full", version, marker)
        return self.read()

    def compact(self) -> None:
        """Compact the table into a full snapshot, keeping the current version so that its writer is unaffected.

        Subsequent reads skip earlier folders. They also stop reading `base`, whose rows are copied into the snapshot.
        """
        latest = next(self._folders(), None)
        if latest is not None and not latest.is_full:
            self._write(self.read(), "full", latest.version, STEP_MARK * latest.is_step)

    def upsert(
        self,
        rows: DataFrame,
        deleted: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Atomically upsert `rows` and delete the rows whose keys are in `deleted`.

        Keys must be unique across both inputs. An already committed `version` is skipped, so callers that assign
        their own versions, such as streams, can replay writes idempotently after a restart.
        """
        self._schema, marker = self._schema or rows.schema, self._mark(version)
        if (version := self._unwritten(version)) is None:
            return
        changes = rows.withColumn(DELETED, F.lit(False))
        if deleted is not None:
            tombstones = deleted.select(*self.key, F.lit(True).alias(DELETED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(changes, "last1", version, marker)
        span = MERGE_EVERY
        while span <= version and version % span == 0:
            recent_folders = list(self._folders(after=version - span))
            if recent_folders[-1].is_full:
                break
            self._write(
                self._net_changes(recent_folders), f"last{span}", version, marker
            )
            span *= MERGE_EVERY

    def replace_groups(
        self, groups: DataFrame, rows: DataFrame, version: int | None = None
    ) -> None:
        """Upsert `rows` and delete any other written rows that match a row of `groups` on all its columns."""
        stale_rows = None
        if self.version is not None:
            rows = materialize(rows)
            stale_rows = self.read(matching=groups.distinct()).join(
                rows, self.key, "left_anti"
            )
        self.upsert(rows, stale_rows, version)

    def _mark(self, version: int | None) -> str:
        """Return the folder marker for a write, rejecting auto-numbered writes to an explicitly versioned table.

        Such a write would take the job's next version number, causing the job to skip that batch permanently.
        """
        if (
            version is None
            and (latest := next(self._folders(), None))
            and latest.is_step
        ):
            raise ValueError(
                f"A job numbers the versions of {self.path} itself; use compact() to merge them"
            )
        return STEP_MARK * (version is not None)

    def _unwritten(self, version: int | None) -> int | None:
        """Return the version to write (the next one by default), or None if the table has already reached it."""
        current_version = self.version
        if version is None:
            return (current_version or 0) + 1
        return version if current_version is None or version > current_version else None

    def _write(self, rows: DataFrame, kind: str, version: int, marker: str) -> None:
        writer = (
            make_bucketed_writer(rows, self.bucket_by) if self.bucket_by else rows.write
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            path := f"{self.path}/{version:010d}-{kind}-{marker}{uuid.uuid4().hex[:8]}"
        )
        if self.bucket_by and not self._buckets_in(path):
            # An empty bucketed write produces no data files, so add an empty one for schema inference.
            self.spark.createDataFrame([], rows.schema).limit(0).write.mode(
                "append"
            ).parquet(path)

    def _folders(
        self, after: float = -1, before: float = math.inf
    ) -> Iterator[VersionFolder]:
        """Yield the fewest committed folders that cover the versions strictly between `after` and `before`.

        Folders are yielded newest first, ending at a full snapshot if there is one.
        """
        matches = filter(
            None,
            map(VERSION_FOLDER.fullmatch, storage.list_names(self.spark, self.path)),
        )
        folders = (
            VersionFolder(int(m[1]), float(m[2] or math.inf), f"{self.path}/{m[0]}")
            for m in matches
        )
        for folder in sorted(folders, reverse=True):
            in_range = after < folder.version < before and (
                folder.is_full or folder.version - folder.span >= after
            )
            if in_range and storage.is_file(self.spark, f"{folder.path}/_SUCCESS"):
                yield folder
                before = folder.version - folder.span + 1

    def _buckets_in(self, path: str) -> set[str]:
        return {
            name
            for name in storage.list_names(self.spark, path)
            if name.startswith(f"{BUCKET}=")
        }

    def _scan(
        self, *folders: VersionFolder, buckets: set[str] | None = None
    ) -> DataFrame:
        reader = self.spark.read.option("recursiveFileLookup", "true")
        paths = []
        self._schema = (
            self._schema or reader.parquet(folders[0].path).drop(DELETED).schema
        )
        for folder in folders:
            stored_buckets = buckets is not None and self._buckets_in(folder.path)
            paths += (
                [f"{folder.path}/{name}" for name in stored_buckets & buckets]
                if stored_buckets
                else [folder.path]
            )
        schema = StructType(list(self._schema.fields))
        return reader.schema(
            schema if folders[0].is_full else schema.add(DELETED, "boolean")
        ).parquet(*paths)

    def _net_changes(
        self, folders: list[VersionFolder], buckets: set[str] | None = None
    ) -> DataFrame:
        if not self.key or len(folders) == 1:
            return self._scan(*folders, buckets=buckets)
        scans = (
            self._scan(delta, buckets=buckets).withColumn(
                "_version", F.lit(delta.version)
            )
            for delta in folders
        )
        changes = reduce(DataFrame.unionByName, scans)
        return (
            get_last_per_key(changes, self.key, ["_version"])
            .select(changes.columns)
            .drop("_version")
        )
