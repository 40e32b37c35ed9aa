"""Distributed writers for explicitly named files.

Spark's built-in writers generate their own file names. These writers take each name from the row instead. Files are
staged and then renamed, so a retried task or job replaces a file in one step and a failed task never leaves a
partial file. On a mounted file system, a new folder is renamed together with all its files.
Existing files that no row refers to are left untouched.

Names that are invalid on file systems are sanitized. The writers return the affected files as a DataFrame with `file`
and `written_as` columns, or None if there are none.
"""

import hashlib
import os
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StringType

from classmill import storage
from classmill.functions.columns import ColumnOrName, as_column
from classmill.plans.lineage import materialize, materialize_with_metrics
from classmill.storage import get_arrow_filesystem

MAX_NAME_BYTES = 255
SPECIAL_SEGMENTS = frozenset(["", ".", ".."])
COPY_BUFFER_BYTES = 8 << 20
WRITE_FLAGS = os.O_WRONLY | os.O_CREAT | os.O_TRUNC | getattr(os, "O_BINARY", 0)
# Size of each task's cache of folders it has already created.
FOLDER_CACHE_SIZE = 4096
RENAMED_SCHEMA = "file string, written_as string"
# A null `part` marks a document that was already published under a sanitized name.
PART_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "part": pa.struct({"number": pa.int32(), "name": pa.string()}),
    }
)

Batches = Iterator[pa.RecordBatch]


class _Destination(NamedTuple):
    root: str
    staging: str


@contextmanager
def _staged_destination(spark: SparkSession, root: str) -> Iterator[_Destination]:
    staging = storage.ManagedFolder(spark, root, "_staging")
    try:
        yield _Destination(
            storage.qualify_path(spark, root), storage.qualify_path(spark, staging.uri)
        )
    finally:
        staging.remove()


class _TaskWriter:
    """Stages files and publishes them to a destination for a single task."""

    def __init__(self, destination: _Destination):
        self.system, self.root = get_arrow_filesystem(destination.root)
        self.shared = get_arrow_filesystem(destination.staging)[1]
        self.staging = f"{self.shared}/{uuid.uuid4().hex}"
        self.system.create_dir(self.staging)
        self.last_folder = None
        self._make_folder = lru_cache(FOLDER_CACHE_SIZE)(_make_local_folder)

    def stage(self, chunks: Iterable[bytes]) -> str:
        staged_path = f"{self.staging}/{uuid.uuid4().hex}"
        with self.system.open_output_stream(staged_path, compression=None) as sink:
            for chunk in chunks:
                sink.write(chunk)
        return staged_path

    def share(self, staged_path: str) -> str:
        """Move a staged file to the staging folder shared by all tasks and return its name there."""
        self.system.move(
            staged_path, f"{self.shared}/{posixpath.basename(staged_path)}"
        )
        return posixpath.basename(staged_path)

    def publish_parts(self, parts: list[str], name: str) -> None:
        """Publish shared parts as one file. A single part is just renamed, unless an earlier attempt already did so."""
        paths = [f"{self.shared}/{part}" for part in parts]
        if len(paths) > 1:
            self.publish(self._joined(paths), name)
        elif self.system.get_file_info(paths[0]).is_file:
            self.publish(paths[0], name)

    def _joined(self, paths: list[str]) -> str:
        if isinstance(self.system, fs.LocalFileSystem) and hasattr(
            os, "copy_file_range"
        ):
            with suppress(OSError):
                return _splice(paths, self.stage([]))
        return self.stage(chunk for path in paths for chunk in self._read(path))

    def _read(self, path: str) -> Iterator[bytes]:
        with self.system.open_input_stream(path, compression=None) as source:
            while chunk := source.read(COPY_BUFFER_BYTES):
                yield chunk

    def publish(self, staged_path: str, name: str) -> None:
        target_path = f"{self.root}/{contained_path(name)}"
        if posixpath.dirname(target_path) != self.last_folder:
            self.last_folder = posixpath.dirname(target_path)
            self.system.create_dir(self.last_folder)
        try:
            self.system.move(staged_path, target_path)
        except FileNotFoundError:
            # Retry: another task may have replaced the target folder with its own while it was still empty.
            self.system.move(staged_path, target_path)

    def put(self, content: bytes | pa.Buffer, name: str) -> None:
        """Write a complete file. Publishing may be deferred until `flush`."""
        if not isinstance(self.system, fs.LocalFileSystem):
            self.publish(self.stage([content]), name)
            return
        staged_path = f"{self.staging}/{contained_path(name)}"
        self._make_folder(staged_path.rpartition("/")[0])
        _write_local(staged_path, content)

    def flush(self) -> None:
        """Publish the files staged by `put` and remove this task's staging folder."""
        if isinstance(self.system, fs.LocalFileSystem):
            _move_folder_contents(self.staging, self.root)
            self.system.delete_dir(self.staging)


def _make_local_folder(path: str) -> None:
    """Create a folder and its parents. Unlike `os.makedirs`, this takes one system call if the parent exists."""
    with suppress(FileExistsError):
        try:
            os.mkdir(path)
        except FileNotFoundError:
            _make_local_folder(posixpath.dirname(path))
            os.mkdir(path)


def _write_local(path: str, content: bytes | pa.Buffer) -> None:
    """Write a file to a mounted file system. For small files, a file object would cost more than the write itself."""
    fd = os.open(path, WRITE_FLAGS, 0o666)
    bytes_written = 0
    try:
        while bytes_written < len(content):
            bytes_written += os.write(fd, content[bytes_written:])
    finally:
        os.close(fd)


def _move_folder_contents(source_dir: str, target_dir: str) -> None:
    """Move a folder's contents into another folder with as few renames as possible.

    Linux serializes cross-directory renames within a file system, so one rename per file causes task contention.
    """
    for entry in list(os.scandir(source_dir)):
        target_path = f"{target_dir}/{entry.name}"
        if not entry.is_dir():
            os.replace(entry.path, target_path)
        elif os.path.isdir(target_path) or not _try_rename_folder(
            entry.path, target_path
        ):
            _move_folder_contents(entry.path, target_path)


def _try_rename_folder(source_dir: str, target_dir: str) -> bool:
    """Rename a folder, returning False if another task created the target first."""
    try:
        os.rename(source_dir, target_dir)
    except OSError:
        if not os.path.isdir(target_dir):
            raise
        return False
    return True


def _splice(parts: list[str], target: str) -> str:
    """Concatenate parts with `copy_file_range`. XFS and Btrfs can share blocks, and NFS copies server-side."""
    with open(target, "wb", buffering=0) as sink:
        for part in parts:
            with open(part, "rb", buffering=0) as source:
                while os.copy_file_range(source.fileno(), sink.fileno(), 1 << 30):
                    pass
    if os.path.getsize(target) != sum(map(os.path.getsize, parts)):
        raise OSError(f"The file system appended only some of the bytes to {target}")
    return target


def contained_path(name: str) -> str:
    """Sanitize a name into a valid relative path that cannot escape its root. Ordinary paths are unchanged."""
    segments = name.split("/")
    if (
        SPECIAL_SEGMENTS.isdisjoint(segments)
        and "\0" not in name
        and len(name.encode()) <= MAX_NAME_BYTES
    ):
        return name
    return "/".join(_sanitize_segment(segment) for segment in segments if segment)


def _sanitize_segment(segment: str) -> str:
    if segment in (".", ".."):
        return segment.replace(".", "%2E")
    encoded = segment.replace("\0", "%00").encode()
    if len(encoded) > MAX_NAME_BYTES:
        encoded = b"~".join(
            [
                encoded[:160],
                hashlib.sha256(encoded).hexdigest()[:32].encode(),
                encoded[-40:],
            ]
        )
    return encoded.decode(errors="ignore")


@F.arrow_udf(StringType())
def _sanitize_paths(names: pa.Array) -> pa.Array:
    sanitized = pa.array(map(contained_path, names.drop_null().to_pylist()), names.type)
    return pc.replace_with_mask(names, names.is_valid(), sanitized)


def sanitize_file_name(name: ColumnOrName) -> Column:
    """Return the name a file is written under. Only names that may need sanitizing are passed to the Python UDF."""
    name = as_column(name)
    may_be_invalid = name.rlike(r"\x00|(\A|/)\.{0,2}(/|\z)") | (
        F.octet_length(name) > MAX_NAME_BYTES
    )
    return F.coalesce(_sanitize_paths(F.when(may_be_invalid, name)), name)


def _find_renamed_files(names: pa.Array) -> pa.RecordBatch:
    written_as = pa.array(map(contained_path, names.to_pylist()), names.type)
    return pa.record_batch({"file": names, "written_as": written_as}).filter(
        pc.not_equal(names, written_as)
    )


def _run(renamed: DataFrame) -> DataFrame | None:
    materialized, metrics = materialize_with_metrics(renamed, n_renamed=F.count("*"))
    return materialized if metrics["n_renamed"] else None


def write_files(files: DataFrame, root: str) -> DataFrame | None:
    """Write each row's binary `content` to `<root>/<file>`. Values of `file` must be unique."""
    with _staged_destination(files.sparkSession, root) as destination:

        def write_partition(batches: Batches) -> Batches:
            writer = _TaskWriter(destination)
            for batch in batches:
                for name, content in zip(batch["file"].to_pylist(), batch["content"]):
                    writer.put(content.as_py(), name)
                yield _find_renamed_files(batch["file"])
            writer.flush()

        return _run(
            files.select("file", "content").mapInArrow(write_partition, RENAMED_SCHEMA)
        )


def write_documents(fragments: DataFrame, root: str) -> DataFrame | None:
    """Write each file's `text` fragments to `<root>/<file>` as UTF-8, ordered by `position`.

    No task has to sort a whole document or hold it in memory. Fragments are range-partitioned and each task streams
    out its own partition. Only a partition's first and last documents can span partitions; these stay staged as parts
    for the file system to concatenate. Where it cannot, as on object stores, a task streams the parts into one file.
    """
    spark = fragments.sparkSession
    with _staged_destination(spark, root) as destination:

        def write_partition(batches: Batches) -> Batches:
            writer = _TaskWriter(destination)
            boundary_files = []
            renamed = []
            for name, chunks in groupby(
                _concat_consecutive_rows(batches), key=itemgetter(0)
            ):
                if len(boundary_files) == 2:
                    staged_path, completed_name = boundary_files.pop()
                    writer.publish(staged_path, completed_name)
                    renamed += [{"file": completed_name}] * (
                        contained_path(completed_name) != completed_name
                    )
                boundary_files.append((writer.stage(text for _, text in chunks), name))
            partition_id = TaskContext.get().partitionId()
            parts = [
                {
                    "file": name,
                    "part": {"number": partition_id, "name": writer.share(path)},
                }
                for path, name in boundary_files
            ]
            yield pa.RecordBatch.from_pylist(parts + renamed, PART_SCHEMA)

        def publish_parts(batches: Batches) -> Batches:
            writer = _TaskWriter(destination)
            for batch in batches:
                for document in filter(itemgetter("parts"), batch.to_pylist()):
                    writer.publish_parts(
                        concatenated_parts.get(document["file"], document["parts"]),
                        document["file"],
                    )
                yield _find_renamed_files(batch["file"])

        documents = (
            fragments.repartitionByRange("file", "position")
            .sortWithinPartitions("file", "position")
            .select("file", "text")
            .mapInArrow(write_partition, from_arrow_schema(PART_SCHEMA))
            .repartition(spark.sparkContext.defaultParallelism, "file")
            .groupBy("file")
            .agg(F.sort_array(F.collect_list("part"))["name"].alias("parts"))
        )
        concatenated_parts = {}
        if storage.can_concatenate(spark, destination.staging):
            documents = materialize(documents)
            # Safe to collect: each of these documents crosses a partition boundary, so there are fewer than partitions.
            for name, parts in documents.where(F.array_size("parts") > 1).collect():
                concatenated_parts[name] = [
                    storage.concatenate(spark, destination.staging, parts)
                ]
        return _run(documents.mapInArrow(publish_parts, RENAMED_SCHEMA))


def _concat_consecutive_rows(batches: Batches) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the file name and concatenated text for each run of rows with the same file within a batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file"])
        texts = batch["text"]
        texts_by_run = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], texts)
        for name, text in zip(
            runs.values.to_pylist(),
            pc.binary_join(texts_by_run, pa.scalar("", texts.type)),
        ):
            yield name, text.as_buffer()
