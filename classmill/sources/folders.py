"""Read directories of raw files into DataFrames that match the input table schemas.

Spark's `binaryFile` source skips empty files and names that start with `.` or `_`, such as `__init__.py`, and it
collects the full listing on the driver. This module lists and reads files on the executors and skips none of them.
"""

import os
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from classmill import storage
from classmill.functions.paths import base_name
from classmill.functions.text import concat, decode_utf8
from classmill.plans.lineage import materialize
from classmill.plans.pieces import get_piece_index_columns

LISTING_SCHEMA = "name string, is_folder boolean, modified_micros bigint, n_bytes bigint, bundle bigint"
LISTING_BATCH_ROWS = 10_000
# Maximum files per bundle. Files in one directory tend to be adjacent on disk, so each bundle goes to a single task.
BUNDLE_FILES = 32
# Bundles are also capped by size, so that large files are distributed individually.
BUNDLE_BYTES = 1 << 20
# A task emits a record batch once it has buffered this many bytes.
READ_BATCH_BYTES = 32 << 20
# On a locally mounted file system, a task prefetches the first bytes of this many files at once.
READ_AHEAD_FILES = 128
READ_AHEAD_BYTES = 128 << 10


def list_files(spark: SparkSession, root: str, shared_levels: int = 2) -> DataFrame:
    """Recursively list files, returning `name` (the path relative to `root`), `modified_at` and `n_bytes`.

    Directories are repartitioned at each of the top `shared_levels` levels, so a single large assignment
    is traversed in parallel. Files below those levels are distributed in bundles of adjacent files.
    Each partition is sorted by name to avoid revisiting directories that have been evicted from the cache.
    """
    uri = storage.qualify_path(spark, root)
    entries = spark.range(1, numPartitions=1).select(
        F.lit("").alias("name"),
        F.lit(True).alias("is_folder"),
        F.col("id").alias("modified_micros"),
        F.col("id").alias("n_bytes"),
        F.col("id").alias("bundle"),
    )
    for level in range(shared_levels + 1):
        entries = _expand_folders(entries, uri, recursive=level == shared_levels)
        entries = entries.repartition(
            spark.sparkContext.defaultParallelism, "bundle"
        ).sortWithinPartitions("name")
    return entries.select(
        "name", F.timestamp_micros("modified_micros").alias("modified_at"), "n_bytes"
    )


def _expand_folders(entries: DataFrame, uri: str, recursive: bool) -> DataFrame:
    """Replace each directory row in a listing with rows for its contents."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = storage.get_arrow_filesystem(uri)
        for batch in batches:
            yield batch.filter(pc.invert(batch["is_folder"]))
            folders = batch.filter(batch["is_folder"])["name"].to_pylist()
            children = (
                entry
                for folder in folders
                for entry in _list_entries(filesystem, root, folder, recursive)
            )
            while rows := list(islice(children, LISTING_BATCH_ROWS)):
                yield pa.record_batch(
                    [list(column) for column in zip(*rows)], schema=batch.schema
                )

    return entries.mapInArrow(expand_batches, LISTING_SCHEMA)


def _list_entries(
    filesystem: fs.FileSystem, root: str, folder: str, recursive: bool
) -> Iterator[tuple]:
    """Yield a directory's listing rows. Bundle IDs depend only on that directory, so task retries are deterministic."""
    types = (
        [fs.FileType.File] if recursive else [fs.FileType.File, fs.FileType.Directory]
    )
    infos = filesystem.get_file_info(
        fs.FileSelector(f"{root}/{folder}", recursive=recursive)
    )
    rows = sorted(
        (info.path, info.is_file, info.mtime_ns or 0, info.size or 0)
        for info in infos
        if info.type in types
    )
    bundle_id, n_files, n_bytes = None, 0, 0
    for path, is_file, modified_nanos, size in rows:
        name = path[len(root) :].lstrip("/")
        n_files = n_files + 1
        n_bytes = n_bytes + size
        if (
            bundle_id is None
            or not recursive
            or n_files > BUNDLE_FILES
            or n_bytes > BUNDLE_BYTES
        ):
            bundle_id = zlib.crc32(name.encode())
            n_files = 1
            n_bytes = size
        yield name, not is_file, modified_nanos // 1000, size, bundle_id


def read_files(
    spark: SparkSession,
    root: str,
    name_pattern: str = "",
    shared_levels: int = 2,
    piece_bytes: int | None = None,
) -> DataFrame:
    """Return `name`, `modified_at` and `content` for files whose name contains a match for the regex `name_pattern`.

    If `piece_bytes` is set, each file is split into `n_pieces` consecutive rows indexed by `piece_no`, so it can
    exceed the row size limit or executor memory.
    """
    files = list_files(spark, root, shared_levels).filter(
        F.col("name").rlike(name_pattern)
    )
    if piece_bytes:
        n_pieces = F.greatest(F.ceil(F.col("n_bytes") / piece_bytes), F.lit(1)).cast(
            "int"
        )
        piece_no = F.explode(F.sequence(F.lit(0), n_pieces - 1))
        files = files.select(
            "*", piece_no.alias("piece_no"), n_pieces.alias("n_pieces")
        )
    return _read_contents(files.drop("n_bytes"), root, piece_bytes)


def _read_contents(
    files: DataFrame, root: str, piece_bytes: int | None = None
) -> DataFrame:
    """Add a `content` column with each file's bytes, or only the chunk at `piece_no` if `piece_bytes` is set."""
    uri = storage.qualify_path(files.sparkSession, root)

    def add_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_dir = storage.get_arrow_filesystem(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, content in enumerate(
                _read(filesystem, base_dir, batch, piece_bytes), start=1
            ):
                contents.append(content)
                buffered_bytes += len(content)
                if buffered_bytes >= READ_BATCH_BYTES or end == batch.num_rows:
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return files.mapInArrow(
        add_contents, StructType(list(files.schema)).add("content", "binary")
    )


def _read(
    filesystem: fs.FileSystem,
    base_dir: str,
    batch: pa.RecordBatch,
    piece_bytes: int | None,
) -> Iterator[bytes]:
    """Yield the file contents for each row, or only the row's chunk if `piece_bytes` is set."""
    paths = [f"{base_dir}/{name}" for name in batch["name"].to_pylist()]
    if not piece_bytes and isinstance(filesystem, fs.LocalFileSystem):
        for start in range(0, len(paths), READ_AHEAD_FILES):
            yield from _read_with_prefetch(paths[start : start + READ_AHEAD_FILES])
        return
    for path, piece_no in zip(
        paths, batch["piece_no"].to_pylist() if piece_bytes else [0] * len(paths)
    ):
        with filesystem.open_input_file(path) as source:
            source.seek(piece_no * (piece_bytes or 0))
            yield source.read(piece_bytes)


def _read_with_prefetch(paths: list[str]) -> Iterator[bytes]:
    """Read whole local files with prefetching. Per-file disk latency dominates once the data exceeds the page cache."""
    with ExitStack() as stack:
        sources = [stack.enter_context(open(path, "rb", buffering=0)) for path in paths]
        if hasattr(os, "posix_fadvise"):
            for source in sources:
                os.posix_fadvise(
                    source.fileno(), 0, READ_AHEAD_BYTES, os.POSIX_FADV_WILLNEED
                )
        for source in sources:
            yield source.readall()


def scan_submissions(
    spark: SparkSession, root: str, suffix: str = "", piece_bytes: int | None = None
) -> DataFrame:
    """Read files at `<root>/<assignment id>/<login>/<path>` that end in `suffix` into the `stored_files` schema."""
    files = read_files(
        spark, root, rf"(?s)\A-?[0-9]+/[^/]+/.*\Q{suffix}\E\z", piece_bytes=piece_bytes
    )
    segments = F.split("name", "/", 3)
    return files.select(
        segments[0].cast("bigint").alias("assignment_id"),
        segments[1].alias("login"),
        segments[2].alias("path"),
        F.col("modified_at").alias("saved_at"),
        "content",
        *get_piece_index_columns(files),
    )


def _file_id(name: Column) -> Column:
    """Hash the file name to a non-negative ID that remains stable as files are added."""
    return F.shiftrightunsigned(F.xxhash64(name), 1)


def _extract_org() -> Column:
    """Extract the file's top-level directory as `org`, or '' for files directly under the root."""
    return F.regexp_extract("name", r"\A([^/]*)/", 1).alias("org")


def _to_survey_exports(files: DataFrame, *columns: Column | str) -> DataFrame:
    return files.select(
        _file_id(F.col("name")).alias("survey_id"),
        _extract_org(),
        base_name("name").alias("file_name"),
        F.col("modified_at").alias("exported_at"),
        *columns,
    )


def scan_survey_exports(
    spark: SparkSession, root: str, split_bytes: float, piece_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Read CSV files in `root` or `<root>/<org>`, returning whole files up to `split_bytes` and chunks of larger ones.

    The first DataFrame has the `survey_exports` schema; the second replaces `content` with `piece_no` and `piece`.
    Chunks are read independently, so no task loads an entire large file into memory.
    """
    files = materialize(
        list_files(spark, root, shared_levels=1).filter(
            F.col("name").rlike(r"(?i)\.csv\z")
        )
    )
    is_large = F.col("n_bytes") > split_bytes
    last_piece = F.floor((F.col("n_bytes") - 1) / piece_bytes).cast("int")
    piece_index = files.filter(is_large).withColumn(
        "piece_no", F.explode(F.sequence(F.lit(0), last_piece))
    )
    n_partitions = spark.sparkContext.defaultParallelism
    small_files = _read_contents(
        files.filter(~is_large).repartition(n_partitions, "name"), root
    )
    pieces = _read_contents(
        piece_index.repartition(n_partitions, "name", "piece_no"), root, piece_bytes
    )
    return _to_survey_exports(small_files, "content"), _to_survey_exports(
        pieces, "piece_no", F.col("content").alias("piece")
    )


def scan_listing_pages(spark: SparkSession, root: str, piece_bytes: int) -> DataFrame:
    """Read JSON files in `root` or `<root>/<org>` as `listing_pages` rows, with `body` split into binary chunks.

    The file modification time is used as `fetched_at`.
    """
    files = read_files(
        spark, root, r"(?i)\.json\z", shared_levels=1, piece_bytes=piece_bytes
    )
    return files.select(
        _file_id(F.col("name")).alias("listing_id"),
        _extract_org(),
        F.col("modified_at").alias("fetched_at"),
        F.col("content").alias("body"),
        *get_piece_index_columns(files),
    )


def scan_course_files(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Read CSV and text files in `root` or `<root>/<org>` into the `course_files` schema with the given `kind`."""
    return read_files(spark, root, r"(?i)\.(csv|txt)\z", shared_levels=1).select(
        _file_id(F.col("name")).alias("file_id"),
        _extract_org(),
        F.lit(kind).alias("kind"),
        base_name("name").alias("file_name"),
        F.col("modified_at").alias("saved_at"),
        decode_utf8("content").alias("content"),
    )


def scan_saved_pages(spark: SparkSession, root: str) -> DataFrame:
    """Read HTML files in `root` or `<root>/<org>` into the `enrollment_pages` schema."""
    return read_files(
        spark, root, r"(?is)\A(?!.*_files/).*\.html?\z", shared_levels=1
    ).select(
        _file_id(F.regexp_replace("name", r"\.[^.]*\z", "")).alias("page_id"),
        _extract_org(),
        F.col("modified_at").alias("saved_at"),
        decode_utf8("content").alias("html"),
    )


def scan_saved_media(spark: SparkSession, root: str) -> DataFrame:
    """Read the browser-saved `<page>_files` assets of each `scan_saved_pages` page into the `media_files` schema."""
    page = F.substring_index("name", "_files/", 1)
    return read_files(spark, root, "_files/", shared_levels=1).select(
        _file_id(page).alias("page_id"),
        F.lit("saved").alias("folder"),
        concat("./", base_name(page), F.substr("name", F.length(page) + 1)).alias(
            "path"
        ),
        "content",
    )
