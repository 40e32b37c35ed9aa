"""File system utilities for the driver and executors.

Driver code uses the session's Hadoop configuration, so paths resolve the same way as in `spark.read`.
Executor tasks have no session; they receive a fully qualified URI and open it with Arrow.
"""

import uuid
from collections.abc import Sequence
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of an existing path, resolving the default file system and mount points."""
    hadoop_fs, hadoop_path = _locate(spark, path)
    return hadoop_fs.resolvePath(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    hadoop_fs, hadoop_path = _locate(spark, path)
    return (
        hadoop_fs.exists(hadoop_path) and hadoop_fs.getFileStatus(hadoop_path).isFile()
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's entry names, or an empty list if it does not exist. Not intended for large directories."""
    hadoop_fs, hadoop_path = _locate(spark, folder)
    if not hadoop_fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in hadoop_fs.listStatus(hadoop_path)]


def can_concatenate(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory's file system supports native concatenation, as HDFS does by relinking blocks."""
    hadoop_fs, hadoop_path = _locate(spark, folder)
    return hadoop_fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def concatenate(spark: SparkSession, folder: str, names: Sequence[str]) -> str:
    """Natively concatenate the named files in `folder` and return the new file's name. May delete the source files."""
    target_name = uuid.uuid4().hex
    hadoop_fs, target = _locate(spark, f"{folder}/{target_name}")
    hadoop_fs.create(target).close()
    parts = [
        part
        for name in names
        if hadoop_fs.getFileStatus(
            part := _locate(spark, f"{folder}/{name}")[1]
        ).getLen()
    ]
    if parts:
        sources = spark.sparkContext._gateway.new_array(
            spark._jvm.org.apache.hadoop.fs.Path, len(parts)
        )
        sources[:] = parts
        hadoop_fs.concat(target, sources)
    return target_name


def get_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI from `qualify_path`."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


class ManagedFolder:
    """A new, uniquely named directory. The library only ever deletes these directories and their contents."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._system, self._location = _locate(
            spark, f"{parent}/{prefix}-{uuid.uuid4().hex}"
        )
        self._system.mkdirs(self._location)
        self.uri: str = self._system.makeQualified(self._location).toString()

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._system.delete(self._location, True)
