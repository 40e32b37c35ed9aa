"""Content hashes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from classmill.functions.columns import ColumnOrName
from classmill.functions.text import concat


def git_blob_hash(content: ColumnOrName) -> Column:
    """Compute the Git blob SHA-1 of the content as lowercase hex."""
    header = concat("blob ", F.octet_length(content).cast("string"), "\0").cast(
        "binary"
    )
    return F.sha1(F.concat(header, content))


def digest(content: ColumnOrName) -> Column:
    """Compute a 32-byte digest for use as a join or grouping key, to avoid shuffling the full content.

    Uses SHA-256 because MD5 and SHA-1 have known collisions.
    """
    return F.unhex(F.sha2(content, 256))
