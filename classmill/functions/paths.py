"""Column expressions for file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from classmill.functions.columns import ColumnOrName

# Replacements that convert the form encoding produced by `url_encode` to URL path encoding.
FORM_TO_PATH_ENCODING = {"+": "%20", "*": "%2A", "%2F": "/", "%7E": "~"}


def join_path(*segments: ColumnOrName) -> Column:
    """Join path segments with slashes."""
    return F.concat_ws("/", *segments)


def base_name(path: ColumnOrName) -> Column:
    """Return the last segment of the path."""
    return F.substring_index(path, "/", -1)


def extension(path: ColumnOrName) -> Column:
    """Return the file extension including the dot, or ''. Leading dots are ignored, so `.envrc` has no extension."""
    return F.regexp_extract(base_name(path), r"(?s)\A\.*+.*(\.[^.]*)\z", 1)


def natural_sort_key(path: ColumnOrName) -> Column:
    """Build a natural sort key, so that `day2` sorts before `day10`.

    Each text segment is paired with the number that follows it. Numbers are compared by significant digit count
    and then lexicographically, so they can be arbitrarily long.
    """
    texts = F.split(path, "[0-9]+")
    numbers = F.regexp_extract_all(path, F.lit("0*([0-9]+)"), 1)
    return F.zip_with(
        texts,
        numbers,
        lambda text, number: F.struct(
            text.alias("text"), F.length(number).alias("width"), number.alias("number")
        ),
    )


def url_encode_path(path: ColumnOrName) -> Column:
    """Percent-encode a path for use in a URL, preserving slashes and the unreserved characters `_.-~`."""
    encoded = F.url_encode(path)
    for form_token, path_token in FORM_TO_PATH_ENCODING.items():
        encoded = F.replace(encoded, F.lit(form_token), F.lit(path_token))
    return encoded
