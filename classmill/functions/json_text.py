"""Strict JSON parsing into variants, and typed access to their values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from classmill.functions.columns import ColumnOrName
from classmill.functions.text import concat

END_SENTINEL = "end of document"


def wrap_in_envelope(text: Column) -> Column:
    """Wrap JSON text in an array that ends with a sentinel, to detect trailing content.

    Spark stops reading after the first JSON value, so it would accept two concatenated documents or a document
    followed by a merge conflict marker. Inside the envelope, such input fails to parse or displaces the sentinel.
    """
    return concat("[", text, f',"{END_SENTINEL}"]')


def parse_enveloped(text: Column) -> Column:
    """Wrap and parse JSON text; return null if it is malformed or exceeds Spark's limits. See `is_whole` and `field`."""
    return F.try_parse_json(wrap_in_envelope(text))


def is_whole(envelope: ColumnOrName) -> Column:
    """Return whether the enveloped text was exactly one valid JSON value."""
    return F.try_variant_get(envelope, "$[1]", "string").eqNullSafe(END_SENTINEL)


def field(envelope: ColumnOrName, path: str, schema: str) -> Column:
    """Extract the value at a path such as `.data.nodes` and cast it to `schema`. Mismatched parts become null."""
    return F.try_variant_get(envelope, f"$[0]{path}", schema)


def has_array(envelope: ColumnOrName, path: str) -> Column:
    """Return whether the value at the path is an array. Elements are cast to boolean to avoid copying them."""
    return F.isnotnull(field(envelope, path, "array<boolean>"))


def boolean_value(value: Column) -> Column:
    """Return the variant's value if it is a JSON boolean, else null. A plain cast would also accept `1` and `"yes"`."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def string_value(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def is_number(value: Column) -> Column:
    """Return whether the variant is a JSON number."""
    return F.coalesce(
        F.schema_of_variant(value).rlike(r"\A(BIGINT|DECIMAL|DOUBLE)"), F.lit(False)
    )
