"""Expressions for parsing and formatting CSV in a string column.

Spark's CSV reader applies one header to all files in a read, but each roster and export has its own. These
expressions split files into records and fields in the JVM, so files with different schemas can be read in one scan.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from classmill.functions.columns import ColumnOrName
from classmill.functions.text import concat

# A quote is special only at the start of a field. Possessive quantifiers keep matching linear and avoid stack overflow.
QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
FIELD_PATTERN = rf"(?:{QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
RECORD_PATTERN = rf"(?!\z)({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)(?:\r?\n|\z)"


def records(text: ColumnOrName) -> Column:
    """Split CSV text into raw records on LF or CRLF, ignoring line breaks inside quoted fields."""
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1)


def fields(record: Column) -> Column:
    """Split a record into field values, unquoted and otherwise unchanged."""
    return F.transform(
        F.regexp_extract_all(concat(record, ","), F.lit(f"({FIELD_PATTERN}),"), 1),
        _unquote,
    )


def _unquote(raw: Column) -> Column:
    unquoted = F.substring(raw, 2, F.length(raw) - 2)
    return F.when(
        raw.like('"%"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(raw)


def header(text: ColumnOrName) -> Column:
    """Return the field values of the first record."""
    return fields(F.regexp_extract(text, RECORD_PATTERN, 1))


def get_field_value(
    values: ColumnOrName, field_names: ColumnOrName, name: Column | str
) -> Column:
    """Return the value of the first field called `name`, or null if it is missing or the record is too short."""
    return F.get(values, (F.array_position(field_names, name) - 1).cast("int"))


def quote(value: Column) -> Column:
    """Format a value as a CSV field, quoting only when needed. Null becomes an empty field."""
    text = F.coalesce(value.cast("string"), F.lit(""))
    return F.when(
        text.rlike(r'[",\r\n]'),
        concat('"', F.replace(text, F.lit('"'), F.lit('""')), '"'),
    ).otherwise(text)


def line(*values: Column) -> Column:
    """Format the values as one LF-terminated CSV record."""
    return concat(F.concat_ws(",", *map(quote, values)), "\n")
