"""Unicode-aware string expressions."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from classmill.functions.columns import ColumnOrName, as_column

# The characters with the Unicode White_Space property, which is also what `(?U)\s` matches.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def concat(*parts: Column | str) -> Column:
    """Concatenate columns and strings. Strings are treated as literals, not column names."""
    return F.concat(*(F.lit(part) if isinstance(part, str) else part for part in parts))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's `trim` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def decode_utf8(column_name: str) -> Column:
    """Decode a binary column as UTF-8, substituting the replacement character for invalid byte sequences."""
    return F.make_valid_utf8(F.col(column_name).cast("string"))


def strip_bom(text: ColumnOrName) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add."""
    return F.regexp_replace(text, r"\A\x{FEFF}", "")


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, r"(?U)\s+", " ")


def first_line(text: ColumnOrName) -> Column:
    """Return the text before the first newline."""
    return F.substring_index(text, "\n", 1)


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return F.when(F.octet_length(text) > 0, as_column(text))


def words(text: ColumnOrName) -> Column:
    """Split text into whitespace-delimited tokens."""
    return F.regexp_extract_all(text, F.lit(r"(?U)\S+"), 0)


def terms(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase alphanumeric terms for bag-of-words models."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


@F.arrow_udf(StringType())
def decompose(texts: pa.Array) -> pa.Array:
    """Normalize strings to Unicode NFD. Uses a UDF because Spark has no built-in equivalent."""
    return pc.utf8_normalize(texts, "NFD")


def name_key(name: ColumnOrName) -> Column:
    """Build a Unicode-normalized key for case-insensitive, accent-sensitive name matching."""
    return F.lower(decompose(name))


def unaccented_name_key(name: ColumnOrName) -> Column:
    """Build an accent-insensitive version of `name_key`."""
    return F.lower(F.regexp_replace(decompose(name), r"\p{Mn}", ""))
