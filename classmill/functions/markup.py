"""Expressions for parsing and escaping HTML.

Parsing assumes regular, machine-generated pages where target elements are closed and not nested in elements with the
same tag. Markup inside comments, scripts, styles and quoted attribute values is ignored.
"""

import html

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from classmill.functions.columns import ColumnOrName
from classmill.functions.text import strip

ATTRIBUTE_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
TAG_REST = rf"(?:[^>=]++|=\s*+{ATTRIBUTE_VALUE})*+>"
TAG = rf"</?[a-z]{TAG_REST}"
HIDDEN = r"<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>"

ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def _attribute_prefix_pattern(attribute_name: str) -> str:
    """Build a regex that matches from the end of a tag name up to the value of the first attribute with this name."""
    other_attribute = (
        rf"[\s/]*+(?!{attribute_name}[\s/>=])[^\s/>=]++(?:\s*+=\s*+{ATTRIBUTE_VALUE})?+"
    )
    return rf"(?:{other_attribute})*+[\s/]*+{attribute_name}\s*+=\s*+"


def _find_all(source: ColumnOrName, pattern: str) -> Column:
    matches = F.regexp_extract_all(
        source, F.lit(rf"(?is)(?=<)(?:{HIDDEN}|({pattern})|{TAG})"), 1
    )
    return F.array_remove(matches, "")


def find_opening_tags(source: ColumnOrName, tag_name: str) -> Column:
    """Find all opening tags with the given name. Intended for void elements such as `img`."""
    return _find_all(source, rf"<{tag_name}(?=[\s/>]){TAG_REST}")


def elements(
    source: ColumnOrName, tag_pattern: str, element_id: str | None = None
) -> Column:
    """Return the opening tag and content of each element matching `tag_pattern` and, if given, `element_id`."""
    id_lookahead = ""
    if element_id:
        exact_id = rf"(?-i:\Q{element_id}\E)"
        id_lookahead = rf"""(?={_attribute_prefix_pattern("id")}(?:"{exact_id}"|'{exact_id}'|{exact_id}[\s>]))"""
    content = rf"(?:[^<]++|{HIDDEN}|(?!</{tag_pattern}\s*>)(?:{TAG}|<))*+"
    return _find_all(
        source, rf"<{tag_pattern}(?=[\s/>]){id_lookahead}{TAG_REST}{content}"
    )


def inner_html(element: ColumnOrName) -> Column:
    """Return the trimmed inner HTML of a match from `elements`, preserving markup and entities."""
    return strip(F.regexp_replace(element, rf"(?i)\A{TAG}", ""))


def get_attribute(element: ColumnOrName, name: str) -> Column:
    """Return an attribute's value without decoding entities, or '' if the attribute is missing."""
    value = F.regexp_extract(
        element,
        rf"(?i)\A<[^\s/>]++{_attribute_prefix_pattern(name)}({ATTRIBUTE_VALUE})",
        1,
    )
    return F.regexp_replace(value, r"""(?s)\A(["'])(.*)\1\z""", "$2")


def strip_tags(source: ColumnOrName) -> Column:
    """Remove tags, comments, scripts and styles from HTML without decoding entities."""
    return F.regexp_replace(source, rf"(?is){HIDDEN}|{TAG}", "")


@F.arrow_udf(StringType())
def decode_entities(texts: pa.Array) -> pa.Array:
    """Decode named and numeric HTML entities. Uses a UDF because Spark has no built-in equivalent."""
    has_entity = pc.match_substring(texts, "&").fill_null(False)
    decoded = pa.array(
        map(html.unescape, texts.filter(has_entity).to_pylist()), texts.type
    )
    return pc.replace_with_mask(texts, has_entity, decoded)


def escape(text: ColumnOrName) -> Column:
    """Escape text for use in HTML content and attribute values. Null becomes ''."""
    escaped = F.coalesce(text, F.lit(""))
    for character, entity in ESCAPES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))
    return escaped
