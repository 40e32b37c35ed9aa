"""Single-pass JSON scanner that validates a whole document but parses only the requested levels.

Spark's parser limits nesting depth and the length of strings, keys and numbers. This scanner has no such limits. It
streams the input in chunks, so memory usage depends on the values it retains, not on those it skips.
"""

import codecs
import json
import re
from collections.abc import Iterable, Iterator

from pyspark.sql.types import ArrayType, DataType, StructType

# Levels to parse: a dict parses an object and maps selected keys to shapes; a one-element list parses an array.
Shape = dict | list | None
# A parsed object or array, or the raw bytes of an unparsed value. None represents a missing member.
Value = dict | list | bytes | None

# RFC 8259 tokens. Possessive quantifiers match a string of any length in constant memory.
WHITESPACE = rb"[ \t\n\r]*+"
STRING_CHARS = rb'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
STRING = rb'"%s"' % STRING_CHARS
NUMBER = rb"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
SCALAR = rb"%s(?:%s|%s|true|false|null)" % (WHITESPACE, STRING, NUMBER)
OBJECT_KEY = rb"%s%s%s:" % (WHITESPACE, STRING, WHITESPACE)
MAX_ESCAPE_LENGTH = len(rb"\u0000")

SPACES = re.compile(WHITESPACE)
END = re.compile(WHITESPACE + rb"\Z")
STRING_BODY = re.compile(STRING_CHARS)
QUOTE = re.compile(rb'"')
KEY_CAPTURE = re.compile(rb"%s(%s)%s:" % (WHITESPACE, STRING, WHITESPACE))
# A scalar, an empty container, an opening bracket, or the opening quote of a string not terminated in the buffer.
VALUE_START = re.compile(
    rb'%s|%s(?:\[%s\]|\{%s\}|([\[{])|("))'
    % (SCALAR, WHITESPACE, WHITESPACE, WHITESPACE)
)
# Keyed by opening bracket: the delimiter after an item, and a run of scalar items that can be skipped in one match.
COMMA_OR_CLOSE = {
    b"[": re.compile(WHITESPACE + rb"(?:(,)|\])"),
    b"{": re.compile(WHITESPACE + rb"(?:(,)|\})"),
}
SCALAR_ITEMS = {
    b"[": re.compile(rb"(?:%s%s,)*+" % (SCALAR, WHITESPACE)),
    b"{": re.compile(rb"(?:%s%s%s,)*+" % (OBJECT_KEY, SCALAR, WHITESPACE)),
}
# Chunk endings where the next chunk could extend a matched token or complete a partial one.
POSSIBLE_CONTINUATION = re.compile(rb"(?:%s|[.eE][+-]?)\Z" % WHITESPACE)
INCOMPLETE_TOKEN = re.compile(
    rb'%s(?:"%s(?:"%s|\\\w{0,4})?|[-a-z]{0,4})\Z'
    % (WHITESPACE, STRING_CHARS, WHITESPACE)
)


class Projection(dict):
    """An object shape that retains only the listed members. Other members are validated and discarded."""


class _Cursor:
    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = chunks
        self._text = b""
        self._at = 0
        self._n_released = 0
        # While capturing a raw value: its bytes from earlier chunks, and its start offset in the current buffer.
        self._kept: list[bytes] | None = None
        self._kept_from = 0

    def _read_on(self) -> bool:
        """Refill the buffer and drop consumed bytes, or return False at the end of the input.

        Each refill doubles the unconsumed input, so retrying a match takes linear time overall.
        """
        parts = [self._text[self._at :]]
        for chunk in self._pieces:
            parts.append(chunk)
            if sum(map(len, parts)) > 2 * len(parts[0]):
                break
        if len(parts) == 1:
            return False
        if self._kept is not None:
            self._kept.append(self._text[self._kept_from : self._at])
        self._n_released += self._at
        self._text, self._at, self._kept_from = b"".join(parts), 0, 0
        return True

    def take(self, pattern: re.Pattern) -> re.Match:
        while True:
            match = pattern.match(self._text, self._at)
            needs_input = (
                POSSIBLE_CONTINUATION.match(self._text, match.end())
                if match
                else INCOMPLETE_TOKEN.match(self._text, self._at)
            )
            if not (needs_input and self._read_on()):
                break
        if not match:
            raise ValueError(f"not valid JSON after byte {self._n_released + self._at}")
        self._at = match.end()
        return match

    def value(self, shape: Shape) -> Value:
        start = self.take(SPACES).end()
        first_byte = self._text[start : start + 1]
        if isinstance(shape, dict) and first_byte == b"{":
            return dict(self._members(shape))
        if isinstance(shape, list) and first_byte == b"[":
            return [self.value(shape[0]) for _ in self._items()]
        self._kept, self._kept_from = [], start
        self._skip()
        parts, self._kept = [*self._kept, self._text[self._kept_from : self._at]], None
        return b"".join(parts)

    def _members(self, shape: dict) -> Iterator[tuple[str, Value]]:
        for _ in self._items():
            key = json.loads(self.take(KEY_CAPTURE)[1])
            if key in shape or not isinstance(shape, Projection):
                yield key, self.value(shape.get(key))
            else:
                self._skip()

    def _items(self) -> Iterator[None]:
        """Yield with the cursor at the start of each item in the current array or object."""
        has_more = bracket = self.take(VALUE_START)[1]
        while has_more:
            yield
            has_more = self.take(COMMA_OR_CLOSE[bracket])[1]

    def _skip(self) -> None:
        """Validate and skip one value, using a stack instead of recursion to support any nesting depth."""
        bracket_stack = []
        while True:
            open_bracket, quote = self.take(VALUE_START).groups()
            if quote:
                self._skip_rest_of_string()
            if open_bracket:
                bracket_stack.append(open_bracket)
            else:
                while (
                    bracket_stack
                    and not self.take(COMMA_OR_CLOSE[bracket_stack[-1]])[1]
                ):
                    bracket_stack.pop()
                if not bracket_stack:
                    return
            self._at = SCALAR_ITEMS[bracket_stack[-1]].match(self._text, self._at).end()
            if bracket_stack[-1] == b"{":
                self.take(KEY_CAPTURE)

    def _skip_rest_of_string(self) -> None:
        while True:
            self._at = STRING_BODY.match(self._text, self._at).end()
            if len(self._text) - self._at >= MAX_ESCAPE_LENGTH or not self._read_on():
                break
        self.take(QUOTE)


def _validate_utf8(chunks: Iterable[bytes]) -> Iterator[bytes]:
    decoder = codecs.getincrementaldecoder("utf-8")()
    for chunk in chunks:
        decoder.decode(chunk)
        yield chunk
    decoder.decode(b"", final=True)


def scan(text: bytes | Iterable[bytes], shape: Shape) -> Value:
    """Parse the levels selected by `shape`. Raise ValueError unless the input is exactly one JSON value in valid UTF-8.

    The input may be split into chunks at any byte offset. For duplicate keys, the last value is used.
    """
    cursor = _Cursor(_validate_utf8([text] if isinstance(text, bytes) else text))
    value = cursor.value(shape)
    cursor.take(END)
    return value


def get_path(value: Value, *path: str) -> Value:
    """Return the value at a key path in nested parsed objects, or None if it is missing."""
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def elements(value: Value) -> list[Value]:
    """Return the elements of a parsed array, or an empty list for any other value."""
    return value if isinstance(value, list) else []


def is_number(value: Value) -> bool:
    """Return whether the value is a JSON number."""
    return isinstance(value, bytes) and value[0] in b"-0123456789"


def boolean_value(value: Value) -> bool | None:
    """Decode a JSON boolean, or return None for other types."""
    return True if value == b"true" else False if value == b"false" else None


def string_value(value: Value) -> str | None:
    """Decode a JSON string, or return None for other types. Unpaired surrogates become `?`, as in Spark."""
    if isinstance(value, bytes) and value[:1] == b'"':
        return json.loads(str(value, "utf-8")).encode(errors="replace").decode()
    return None


def as_text(value: Value) -> str | None:
    """Cast a value to a string: strings are decoded, null becomes None, and other values are serialized as JSON."""
    if value is None or value == b"null":
        return None
    decoded = string_value(value)
    return as_json(value) if decoded is None else decoded


def as_json(value: Value) -> str:
    """Serialize a value as JSON, preserving unparsed parts verbatim."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json.dumps(key)}:{as_json(item)}" for key, item in value.items()
            )
            + "}"
        )
    return (
        "[" + ",".join(map(as_json, value)) + "]"
        if isinstance(value, list)
        else str(value, "utf-8")
    )


def schema_to_shape(schema: DataType) -> Shape:
    """Convert a Spark schema to a shape that parses all of its structs and arrays."""
    if isinstance(schema, StructType):
        return {field.name: schema_to_shape(field.dataType) for field in schema}
    return (
        [schema_to_shape(schema.elementType)] if isinstance(schema, ArrayType) else None
    )


def cast(value: Value, shape: Shape) -> dict | list | str | None:
    """Coerce a value to the shape it was scanned with, casting leaves to strings. Mismatched parts become None."""
    if isinstance(shape, dict):
        return (
            {key: cast(value.get(key), shape[key]) for key in shape}
            if isinstance(value, dict)
            else None
        )
    if isinstance(shape, list):
        return (
            [cast(item, shape[0]) for item in value]
            if isinstance(value, list)
            else None
        )
    return as_text(value)
